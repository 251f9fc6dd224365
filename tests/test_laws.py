"""Laws and brute-force checks for jobs that have no reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carledger import jobs
from carledger.plans import headers, lifecycle, snapshot
from carledger.sources import export, landing
from test_details_brute_force import decode_row


def _rows(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


def test_snapshot_range_is_a_slice_of_the_snapshot(spark, sf_small):
    full = jobs.daily_snapshot(spark, sf_small).where(
        F.col("load_date").between(F.lit(jobs.RANGE_START), F.lit(jobs.RANGE_END)))
    got = jobs.snapshot_range(spark, sf_small)
    cols = ["listing_id", "load_date", "title", "price", "sold", "equipment", "information", "url"]
    assert _rows(got.select(cols)) == _rows(full.select(cols))


def test_equipment_and_property_counts(spark, data_root):
    folder = str(data_root / "odd")
    rows = pq.read_table(f"{folder}/raw_detail.parquet").to_pylist()
    newest = {}
    for r in rows:
        k = r["finnkode"]
        if k not in newest or (r["load_date"], r["load_time"]) > (newest[k]["load_date"], newest[k]["load_time"]):
            newest[k] = r
    items, keys, values = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for r in newest.values():
        p, e, _ = decode_row(r)
        items.update(e or [])
        for k, v in (p or {}).items():
            keys[k] += 1
            values[k].add(v)
    got_items = {r.item: r.listings for r in jobs.equipment_item_counts(spark, folder).collect()}
    got_props = {r.property: (r.listings, r.distinct_values) for r in jobs.property_key_counts(spark, folder).collect()}
    assert got_items == dict(items)
    assert got_props == {k: (keys[k], len(values[k])) for k in keys}


def test_approximate_counts_within_bounds(spark, sf_small):
    approx = {r.load_date: (r.listings_approx, r.row_count) for r in jobs.approx_listings_per_day(spark, sf_small).collect()}
    raw = landing.raw_header(spark, sf_small).withColumn("d", F.to_date("load_date"))
    exact = {r.d: (r.n, r.c) for r in raw.groupBy("d").agg(F.count_distinct("finnkode").alias("n"),
                                                             F.count("*").alias("c")).collect()}
    assert set(approx) == set(exact)
    for d, (n, c) in exact.items():
        assert abs(approx[d][0] - n) <= 0.05 * n and approx[d][1] == c
    daily = headers.cleaned_daily_headers(landing.raw_header(spark, sf_small))
    prices = collections.defaultdict(list)
    for r in daily.where("not sold and price is not null").collect():
        prices[r.load_date].append(r.price)
    for r in lifecycle.approx_price_quantiles(daily).collect():
        vals = sorted(prices[r.load_date])
        n = len(vals)
        assert r.priced == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= tol for k in ranks), (r.load_date, q)


def test_latest_price_stream_equals_batch(spark, sf_tiny):
    from carledger.plans import messages as msg
    got = {r.listing_id: tuple(r)[1:] for r in jobs.stream_latest_price(spark, sf_tiny).collect()}
    dec = msg.decode_messages(landing.advert_messages(spark, sf_tiny)).collect()
    want = {}
    for k in {r.listing_id for r in dec}:
        mine = [r for r in dec if r.listing_id == k]
        last = max(mine, key=lambda r: (r.received_at, r.kafka_partition, r.msg_offset, r.pos))
        from test_cleaning import py_price
        want[k] = (min(r.received_at for r in mine), last.received_at, py_price(last.price),
                   last.price == "Solgt", len(mine))
    assert got == want


def _files(folder):
    import os
    return sorted((root, tuple(sorted(files))) for root, _, files in os.walk(folder))


def _exported(spark, store, folder):
    """Records of the three published exports of a batch run."""
    return (_rows(export.read_json(spark, f"{folder}/listing_summary", store.read("listing_summary").schema)),
            *[_rows(export.read_json_by_day(spark, f"{folder}/{name}", f"{name}_", store.read(name).schema)
                    .drop("export_date")) for name in ("raw_header", "raw_detail")])


def test_summary_json_round_trip(spark, sf_tiny):
    assert _rows(jobs.export_summary_json(spark, sf_tiny)) == _rows(jobs.listing_summary(spark, sf_tiny))
    lines = [r.line for r in jobs.export_delimited(spark, sf_tiny).collect()]
    assert len(lines) == jobs.listing_summary(spark, sf_tiny).count()
    assert all(len(line.split("|")) >= 37 for line in lines)


def test_sales_by_location_matches_python(spark, sf_small):
    rows = jobs.listing_summary(spark, sf_small).collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r.location].append(r)
    want = {}
    for loc, rs in groups.items():
        sold = [r for r in rs if r.sold_date is not None]
        deltas = [r.price_delta for r in rs if r.price_delta is not None]
        lasts = sorted(r.price_last for r in rs if r.price_last is not None)
        want[loc] = (len(rs), len(sold),
                     None if not sold else round(sum(r.lead_time_sold for r in sold) / len(sold), 6),
                     None if not deltas else round(sum(deltas) / len(deltas), 6),
                     None if not lasts else lasts[math.ceil(len(lasts) / 2) - 1])
    got = {r.location: (r.listings, r.sold_listings,
                        None if r.avg_lead_time_sold is None else round(r.avg_lead_time_sold, 6),
                        None if r.avg_price_delta is None else round(r.avg_price_delta, 6), r.median_price_last)
           for r in jobs.sales_by_location(spark, sf_small).collect()}
    assert got == want


def test_sentinels_leave_no_nulls_but_fuel_colour_and_sale_day(spark, sf_small):
    out = jobs.summary_with_sentinels(spark, sf_small)
    allowed = {"drivstoff", "farge", "sold_date"}
    nulls = out.select([F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in out.columns]).first().asDict()
    assert {c for c, n in nulls.items() if n} <= allowed
    base = {r.listing_id: r for r in jobs.listing_summary(spark, sf_small).collect()}
    for r in out.collect():
        b = base[r.listing_id]
        assert r.price_delta == (b.price_last if b.price_last is not None else -1) - (
            b.price_first if b.price_first is not None else -1)
