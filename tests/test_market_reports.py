"""Versions of adverts, fair prices and the keyed mirror, against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
import math
from itertools import groupby

import numpy as np
import pytest

from carledger import jobs
from carledger.plans import fair_price, versions
from carledger.session import new_work_dir
from carledger.sources import sync
from carledger.sources.store import TableStore

D0 = dt.date(2026, 1, 1)


def test_versions_partition_the_snapshot(spark, sf_tiny):
    def state(row):
        return tuple(sorted(row[c].items()) if isinstance(row[c], dict) else row[c] for c in versions.TRACKED)

    snap = sorted(jobs.daily_snapshot(spark, sf_tiny).collect(), key=lambda r: (r.listing_id, r.load_date))
    want = []
    for listing, rows in groupby(snap, key=lambda r: r.listing_id):
        runs = [list(run) for _, run in groupby(rows, key=state)]
        for n, run in enumerate(runs):
            until = runs[n + 1][0].load_date - dt.timedelta(days=1) if n + 1 < len(runs) else None
            want.append((listing, n + 1, run[0].load_date, until, len(run), state(run[0])))
    got = [(r.listing_id, r.version, r.valid_from, r.valid_to, r.days_seen, state(r))
           for r in jobs.listing_versions(spark, sf_tiny).collect()]
    assert sorted(got, key=lambda r: r[:2]) == want


def test_a_state_that_returns_is_a_new_version(spark):
    days = [(0, "a", {"x": "1", "y": "2"}), (1, "a", {"y": "2", "x": "1"}), (4, None, None), (5, None, None), (6, "a", {"x": "1", "y": "2"})]
    rows = [(1, D0 + dt.timedelta(days=d), t, None, 2000, 5, False, p, None, None) for d, t, p in days]
    snap = spark.createDataFrame(rows, "listing_id long, load_date date, title string, location string, year int, price int, "
                                 "sold boolean, properties map<string,string>, equipment array<string>, information string")
    got = sorted((r.version, (r.valid_from - D0).days, r.valid_to and (r.valid_to - D0).days, r.days_seen)
                 for r in versions.listing_versions(snap).collect())
    assert got == [(1, 0, 3, 2), (2, 4, 5, 2), (3, 6, None, 1)]
    assert versions.listing_versions(snap.limit(0)).count() == 0


def test_fair_prices_equal_plain_least_squares(spark, sf_small):
    cars = {r.listing_id: r for r in jobs.listing_summary(spark, sf_small).collect()}
    usable = [r for r in cars.values() if None not in (r.price_last, r.year, r.km, r.effekt) and r.price_last >= 1
              and 1950 <= r.year <= 2027 and 0 <= r.km <= 1_000_000 and 1 <= r.effekt <= 2000]
    kinds = [sorted({repr(r[c]) for r in usable}) for c in fair_price.CATEGORIES]
    table = np.array([[1, (r.year - 2000) / 10, r.km / 1e5, r.effekt / 100, *(float(r[f]) for f in fair_price.FLAGS),
                       *(repr(r[c]) == k for c, ks in zip(fair_price.CATEGORIES, kinds) for k in ks)] for r in usable], float)
    logs = np.log([r.price_last for r in usable])
    fitted = table @ np.linalg.lstsq(table, logs, rcond=None)[0]
    want = {r.listing_id: math.exp(f) for r, f in zip(usable, fitted)}
    got = {r.listing_id: r for r in jobs.fair_price_estimates(spark, sf_small).collect()}
    assert got.keys() == cars.keys() and len(want) > 100
    for key, row in got.items():
        assert row.price_last == cars[key].price_last
        if key in want:
            assert row.expected_price == pytest.approx(want[key], rel=1e-4)
            assert row.price_ratio == pytest.approx(row.price_last / want[key], rel=1e-4)
        else:
            assert row.expected_price is None and row.price_ratio is None


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fair_prices_of_few_or_equal_cars(spark, n):
    kinds = {"listing_id": "long", "drivstoff": "string", "skinninterior": "string"}
    values = {"price_last": 1000, "year": 2010, "km": 5, "effekt": 90, "drivstoff": None, "skinninterior": ""}
    schema = ", ".join(f"{c} {kinds.get(c, 'boolean' if c in fair_price.FLAGS else 'int')}" for c in fair_price.MODEL_COLUMNS)
    rows = [tuple(i if c == "listing_id" else values.get(c) for c in fair_price.MODEL_COLUMNS) for i in range(n)]
    got = fair_price.fair_price_estimates(spark.createDataFrame(rows, schema)).collect()
    assert [r.expected_price for r in got] == pytest.approx([1000.0] * n)


def test_mirror_holds_one_row_per_key_and_takes_repeats(spark, sf_tiny):
    got = jobs.keyed_store_sync_parquet(spark, sf_tiny).collect()
    assert len({(r.table_name, r.listing_id, r.load_date) for r in got}) == len(got)
    by_table = {name: [r for r in got if r.table_name == name] for name in sync.MIRRORED}
    newest = jobs.daily_dedupe(spark, sf_tiny).collect()
    assert len(by_table["raw_header"]) == len(newest)
    assert {(r.listing_id, r.load_time, r.fields.get("title"), r.fields.get("price")) for r in by_table["raw_header"]} == {
        (r.finnkode, r.load_time, r.title, r.price) for r in newest}
    summary = {r.listing_id: r for r in jobs.listing_summary(spark, sf_tiny).collect()}
    for r in by_table["listing_summary"]:
        assert r.load_date is None and r.load_time is None and r.equipment is None
        assert r.fields["sold"] == str(summary[r.listing_id].sold).lower()
        assert r.fields["load_date_first"] == summary[r.listing_id].load_date_first.isoformat()
    daily = {(r.listing_id, r.load_date): r for r in jobs.daily_snapshot(spark, sf_tiny).collect()}
    assert {(r.listing_id, r.load_date): (r.properties, r.equipment) for r in by_table["listing_daily"]} == {
        k: (r.properties, r.equipment) for k, r in daily.items()}


def test_a_second_write_replaces_its_keys_and_keeps_the_rest(spark, sf_tiny):
    store = TableStore(spark, new_work_dir(spark, "mirror-again"))
    target, key = sync.KeyedTarget(store=store), sync.TABLE_KEYS["raw_header"]
    rows = jobs.daily_dedupe(spark, sf_tiny).selectExpr("* except (load_date)", "date_trunc('day', load_date) load_date")
    target.write("raw_header", rows, key)
    total = store.read("raw_header").count()
    one = rows.where("title is not null").orderBy("finnkode", "load_date").limit(1).selectExpr("* except (title)", "'new' title")
    for _ in range(2):
        target.write("raw_header", one, key)
        assert store.read("raw_header").count() == total
        assert store.read("raw_header").where("title = 'new'").count() == 1
