"""The daily snapshot: one cleaned row per logged advert and day.

Every (advert, day) the ingest log saw is matched to the newest header and
the newest stored details of that advert on or before that day, however old.
The row is dated by the header it found, so several log days can land on the
same snapshot day; the latest log day wins. Both matches are made in a single
as-of pass over log days, header days and detail days, partitioned by advert.
It finds the days alone; the texts are joined to them afterwards by advert and
day, so they are shuffled once and a much repeated advert stays spread out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carledger.functions import cleaning
from carledger.functions.dates import as_date, before_day_end, midnight_instant, utc_day
from carledger.functions.payloads import decode_payloads
from carledger.operators.asof import Side, asof_backward, asof_backward_by_day, asof_backward_many
from carledger.operators.latest import daily_details, daily_headers

SNAPSHOT_COLUMNS = ["listing_id", "load_date", "title", "location", "year", "km", "price", "sold",
                    "properties", "equipment", "information", "deleted", "load_time", "url"]

HEADER_PAYLOAD = ["title", "location", "year", "km", "price", "url"]
DETAIL_PAYLOAD = ["deleted", "properties", "equipment", "information"]


def log_pairs(ingest_log: DataFrame) -> DataFrame:
    """Distinct (listing_id, log_date) pairs of the ingest log."""
    return (ingest_log.select(F.col("finnkode").cast("bigint").alias("listing_id"),
                              utc_day("load_date").alias("log_date")).distinct())


def _header_side(raw_header: DataFrame, columns: Sequence[str]) -> Side:
    h = daily_headers(raw_header, columns).withColumn("listing_id", F.col("finnkode").cast("bigint"))
    return Side(h, "day", ["day", "load_time", *columns])


def _detail_side(raw_detail: DataFrame, columns: Sequence[str]) -> Side:
    d = daily_details(raw_detail, columns).withColumn("listing_id", F.col("finnkode").cast("bigint"))
    return Side(d, "day", ["day", "load_time", *columns])


def _days(raw: DataFrame) -> Side:
    """The days on which each advert has rows in a landing table, as a side without their texts."""
    days = raw.select(F.col("finnkode").cast("bigint").alias("listing_id"), utc_day("load_date").alias("day")).distinct()
    return Side(days, "day", ["day"])


def _last_writes(daily: DataFrame, day: str, columns: Sequence[str], name: str) -> DataFrame:
    return daily.select(F.col("finnkode").cast("bigint").alias("listing_id"), F.col("day").alias(day),
                        F.struct(*columns).alias(name))


def asof_headers(ingest_log: DataFrame, raw_header: DataFrame) -> DataFrame:
    """Each log pair with the newest header day on or before it (pairs without one dropped)."""
    m = asof_backward_many(log_pairs(ingest_log), "listing_id", "log_date",
                           {"h": _header_side(raw_header, [])})
    return (m.where(F.col("h").isNotNull())
            .select("listing_id", "log_date", F.col("h.day").alias("header_date"),
                    F.col("h.load_time").alias("header_load_time")))


def asof_details(ingest_log: DataFrame, raw_detail: DataFrame) -> DataFrame:
    """Each log pair with the newest detail day on or before it, tombstones included."""
    m = asof_backward_many(log_pairs(ingest_log), "listing_id", "log_date",
                           {"d": _detail_side(raw_detail, ["deleted"])})
    return m.select("listing_id", "log_date", F.col("d.day").alias("detail_date"),
                    F.col("d.load_time").alias("detail_load_time"), F.col("d.deleted").alias("deleted"))


def headerless_log_rows(ingest_log: DataFrame, raw_header: DataFrame) -> DataFrame:
    """Log pairs with no header that day, and the older header standing in, if any."""
    m = asof_backward_many(log_pairs(ingest_log), "listing_id", "log_date",
                           {"h": _header_side(raw_header, [])})
    return (m.where(F.col("h").isNull() | (F.col("h.day") != F.col("log_date")))
            .select("listing_id", "log_date", F.col("h.day").alias("header_date")))


def masked_details(ingest_log: DataFrame, raw_detail: DataFrame) -> DataFrame:
    """Log pairs whose as-of detail is a tombstone hiding an older good detail."""
    tomb = (asof_details(ingest_log, raw_detail)
            .where(F.col("deleted"))
            .select("listing_id", "log_date", F.col("detail_date").alias("tombstone_date")))
    live_days = (raw_detail.where(~F.col("deleted"))
                 .select(F.col("finnkode").cast("bigint").alias("listing_id"),
                         utc_day("load_date").alias("live_date")).distinct())
    m = asof_backward(tomb, live_days, "listing_id", "tombstone_date", "live_date", ["live_date"],
                      "live", inclusive=False)
    return (m.where(F.col("live").isNotNull())
            .select("listing_id", "log_date", "tombstone_date", F.col("live.live_date").alias("live_date")))


def asof_live_details(raw_header: DataFrame, raw_detail: DataFrame) -> DataFrame:
    """Each daily header matched to the newest non-deleted detail written no later than it.

    The match is on write time, not day, and a detail may come from any day,
    so it uses the day-bucketed as-of: a promoted advert scraped thousands of
    times a day is split across its days.
    """
    headers = (daily_headers(raw_header, [])
               .select(F.col("finnkode").cast("bigint").alias("listing_id"),
                       F.col("day").alias("load_date"), "load_time"))
    live = (raw_detail.where(~F.col("deleted"))
            .select(F.col("finnkode").cast("bigint").alias("listing_id"), "load_time",
                    utc_day("load_date").alias("detail_date"))
            .groupBy("listing_id", "load_time").agg(F.max("detail_date").alias("detail_date")))
    m = asof_backward_by_day(headers, live, "listing_id", "load_time", "load_time",
                             ["detail_date", "load_time"], "live")
    return m.select("listing_id", "load_date", F.col("live.detail_date").alias("detail_date"),
                    F.col("live.load_time").alias("detail_load_time"),
                    F.col("live").isNull().alias("deleted"))


def snapshot_rows(pairs: DataFrame, raw_header: DataFrame, raw_detail: DataFrame,
                  run_time: Column | None = None, decode: bool = True) -> DataFrame:
    """Snapshot rows for the given log pairs (columns ``listing_id``, ``log_date``).

    With ``decode`` false the payloads stay as stored text and a ``_live``
    flag says whether they count; the summary uses this to decode only each
    advert's latest row.
    """
    m = asof_backward_many(pairs, "listing_id", "log_date", {"h": _days(raw_header), "d": _days(raw_detail)})
    per_day = (m.where(F.col("h").isNotNull()).groupBy("listing_id", F.col("h.day").alias("load_date"))
               .agg(F.max_by("d.day", "log_date").alias("detail_date")))
    headers = _last_writes(daily_headers(raw_header, HEADER_PAYLOAD), "load_date", HEADER_PAYLOAD, "h")
    found = _last_writes(daily_details(raw_detail, DETAIL_PAYLOAD), "detail_date", DETAIL_PAYLOAD, "d")
    per_day = per_day.join(headers, ["listing_id", "load_date"]).join(found, ["listing_id", "detail_date"], "left")
    h, d = F.col("h"), F.col("d")
    live = d.isNotNull() & ~F.coalesce(d["deleted"], F.lit(False))
    rows = per_day.select(
        "listing_id", "load_date",
        cleaning.clean_title(h["title"]).alias("title"),
        h["location"].alias("location"),
        cleaning.clean_year(h["year"]).alias("year"),
        cleaning.clean_km(h["km"]).alias("km"),
        cleaning.clean_price(h["price"]).alias("price"),
        cleaning.is_sold(h["price"]).alias("sold"),
        d["properties"].alias("properties"),
        d["equipment"].alias("equipment"),
        d["information"].alias("information"),
        live.alias("_live"),
        F.lit(False).alias("deleted"),
        (run_time if run_time is not None else F.current_timestamp()).alias("load_time"),
        cleaning.clean_url(h["url"]).alias("url"),
    )
    if not decode:
        return rows
    return decode_payloads(rows, F.col("_live")).select(*SNAPSHOT_COLUMNS)


def daily_snapshot(ingest_log: DataFrame, raw_header: DataFrame, raw_detail: DataFrame,
                   run_time: Column | None = None, decode: bool = True) -> DataFrame:
    """Full rebuild of the snapshot over every log pair."""
    return snapshot_rows(log_pairs(ingest_log), raw_header, raw_detail, run_time, decode)


def header_days(ingest_log: DataFrame, raw_header: DataFrame) -> DataFrame:
    """Location, price and sold flag of every snapshot day, without reading any details."""
    m = asof_backward_many(log_pairs(ingest_log), "listing_id", "log_date",
                           {"h": _header_side(raw_header, ["location", "price"])})
    days = m.where(F.col("h").isNotNull()).groupBy("listing_id", F.col("h.day").alias("load_date")).agg(
        F.any_value("h").alias("h"))
    return days.select("listing_id", "load_date", F.col("h.location").alias("location"),
                       cleaning.clean_price("h.price").alias("price"), cleaning.is_sold("h.price").alias("sold"))


def cut_at(df: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows whose UTC day of ``load_date`` is on or before ``day`` (pushed to the scan)."""
    return df.where(before_day_end("load_date", day))


def snapshot_range(ingest_log: DataFrame, raw_header: DataFrame, raw_detail: DataFrame,
                   start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Snapshot rows dated from ``start`` through ``end``.

    A snapshot row is dated by its header, which is never later than its log
    day, so log days and header days before ``start`` cannot produce a row in
    range and are not read. Details of any earlier day can still match.
    """
    a, b = as_date(start), as_date(end)
    if b < a:
        return daily_snapshot(ingest_log.limit(0), raw_header.limit(0), raw_detail.limit(0))
    lo = F.lit(midnight_instant(a))
    snap = daily_snapshot(ingest_log.where(F.col("load_date") >= lo),
                          raw_header.where(F.col("load_date") >= lo), raw_detail)
    return snap.where(F.col("load_date").between(F.lit(a), F.lit(b)))


def asof_day_match(headers: DataFrame, details: DataFrame, order: list[str]) -> DataFrame:
    """Match each daily header to the newest daily detail on or before its day.

    ``headers`` and ``details`` are observations with ``listing_id``,
    ``load_date`` (DATE) and the ``order`` columns; ``details`` also has
    ``deleted``. Both are first reduced to the greatest ``order`` per advert
    and day.
    """
    from carledger.operators.latest import latest_per_key
    desc = [F.col(c).desc() for c in order]
    h = latest_per_key(headers, ["listing_id", "load_date"], desc).select("listing_id", "load_date")
    d = (latest_per_key(details, ["listing_id", "load_date"], desc)
         .select("listing_id", F.col("load_date").alias("detail_date"), "deleted"))
    m = asof_backward(h, d, "listing_id", "load_date", "detail_date", ["detail_date", "deleted"], "d")
    return m.select("listing_id", "load_date", F.col("d.detail_date").alias("detail_date"),
                    F.col("d.deleted").alias("deleted"))
