"""Brings the stored daily snapshot up to date without reading all history.

A snapshot row may depend on a header or on details of any age. So between
runs the store keeps a base: for each advert the few landing rows up to some
day that later days can still match. A run then reads the landing rows since
that day and the base, for the adverts that have new rows. The base day lies
some weeks before the marker, which is how late a row may land and still be
found among the recent days. Adverts with rows that land even later are worked
out from their whole history, which only then is read.

Landing rows count from the day of their ``load_time`` on, so a row that is
filed under an old day but was written after the last run is new.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carledger.functions.dates import as_date, before_day_end, midnight_instant, utc_day
from carledger.operators.latest import latest_per_key, newest_first
from carledger.plans import snapshot as snap
from carledger.sources.store import REMOVED, TableStore

SNAPSHOT_TABLE = "listing_daily"
BASE_MARKER = "listing_daily_base"
LATE_DAYS = 14
#: What the snapshot takes from each landing table, besides its key and times.
PAYLOAD = {"ingest_log": [], "raw_header": snap.HEADER_PAYLOAD, "raw_detail": snap.DETAIL_PAYLOAD}
CHANGE_COLUMNS = ["listing_id", "load_date", "change", "title", "location", "year", "km", "price", "sold",
                  "properties", "equipment", "information", "url"]


def visible(rows: DataFrame, day: dt.date | str) -> DataFrame:
    """The landing rows that were there at the end of ``day``, filed under it or an earlier one."""
    return rows.where(before_day_end("load_date", day) & before_day_end("load_time", day))


def _after(column: str, day: dt.date) -> Column:
    return F.col(column) >= F.lit(midnight_instant(day + dt.timedelta(days=1)))


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def base_rows(tables: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """The landing rows through ``day`` that snapshots of later days can depend on.

    Per advert these are the last logged day, the newest header, the newest
    details, and the newest details on or before the last logged day.
    """
    until = {name: rows.where(before_day_end("load_date", day)).withColumn("_day", utc_day("load_date"))
             for name, rows in tables.items()}
    newest = {name: latest_per_key(rows, ["finnkode"], newest_first(["_day", "load_time"], PAYLOAD[name])) for name, rows in until.items()}
    logged = newest["ingest_log"].select("finnkode", F.col("_day").alias("_logged"))
    at_log = until["raw_detail"].join(logged, "finnkode").where(F.col("_day") <= F.col("_logged")).drop("_logged")
    at_log = latest_per_key(at_log, ["finnkode"], newest_first(["_day", "load_time"], PAYLOAD["raw_detail"]))
    newest["raw_detail"] = newest["raw_detail"].unionByName(at_log).distinct()
    return {name: rows.drop("_day") for name, rows in newest.items()}


def _base_table(name: str, day: dt.date) -> str:
    return f"{BASE_MARKER}_{day:%Y%m%d}_{name}"


def catch_up(store: TableStore, run_date: dt.date | str, late_days: int = LATE_DAYS, run_time: Column | None = None) -> DataFrame:
    """Bring ``listing_daily`` from its marker to ``run_date``; the rows that changed.

    Afterwards the table equals a full rebuild from the rows visible at the
    run date. ``change`` is ``added``, ``changed`` or ``removed``; a removed
    row has the values it had. A store without a snapshot gets all of it. A run
    date before the marker changes nothing. A run that failed can be repeated:
    the markers move last, and the new base lies beside the old one.
    """
    end = as_date(run_date)
    marker = store.marker_day(SNAPSHOT_TABLE) if store.exists(SNAPSHOT_TABLE) else None
    base_day = store.marker_day(BASE_MARKER) if marker else None
    if run_time is None:
        run_time = F.lit(midnight_instant(end + dt.timedelta(days=1)))
    tables = {name: visible(store.read(name), end).select("finnkode", "load_date", "load_time", *columns) for name, columns in PAYLOAD.items()}
    if marker and end < marker:
        return _published(store.read(SNAPSHOT_TABLE).limit(0).withColumn("change", F.lit("")))
    needed, touched, old = tables, None, {}
    if marker:
        fresh = {name: rows.where(_after("load_date", marker) | _after("load_time", marker)) for name, rows in tables.items()}
        touched = store.stage("touched", _union(
            rows.select("finnkode", "load_date") for rows in fresh.values()).groupBy("finnkode").agg(F.min("load_date").alias("first")))
    if base_day:
        base = {name: store.read(_base_table(name, base_day)) for name in tables}
        late = touched.where(before_day_end("first", base_day)).select("finnkode")
        old = {} if late.isEmpty() else {
            name: rows.where(before_day_end("load_date", base_day)).join(late, "finnkode", "left_semi") for name, rows in tables.items()}
        needed = {name: _union([rows.where(_after("load_date", base_day)), base[name], *([old[name]] if old else [])])
                  for name, rows in tables.items()}
    else:
        base, late = None, None
    chosen = needed if touched is None else {name: rows.join(touched, "finnkode", "left_semi") for name, rows in needed.items()}
    rows = snap.snapshot_rows(snap.log_pairs(chosen["ingest_log"]), chosen["raw_header"], chosen["raw_detail"], run_time)
    if marker:
        rows = store.stage("redone", rows)
        changes = store.stage("changes", _differences(rows, _stored_rows(store, touched, base, late)))
        stored = changes.select(*snap.SNAPSHOT_COLUMNS, (F.col("change") == "removed").alias(REMOVED))
        store.upsert(SNAPSHOT_TABLE, stored, ["listing_id", "load_date"], partition_col="load_date")
    else:
        store.create(SNAPSHOT_TABLE, rows, ["listing_id", "load_date"], [], partition_col="load_date")
        changes = store.read(SNAPSHOT_TABLE).withColumn("change", F.lit("added"))
    next_base = max(filter(None, [base_day, end - dt.timedelta(days=late_days)]))
    if next_base != base_day or old:
        for name, kept in base_rows(needed, next_base).items():
            store.overwrite(_base_table(name, next_base), kept)
    store.set_markers({SNAPSHOT_TABLE: end, BASE_MARKER: next_base})
    return _published(changes)


def _stored_rows(store: TableStore, touched: DataFrame, base: dict | None, late: DataFrame | None) -> DataFrame:
    """The stored rows that were worked out anew: those since each advert's header in the base."""
    keys = touched.select(F.col("finnkode").alias("listing_id"))
    if base:
        since = base["raw_header"].join(late, "finnkode", "left_anti").select(
            F.col("finnkode").alias("listing_id"), utc_day("load_date").alias("_since"))
        keys = keys.join(since, "listing_id", "left")
    else:
        keys = keys.withColumn("_since", F.lit(None).cast("date"))
    # The earliest of these days prunes the partitions read, unless some advert needs all.
    first, every = keys.agg(F.min("_since"), F.max(F.col("_since").isNull())).first()
    stored = store.read(SNAPSHOT_TABLE)
    if first and not every:
        stored = stored.where(F.col("load_date") >= F.lit(first))
    return stored.join(keys, "listing_id").where(F.col("_since").isNull() | (F.col("load_date") >= F.col("_since"))).drop("_since")


def _differences(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows by which ``new`` differs from ``old``, as they are in ``new``; removed ones as they were."""
    compared = [c for c in snap.SNAPSHOT_COLUMNS if c not in ("listing_id", "load_date", "load_time")]

    def values(side: str) -> Column:
        # Maps can't be compared; their sorted entries can.
        return F.struct(*[F.array_sort(F.map_entries(F.col(f"{side}.{c}"))) if c == "properties" else F.col(f"{side}.{c}") for c in compared])

    key = ["listing_id", "load_date"]
    a, b = (df.select(*key, F.struct(*snap.SNAPSHOT_COLUMNS).alias(side)) for df, side in ((new, "new"), (old, "old")))
    both = a.join(b, key, "full").where(F.col("new").isNull() | F.col("old").isNull() | ~values("new").eqNullSafe(values("old")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(change.alias("change"), F.coalesce("new", "old").alias("row")).select("change", "row.*")


def _published(changes: DataFrame) -> DataFrame:
    return changes.select(*CHANGE_COLUMNS)
