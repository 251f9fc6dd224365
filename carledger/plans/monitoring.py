"""Load monitoring over the landing tables: volumes, extents, duplicates, rule checks.

Each job runs the same aggregate over the three landing tables and stacks
the results with ``unionByName``; every per-table part is an ordinary
partial/final aggregate keyed by day, so the work splits across the cluster
and a hot advert only adds rows to the partial counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carledger.functions import cleaning
from carledger.functions.dates import as_date, midnight_instant, utc_day, utc_midnight
from carledger.operators.latest import daily_headers
from carledger.plans.messages import decode_messages, header_rows, winning_observations


def _stack(tables: Mapping[str, DataFrame], build: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = build(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def load_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct adverts and (for details) tombstones per table and UTC day."""
    def build(name: str, df: DataFrame) -> DataFrame:
        tomb = (F.count(F.when(F.col("deleted"), 1)) if "deleted" in df.columns
                else F.lit(None).cast("bigint"))
        return (df.groupBy(utc_day("load_date").alias("load_date"))
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_distinct("finnkode").alias("listings"), tomb.alias("tombstones"))
                .select(F.lit(name).alias("table_name"), "load_date", "row_count", "listings", "tombstones"))
    return _stack(tables, build)


def date_extent(tables: Mapping[str, DataFrame]) -> DataFrame:
    """First day, last day and inclusive span per table."""
    def build(name: str, df: DataFrame) -> DataFrame:
        ext = df.agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi"))
        return ext.select(F.lit(name).alias("table_name"), utc_day("lo").alias("first_day"),
                          utc_day("hi").alias("last_day"),
                          (F.datediff(utc_day("hi"), utc_day("lo")) + 1).alias("days"))
    return _stack(tables, build)


def latest_loaded_day(tables: Mapping[str, DataFrame], run_date: dt.date | str, lookback_days: int,
                      fallback: dt.date | str) -> DataFrame:
    """Newest day with rows in the look-back window ending on the run date, else the fallback day."""
    r = as_date(run_date)
    lo = midnight_instant(r - dt.timedelta(days=lookback_days))
    hi = midnight_instant(r + dt.timedelta(days=1))

    def build(name: str, df: DataFrame) -> DataFrame:
        window = df.where((F.col("load_date") >= F.lit(lo)) & (F.col("load_date") < F.lit(hi)))
        return window.agg(F.max("load_date").alias("m")).select(
            F.lit(name).alias("table_name"),
            F.coalesce(utc_day("m"), F.lit(as_date(fallback))).alias("latest_day"))
    return _stack(tables, build)


def landing_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and day: rows beyond one per (advert, load_date), and exact repeats."""
    def build(name: str, df: DataFrame) -> DataFrame:
        # Count each distinct whole row once per day. Long texts are shuffled as one 256-bit hash.
        texts = [c for c, kind in df.dtypes if kind == "string"]
        hashed = df.withColumn("_texts", F.sha2(F.to_json(F.struct(*texts)), 256)).drop(*texts) if texts else df
        per_row = (hashed.groupBy(*hashed.columns).agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("_day", utc_day("load_date")))
        return (per_row.groupBy("_day").agg(
                    F.sum("_n").alias("_rows"),
                    F.count(F.lit(1)).alias("_distinct_rows"),
                    F.count_distinct("finnkode", "load_date").alias("_pairs"))
                .select(F.lit(name).alias("table_name"), F.col("_day").alias("load_date"),
                        (F.col("_rows") - F.col("_pairs")).cast("bigint").alias("extra_rows"),
                        (F.col("_rows") - F.col("_distinct_rows")).cast("bigint").alias("exact_repeats"))
                .where((F.col("extra_rows") > 0) | (F.col("exact_repeats") > 0)))
    return _stack(tables, build)


def _url_mismatch() -> Column:
    """The url's finnkode parameter (quotes removed) is absent or differs from the key."""
    param = cleaning.url_param(F.col("url"), "finnkode")
    return F.col("url").isNotNull() & F.coalesce(param != F.col("finnkode").cast("string"), F.lit(True))


def landing_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per landing row and structural problem it has."""
    def build(name: str, df: DataFrame) -> DataFrame:
        day, time_day = utc_day("load_date"), utc_day("load_time")
        checks = [
            (F.col("load_date") != F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400), "date_not_midnight"),
            (time_day < day, "time_before_day"),
            (time_day > day, "late_write"),
        ]
        if "url" in df.columns:
            checks.append((_url_mismatch(), "url_mismatch"))
        problems = F.filter(F.array(*[F.when(c, F.lit(p)) for c, p in checks]), lambda p: p.isNotNull())
        return df.select(F.lit(name).alias("table_name"), "finnkode", "load_date", "load_time",
                         F.explode(problems).alias("problem"))
    return _stack(tables, build)


def cleaning_failures(raw_header: DataFrame) -> DataFrame:
    """Raw year, km and price texts that cleaning turns into NULL, with counts."""
    fields = F.array(
        F.when(F.col("year").isNotNull() & cleaning.clean_year("year").isNull(),
               F.struct(F.lit("year").alias("field"), F.col("year").alias("raw_value"))),
        F.when(F.col("km").isNotNull() & cleaning.clean_km("km").isNull(),
               F.struct(F.lit("km").alias("field"), F.col("km").alias("raw_value"))),
        F.when(F.col("price").isNotNull() & ~cleaning.is_sold("price") & cleaning.clean_price("price").isNull(),
               F.struct(F.lit("price").alias("field"), F.col("price").alias("raw_value"))),
    )
    failures = raw_header.select("finnkode", F.explode(F.filter(fields, lambda f: f.isNotNull())).alias("f"))
    return (failures.groupBy(F.col("f.field").alias("field"), F.col("f.raw_value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("finnkode").alias("listings")))


COMPARED = ("title", "location", "year", "km", "price")


def ingest_reconciliation(advert_messages: DataFrame, raw_header: DataFrame) -> DataFrame:
    """Advert-days that only one of messages and header table has, or that differ in their raw text.

    Only header days within the span of the messages count; the span is
    found first and then cuts the header scan. Both sides have one row per
    advert and day before they meet.
    """
    def daily(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(F.col("finnkode").cast("bigint").alias("listing_id"), utc_day("load_date").alias("load_date"),
                           F.struct(*COMPARED).alias(side))

    span = advert_messages.agg(utc_midnight(utc_day(F.min("received_at"))).alias("first"),
                               utc_midnight(F.date_add(utc_day(F.max("received_at")), 1)).alias("end"))
    spanned = raw_header.where((F.col("load_date") >= span.select("first").scalar())
                               & (F.col("load_date") < span.select("end").scalar()))
    sent = daily(header_rows(winning_observations(decode_messages(advert_messages))), "sent")
    landed = daily(daily_headers(spanned, COMPARED), "landed")
    unequal = F.array_compact(F.array(*[
        F.when(~F.col(f"sent.{c}").eqNullSafe(F.col(f"landed.{c}")), F.lit(c)) for c in COMPARED]))
    problem = (F.when(F.col("landed").isNull(), "not_landed").when(F.col("sent").isNull(), "no_message")
               .when(F.size(unequal) > 0, "differs"))
    return (sent.join(landed, ["listing_id", "load_date"], "full")
            .select("listing_id", "load_date", problem.alias("problem"),
                    F.when(problem == "differs", unequal).alias("differing"))
            .where(F.col("problem").isNotNull()))
