"""Jobs over advert headers: cleaning, daily deduplication and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carledger.functions import cleaning
from carledger.functions.dates import as_date, before_day_end, midnight_instant
from carledger.operators.latest import daily_headers, latest_per_key

RAW_HEADER_COLUMNS = ["finnkode", "load_date", "load_time", "title", "location",
                      "year", "km", "price", "url"]


def daily_dedupe(raw_header: DataFrame) -> DataFrame:
    """Last write per advert and day, raw columns unchanged."""
    return daily_headers(raw_header).select(*RAW_HEADER_COLUMNS)


def cleaned_daily_headers(raw_header: DataFrame) -> DataFrame:
    """Deduplicated daily headers, cleaned: one row per (listing_id, load_date DATE)."""
    return cleaning.clean_headers(daily_dedupe(raw_header))


def daily_prices(raw_header: DataFrame) -> DataFrame:
    """Price and sold flag per advert and day: all that price histories read."""
    return daily_headers(raw_header, ["price"]).select(
        F.col("finnkode").cast("bigint").alias("listing_id"), F.col("day").alias("load_date"),
        cleaning.clean_price("price").alias("price"), cleaning.is_sold("price").alias("sold"))


def daily_offers(raw_header: DataFrame) -> DataFrame:
    """Like :func:`daily_prices`, with location and model year."""
    return daily_headers(raw_header, ["price", "location", "year"]).select(
        F.col("finnkode").cast("bigint").alias("listing_id"), F.col("day").alias("load_date"),
        cleaning.clean_price("price").alias("price"), cleaning.is_sold("price").alias("sold"),
        "location", cleaning.clean_year("year").alias("year"))


def latest_per_listing(raw_header: DataFrame) -> DataFrame:
    """Newest daily header of every advert, cleaned."""
    daily = cleaned_daily_headers(raw_header)
    return latest_per_key(daily, ["listing_id"], [F.col("load_date").desc()])


def point_in_time(raw_header: DataFrame, day: dt.date | str) -> DataFrame:
    """State of every advert as of the end of ``day``.

    The cut is a range predicate on the raw ``load_date`` so it reaches the
    Parquet scan; rows after the day are never read.
    """
    cut = raw_header.where(before_day_end("load_date", day))
    return latest_per_listing(cut)


def listing_lookup(raw_header: DataFrame, keys: DataFrame) -> DataFrame:
    """Full cleaned daily history of the adverts listed in ``keys`` (column ``listing_id``).

    A left-semi join does the lookup, so a key set of any size works: a small
    one is broadcast by the planner, a large one is shuffled.
    """
    wanted = keys.select(F.col("listing_id").cast("bigint").alias("finnkode")).distinct()
    picked = raw_header.join(wanted, "finnkode", "left_semi")
    return cleaned_daily_headers(picked)


def default_lookup_keys(raw_header: DataFrame, promoted: int = 9000001, others: int = 3) -> DataFrame:
    """The promoted advert plus the ``others`` smallest other keys."""
    smallest = (raw_header.select("finnkode").where(F.col("finnkode") != promoted)
                .distinct().orderBy("finnkode").limit(others))
    promoted_row = raw_header.sparkSession.range(1).select(F.lit(promoted).cast("bigint").alias("finnkode"))
    return smallest.unionByName(promoted_row).select(F.col("finnkode").alias("listing_id"))


def listing_urls(ingest_log: DataFrame, prefix: str = cleaning.DEFAULT_URL_PREFIX) -> DataFrame:
    """Page address of every logged advert."""
    keys = ingest_log.select(F.col("finnkode").cast("bigint").alias("listing_id")).distinct()
    return keys.select("listing_id", cleaning.listing_url("listing_id", prefix).alias("url"))


def url_keys(*tables: DataFrame) -> DataFrame:
    """Advert key recovered from every distinct stored page address."""
    urls = None
    for t in tables:
        u = t.select("url").where(F.col("url").isNotNull())
        urls = u if urls is None else urls.unionByName(u)
    urls = urls.distinct()
    return urls.select("url", cleaning.key_from_url("url").alias("listing_id"))


def day_slice(ingest_log: DataFrame, day: dt.date | str) -> DataFrame:
    """Adverts logged on one day, with their number of log rows that day."""
    d = as_date(day)
    lo = midnight_instant(d)
    hi = midnight_instant(d + dt.timedelta(days=1))
    rows = ingest_log.where((F.col("load_date") >= F.lit(lo)) & (F.col("load_date") < F.lit(hi)))
    return (rows.groupBy(F.col("finnkode").cast("bigint").alias("listing_id"))
            .agg(F.count(F.lit(1)).alias("log_rows"))
            .select("listing_id", F.lit(d).alias("load_date"), "log_rows"))
