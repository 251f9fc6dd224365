"""Jobs over stored advert details: decoding, features and equipment statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carledger.functions.dates import days_between_text, utc_day
from carledger.functions.features import feature_columns
from carledger.functions.payloads import decode_details
from carledger.operators.latest import DETAIL_TIE_BREAK, latest_per_key, newest_first


def newest_details(raw_detail: DataFrame) -> DataFrame:
    """Each advert's newest detail row by (load_date, load_time), decoded.

    Top-1 per key runs as a window with a group limit before and after the
    shuffle, so a promoted advert with millions of scrapes sends one row per
    map task to its reducer.
    """
    latest = latest_per_key(raw_detail, ["finnkode"],
                            newest_first(["load_date", "load_time"], DETAIL_TIE_BREAK))
    return decode_details(latest)


def vehicle_features(raw_detail: DataFrame) -> DataFrame:
    d = newest_details(raw_detail)
    return d.select("listing_id", *feature_columns(F.col("properties"), F.col("equipment"),
                                                   F.col("information")))


def equipment_item_counts(raw_detail: DataFrame) -> DataFrame:
    """Adverts listing each equipment item, from their newest details."""
    items = newest_details(raw_detail).select("listing_id", F.explode("equipment").alias("item"))
    return items.groupBy("item").agg(F.count(F.lit(1)).alias("listings"))


def property_key_counts(raw_detail: DataFrame) -> DataFrame:
    """Property names in the newest details: adverts holding each, distinct values."""
    pairs = newest_details(raw_detail).select(
        "listing_id", F.explode("properties").alias("property", "value"))
    return pairs.groupBy("property").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("value").alias("distinct_values"),
    )


def removed_listings(raw_header: DataFrame, raw_detail: DataFrame) -> DataFrame:
    """When each advert's page was taken down for good, and how long it had been up.

    An advert is removed when its latest stored day is a tombstone; the first
    day of that closing run of tombstones counts. Dates are text, and adverts
    still up have the date 1900-01-01 and a lead time of -1. Scrapes are reduced
    to one row per advert and day before the window.
    """
    gone = F.coalesce("deleted", F.lit(False))
    daily = (raw_detail.groupBy("finnkode", utc_day("load_date").alias("day"))
             .agg(F.max_by(gone, F.struct("load_time", ~gone)).alias("gone")))
    last_live = F.max(F.when(~F.col("gone"), F.col("day"))).over(Window.partitionBy("finnkode"))
    closing = F.col("gone") & F.coalesce(F.col("day") > F.col("last_live"), F.lit(True))
    per_listing = daily.withColumn("last_live", last_live).groupBy("finnkode").agg(
        F.min("day").alias("first_detail"), F.min(F.when(closing, F.col("day"))).alias("removed"))
    first_headers = raw_header.groupBy("finnkode").agg(utc_day(F.min("load_date")).alias("first_header"))
    dated = per_listing.join(first_headers, "finnkode", "left").select(
        F.col("finnkode").cast("bigint").alias("listing_id"),
        F.least("first_detail", "first_header").cast("string").alias("load_date_first"),
        F.col("removed").isNotNull().alias("deleted"),
        F.coalesce(F.col("removed").cast("string"), F.lit("1900-01-01")).alias("deleted_date"))
    lead = days_between_text(F.col("load_date_first"), F.col("deleted_date"))
    return dated.withColumn("lead_time_deleted", F.coalesce(lead, F.lit(-1)))
