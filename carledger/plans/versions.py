"""Dated versions of each advert, condensed from the daily snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A change in any of these starts a new version. Mileage changes daily and is not tracked.
TRACKED = ("title", "location", "year", "price", "sold", "properties", "equipment", "information")


def listing_versions(snapshot: DataFrame) -> DataFrame:
    """One row per run of snapshot days on which an advert's tracked columns stay the same.

    A version holds from its first day to the day before the next version;
    days without a snapshot row end nothing. Maps are compared as sorted
    entries, so the order of their keys does not matter. All steps work on
    one partitioning by advert, which has at most one row per day.
    """
    days = Window.partitionBy("listing_id").orderBy("load_date")
    state = F.struct(*[F.array_sort(F.map_entries(c)) if c == "properties" else F.col(c) for c in TRACKED])
    rows = snapshot.select("listing_id", "load_date", F.struct(*TRACKED).alias("row"), state.alias("state"))
    starts = rows.select("listing_id", "load_date", "row",
                         (~F.lag("state").over(days).eqNullSafe(F.col("state"))).cast("int").alias("starts"))
    numbered = starts.withColumn("version", F.sum("starts").over(days).cast("int"))
    runs = numbered.groupBy("listing_id", "version").agg(
        F.min("load_date").alias("valid_from"), F.count(F.lit(1)).cast("int").alias("days_seen"),
        F.min_by("row", "load_date").alias("row"))
    following = F.lead("valid_from").over(Window.partitionBy("listing_id").orderBy("version"))
    return runs.select("listing_id", "version", "valid_from", F.date_sub(following, 1).alias("valid_to"),
                       "days_seen", "row.*")
