"""How long adverts stay unsold, and how many there are over spans of days.

The reports on unsold stock start from daily offers (price, sold flag,
location and model year per advert and day). Adverts are counted per number of
days before anything is ranked or added up, so a popular location or model
year reaches that step as one row per number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carledger.functions.dates import utc_day
from carledger.plans.lifecycle import derived_lifecycle_columns, lifecycle_aggregates

#: Size of a digest as a power of 2; estimates are then off by less than 1 % in most cases.
DIGEST_BITS = 14


def _offers(daily: DataFrame) -> DataFrame:
    """One row per advert: location, model year band and sold flag of its latest day, and its dates."""
    latest = F.max_by(F.struct("location", "year", "sold"), "load_date").alias("latest")
    return daily.groupBy("listing_id").agg(latest, *lifecycle_aggregates()).select(
        "latest.location", (F.col("latest.year") - F.col("latest.year") % 5).alias("year_from"), "latest.sold",
        "load_date_first", "load_date_latest", "sold_date", derived_lifecycle_columns()[1])


def unsold_stock_age(daily: DataFrame, stale_days: int = 7) -> DataFrame:
    """Exact median and 90th percentile of days on offer, by location and five-year band of model years.

    Counts adverts that are not sold and were seen within ``stale_days`` of
    the table's last day.
    """
    last_day = daily.agg(F.max("load_date")).scalar()
    group = ["location", "year_from"]
    unsold = _offers(daily).where(~F.col("sold") & (F.datediff(last_day, "load_date_latest") <= stale_days))
    counts = unsold.groupBy(*group, F.datediff(last_day, "load_date_first").alias("days")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    ranked = counts.select(*group, "days", F.sum("n").over(whole).alias("total"), F.sum("n").over(whole.orderBy("days")).alias("rank"))

    def at(tenths: int) -> Column:
        return F.min(F.when(F.col("rank") * 10 >= F.col("total") * tenths, F.col("days")))

    return ranked.groupBy(*group).agg(F.max("total").alias("unsold_listings"), at(5).alias("median_days"), at(9).alias("p90_days"))


def unsold_share_by_age(daily: DataFrame) -> DataFrame:
    """Share of adverts still unsold after each number of days, by five-year band of model years.

    Adverts that never sold count as on offer for as long as they were seen
    (the Kaplan-Meier estimate), so recent ones don't pass for hard to sell.
    """
    sold = F.col("sold_date").isNotNull()
    days = F.when(sold, F.col("lead_time_sold")).otherwise(F.datediff("load_date_latest", "load_date_first"))
    counts = _offers(daily).groupBy("year_from", days.alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(sold, 1)).alias("sold_listings"))
    band = Window.partitionBy("year_from")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(band.orderBy(F.desc("days"))))
    still = F.product(1 - F.col("sold_listings") / F.col("at_risk")).over(band.orderBy("days"))
    return at_risk.withColumn("unsold_share", still).where("sold_listings > 0").select(
        "year_from", "days", "at_risk", "sold_listings", "unsold_share")


def daily_digests(raw_header: DataFrame, bits: int = DIGEST_BITS) -> DataFrame:
    """One small sketch per day of the adverts seen on it; sketches of several days can be merged."""
    return raw_header.groupBy(utc_day("load_date").alias("load_date")).agg(F.hll_sketch_agg("finnkode", bits).alias("digest"))


def rolling_distinct_listings(digests: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Estimated distinct adverts over the last days, for each day with a digest and each length in ``spans``.

    Only digests are read. Each is handed to the days whose span it falls in.
    """
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago")
    handed = digests.select("load_date", "digest", ago).select(
        F.date_add("load_date", F.col("ago")).alias("load_date"), "ago", "digest")

    def estimate(days: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("digest")))).cast("double").alias(f"listings_{days}d")

    # A day without rows has no digest of its own, which would have come 0 days ago.
    return handed.groupBy("load_date").agg(F.min("ago").alias("own"), *map(estimate, spans)).where("own = 0").drop("own")
