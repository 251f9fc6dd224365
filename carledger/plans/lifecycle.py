"""Per-advert price movement and time to sale, and the market views built on it.

All jobs start from cleaned daily headers: one row per advert and day with
``price`` (NULL when sold or unparsable) and ``sold``. The lifecycle itself
is one ``groupBy(listing_id)`` whose aggregates all combine map-side, so an
advert with a very long history costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carledger.functions.dates import utc_day

LATEST_FIELDS = ("title", "location", "year", "km", "url", "sold")


def lifecycle_aggregates(day: str = "load_date") -> list[Column]:
    """Aggregates of one advert's daily rows (``price``, ``sold`` and ``day``)."""
    unsold_day = F.when(~F.col("sold"), F.col(day))
    return [
        F.min(day).alias("load_date_first"),
        F.max(day).alias("load_date_latest"),
        F.min_by("price", unsold_day).alias("price_first"),
        F.max_by("price", unsold_day).alias("price_last"),
        F.min(F.when(F.col("sold"), F.col(day))).alias("sold_date"),
    ]


def derived_lifecycle_columns() -> list[Column]:
    return [
        (F.col("price_last") - F.col("price_first")).alias("price_delta"),
        F.datediff("sold_date", "load_date_first").alias("lead_time_sold"),
    ]


def lifecycle(daily: DataFrame, key: str = "listing_id") -> DataFrame:
    """One row per advert: first/latest day, latest header fields, price movement, sale."""
    latest = F.max_by(F.struct(*[F.col(c) for c in LATEST_FIELDS]), F.col("load_date")).alias("_latest")
    agg = daily.groupBy(key).agg(latest, *lifecycle_aggregates())
    return agg.select(
        key,
        *[F.col("_latest")[c].alias(c) for c in ("title", "location", "year", "km", "url")],
        "load_date_first", "load_date_latest", "price_first", "price_last",
        derived_lifecycle_columns()[0],
        F.col("_latest")["sold"].alias("sold"),
        "sold_date",
        derived_lifecycle_columns()[1],
    )


def price_lifecycle(daily: DataFrame, key: str = "listing_id") -> DataFrame:
    """The price and date columns of the lifecycle only."""
    sold_latest = F.max_by("sold", "load_date").alias("sold")
    agg = daily.groupBy(key).agg(sold_latest, *lifecycle_aggregates())
    return agg.select(key, "load_date_first", "load_date_latest", "price_first", "price_last",
                      derived_lifecycle_columns()[0], "sold", "sold_date", derived_lifecycle_columns()[1])


def listing_history(daily: DataFrame) -> DataFrame:
    """Each advert's days as one array of (load_date, price, sold), ascending by day.

    The array holds one element per day the advert was seen, so its size is
    bounded by the calendar, not by the number of raw writes.
    """
    return (daily.groupBy("listing_id")
            .agg(F.array_sort(F.collect_list(F.struct("load_date", "price", "sold"))).alias("history"))
            .select("listing_id", "history", F.size("history").alias("days")))


def carry_forward_price(daily: DataFrame) -> DataFrame:
    """Asking price per day, a sold day taking the latest earlier unsold day's price."""
    before = (Window.partitionBy("listing_id").orderBy("load_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    last_unsold = F.last(F.when(~F.col("sold"), F.struct("price")), ignorenulls=True).over(before)
    return daily.select(
        "listing_id", "load_date", "sold",
        F.when(~F.col("sold"), F.col("price")).otherwise(last_unsold["price"]).alias("asking_price"),
    )


def price_changes(daily: DataFrame) -> DataFrame:
    """Changes of asking price between consecutive priced (unsold, valid) days."""
    priced = daily.where(~F.col("sold") & F.col("price").isNotNull())
    w = Window.partitionBy("listing_id").orderBy("load_date")
    prev = priced.select(
        "listing_id", "load_date", "price",
        F.lag("load_date").over(w).alias("prev_date"),
        F.lag("price").over(w).alias("prev_price"),
    )
    return (prev.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
            .select("listing_id", "load_date", "prev_date", "prev_price", "price",
                    (F.col("price") - F.col("prev_price")).alias("price_change")))


def price_cuts_per_day(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("price_change") < 0, 1)).alias("cuts"),
        F.count(F.when(F.col("price_change") > 0, 1)).alias("raises"),
        F.coalesce(F.sum(F.when(F.col("price_change") < 0, -F.col("price_change").cast("bigint"))),
                   F.lit(0).cast("bigint")).alias("total_cut"),
    ))


def relisted_listings(daily: DataFrame) -> DataFrame:
    """Adverts marked sold that later came back unsold.

    A running frame over the days in descending order finds, for every day,
    the nearest later unsold day; the earliest sold day that has one is the
    sale that was undone.
    """
    later_first = (Window.partitionBy("listing_id").orderBy(F.col("load_date").desc())
                   .rowsBetween(Window.unboundedPreceding, -1))
    next_unsold = F.last(F.when(~F.col("sold"), F.struct("load_date", "price")),
                         ignorenulls=True).over(later_first)
    flagged = daily.select("listing_id", "load_date", "sold", next_unsold.alias("_next"))
    agg = flagged.groupBy("listing_id").agg(
        F.min_by(F.struct(F.col("load_date").alias("sold_date"), F.col("_next").alias("n")),
                 F.when(F.col("sold") & F.col("_next").isNotNull(), F.col("load_date"))).alias("_first"),
        F.max_by("sold", "load_date").alias("sold_now"),
    )
    return (agg.where(F.col("_first").isNotNull())
            .select("listing_id", F.col("_first.sold_date").alias("sold_date"),
                    F.col("_first.n.load_date").alias("relisted_date"),
                    F.col("_first.n.price").alias("relisted_price"), "sold_now"))


def daily_market_counts(daily: DataFrame) -> DataFrame:
    """Adverts seen, new adverts, sold rows, first sales and priced rows per day."""
    per_listing = daily.groupBy("listing_id").agg(
        F.min("load_date").alias("first_day"),
        F.min(F.when(F.col("sold"), F.col("load_date"))).alias("first_sold_day"),
    )
    firsts = (per_listing.select(F.col("first_day").alias("load_date"), F.lit(1).alias("new"), F.lit(0).alias("fs"))
              .unionByName(per_listing.where(F.col("first_sold_day").isNotNull())
                           .select(F.col("first_sold_day").alias("load_date"), F.lit(0).alias("new"),
                                   F.lit(1).alias("fs")))
              .groupBy("load_date").agg(F.sum("new").cast("bigint").alias("new_listings"),
                                        F.sum("fs").cast("bigint").alias("first_sold")))
    per_day = daily.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("sold"), 1)).alias("sold_rows"),
        F.count(F.when(~F.col("sold") & F.col("price").isNotNull(), 1)).alias("priced"),
    )
    return (per_day.join(firsts, "load_date", "left")
            .select("load_date", "listings",
                    F.coalesce("new_listings", F.lit(0).cast("bigint")).alias("new_listings"),
                    "sold_rows",
                    F.coalesce("first_sold", F.lit(0).cast("bigint")).alias("first_sold"),
                    "priced"))


def stale_listings(daily: DataFrame, days: int = 7) -> DataFrame:
    """Adverts whose latest day is more than ``days`` before the table's last day, unsold.

    The table's last day is a scalar subquery, evaluated once.
    """
    latest = daily.groupBy("listing_id").agg(
        F.max_by(F.struct("load_date", "sold", "price"), "load_date").alias("_l"))
    last_day = daily.agg(F.max("load_date")).scalar()
    return (latest
            .where((F.col("_l.load_date") < F.date_sub(last_day, days)) & ~F.col("_l.sold"))
            .select("listing_id", F.col("_l.load_date").alias("last_seen"),
                    F.col("_l.price").alias("last_price"),
                    F.datediff(last_day, F.col("_l.load_date")).alias("days_since")))


def approx_price_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of valid asking prices per day.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error about ``1/accuracy``) and merges sketches map-side.
    """
    priced = daily.where(~F.col("sold") & F.col("price").isNotNull())
    return (priced.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("priced"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"))
        .select("load_date", "priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_listings_per_day(raw_header: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct adverts per day (HyperLogLog++, relative error ``rsd``) and exact rows.

    The sketch is a fixed-size buffer merged map-side, so a day with a
    billion rows costs the same shuffle as a day with a thousand.
    """
    day = utc_day("load_date")
    return (raw_header.groupBy(day.alias("load_date"))
            .agg(F.approx_count_distinct("finnkode", rsd).alias("listings_approx"),
                 F.count(F.lit(1)).alias("row_count")))


def lifecycle_of_observations(observations: DataFrame, order: list[str]) -> DataFrame:
    """Price lifecycle of raw price observations.

    ``observations`` has ``listing_id``, ``load_date`` (DATE), the raw price
    text ``price`` and the ``order`` columns; per advert and day the greatest
    ``order`` wins, its price is cleaned, and the advert's price lifecycle is
    computed from those daily rows.
    """
    from carledger.functions import cleaning
    from carledger.operators.latest import latest_per_key
    daily = latest_per_key(observations, ["listing_id", "load_date"], [F.col(c).desc() for c in order])
    cleaned = daily.select("listing_id", "load_date", cleaning.clean_price("price").alias("price"),
                           cleaning.is_sold("price").alias("sold"))
    return price_lifecycle(cleaned)


def price_cuts_before_sale(daily: DataFrame) -> DataFrame:
    """For each advert that sold: how many times and by how much its price was cut first.

    Cuts are price changes below zero on days up to the first sold day.
    ``cut_share`` is the total cut over the first asking price. Both inputs
    are per-advert aggregates, so the join is one shuffle on the advert key.
    """
    sales = (price_lifecycle(daily).where(F.col("sold_date").isNotNull())
             .select("listing_id", "sold_date", "lead_time_sold", "price_first"))
    cuts = price_changes(daily).where(F.col("price_change") < 0)
    joined = sales.join(cuts.select("listing_id", F.col("load_date").alias("cut_date"), "price_change"),
                        "listing_id", "left")
    before = F.col("cut_date") <= F.col("sold_date")
    return (joined.groupBy("listing_id", "sold_date", "lead_time_sold", "price_first").agg(
        F.count(F.when(before, 1)).alias("cuts_before_sale"),
        F.coalesce(F.sum(F.when(before, -F.col("price_change").cast("bigint"))), F.lit(0).cast("bigint"))
        .alias("total_cut"))
        .select("listing_id", "sold_date", "lead_time_sold", "cuts_before_sale", "total_cut",
                F.try_divide(F.col("total_cut").cast("double"), F.col("price_first")).alias("cut_share")))


def time_to_sale_quantiles(daily: DataFrame) -> DataFrame:
    """Median and 90th percentile of days to the first sale, by location and five-year band of model years.

    ``daily`` has ``location`` and ``year`` beside the price columns. The
    quantiles are exact: adverts are counted per number of days first, so a
    popular location reaches the ranking as one row per number of days.
    """
    latest = F.max_by(F.struct("location", "year"), "load_date").alias("latest")
    sales = (daily.groupBy("listing_id").agg(latest, *lifecycle_aggregates()).where(F.col("sold_date").isNotNull())
             .select("latest.*", derived_lifecycle_columns()[1].alias("days")))
    group = ["location", "year_from"]
    counts = (sales.groupBy("location", (F.col("year") - F.col("year") % 5).alias("year_from"), "days")
              .agg(F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy(*group)
    ranked = counts.select(*group, "days", F.sum("n").over(whole).alias("total"),
                           F.sum("n").over(whole.orderBy("days")).alias("rank"))
    return ranked.groupBy(*group).agg(
        F.max("total").alias("sold_listings"),
        F.min(F.when(F.col("rank") * 2 >= F.col("total"), F.col("days"))).alias("median_days"),
        F.min(F.when(F.col("rank") * 10 >= F.col("total") * 9, F.col("days"))).alias("p90_days"))
