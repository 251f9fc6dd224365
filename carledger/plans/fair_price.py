"""Expected asking prices from a linear model over all adverts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAGS = ("automatgir", "hengerfeste", "regnsensor", "cruisekontroll", "parkeringsensor", "xenon",
         "navigasjon", "servicehefte", "sportsseter", "tilstandsrapport")
CATEGORIES = ("drivstoff", "skinninterior")
MODEL_COLUMNS = ("listing_id", "price_last", "year", "km", "effekt", *FLAGS, *CATEGORIES)
#: Keeps the equations solvable when terms are redundant; too small to move a price.
TINY_PENALTY = 1e-10


def fair_price_estimates(summary: DataFrame) -> DataFrame:
    """Each advert's asking price beside the price that its age, mileage, power and equipment suggest.

    The logarithm of the last price is fitted by least squares over all
    adverts with a price and plausible year, mileage and power; the others get
    no estimate. Only sums over the columns and the distinct fuels and seat
    covers reach the driver. ``summary`` is read several times, so pass a
    stored table.
    """
    usable = F.coalesce((F.col("price_last") >= 1) & F.col("year").between(1950, 2027)
                        & F.col("km").between(0, 1_000_000) & F.col("effekt").between(1, 2000), F.lit(False))
    cars = summary.where(usable).select(
        "listing_id", "price_last", F.log("price_last").alias("label"),
        ((F.col("year") - 2000) / 10).alias("age"), (F.col("km") / 100_000).alias("distance"),
        (F.col("effekt") / 100).alias("power"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FLAGS],
        *[F.coalesce(F.concat(F.lit("="), c), F.lit("none")).alias(c) for c in CATEGORIES])
    unknown = F.lit(None).cast("double")
    others = summary.where(~usable).select("listing_id", "price_last", unknown.alias("expected_price"),
                                           unknown.alias("price_ratio"))
    if cars.isEmpty():
        return others
    indexes, indicators = [f"{c}_index" for c in CATEGORIES], [f"{c}_is" for c in CATEGORIES]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORIES), outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=indicators),
        VectorAssembler(inputCols=["age", "distance", "power", *FLAGS, *indicators], outputCol="features"),
        LinearRegression(regParam=TINY_PENALTY),
    ]).fit(cars)
    priced = model.transform(cars).withColumn("expected_price", F.exp("prediction"))
    return priced.select("listing_id", "price_last", "expected_price",
                         (F.col("price_last") / F.col("expected_price")).alias("price_ratio")).unionByName(others)
