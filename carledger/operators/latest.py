"""Latest row per key.

The top-1-per-group pattern is written as ``row_number() == 1`` over a
window; Spark plans it with a ``WindowGroupLimit`` on both sides of the
shuffle, so each map task forwards at most one row per group and a heavily
repeated key does not flood the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carledger.functions.dates import utc_day


def latest_per_key(df: DataFrame, keys: Sequence[Column | str],
                   order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row in ``order`` (give descending orders for "latest")."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def newest_first(primary: Sequence[str], tie_break: Sequence[str] = ()) -> list[Column]:
    """Descending order on ``primary`` then on ``tie_break``, NULLs last.

    The tie-break columns make the winner deterministic when distinct rows
    share the primary order; exact repeats are interchangeable anyway.
    """
    return [F.col(c).desc_nulls_last() for c in (*primary, *tie_break)]


HEADER_TIE_BREAK = ("title", "location", "year", "km", "price", "url")
DETAIL_TIE_BREAK = ("deleted", "properties", "equipment", "information", "url")


def dedupe_daily(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per advert and UTC day of ``load_date``, the greatest ``load_time`` winning.

    Works for any landing table keyed by ``(finnkode, load_date)``. The result
    has the key, both times, ``columns`` unchanged and the ``day``. Ties are
    broken on ``columns`` alone, so no other column is read or shuffled.
    """
    rows = raw.select("finnkode", "load_date", "load_time", *columns).withColumn("day", utc_day("load_date"))
    return latest_per_key(rows, ["finnkode", "day"], newest_first(["load_time"], columns))


def daily_headers(raw_header: DataFrame, columns: Sequence[str] = HEADER_TIE_BREAK) -> DataFrame:
    """The header landing table reduced to its last write per advert and day."""
    return dedupe_daily(raw_header, columns)


def daily_details(raw_detail: DataFrame, columns: Sequence[str] = DETAIL_TIE_BREAK) -> DataFrame:
    """The detail landing table reduced to its last write per advert and day."""
    return dedupe_daily(raw_detail, columns)
