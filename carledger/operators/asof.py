"""Backward as-of joins: for each left row, the newest right row at or before it.

Spark has no as-of join operator. A ``<=`` join followed by a max would fan
out quadratically per key, so both sides are instead unioned, sorted once per
key by time, and each left row picks up the last right payload seen so far
(``last(..., ignorenulls=True)`` over a running frame). Each right payload is
packed into one struct so a NULL field never borrows a value from an older
row. Several right sides can be matched in the same pass, sharing one
shuffle.

``asof_backward`` partitions by the key alone. Callers reduce both sides to
one row per key and day first, which bounds the rows one key brings to a
window partition by the number of days, however hot the key is.
``asof_backward_by_day`` is for right sides with many rows per key and day:
it matches inside each (key, day) bucket first and only carries one summary
row per bucket across days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carledger.functions.dates import utc_day


@dataclass(frozen=True)
class Side:
    """A right side: the frame, its time column and the columns to carry."""

    frame: DataFrame
    time: str
    payload: Sequence[str]


def _struct_type(df: DataFrame, cols: Sequence[str]):
    return df.select(F.struct(*[F.col(c) for c in cols]).alias("s")).schema[0].dataType


def asof_backward_many(left: DataFrame, key: str, left_time: str, sides: Mapping[str, Side],
                       inclusive: bool = True) -> DataFrame:
    """Attach to every left row one match struct per right side (NULL when none).

    A right row matches when it shares ``key`` and its time is ``<=`` the
    left time (``<`` when ``inclusive`` is false). Every left row is kept once
    with all its columns; ``key`` stays the partitioning column, so a later
    aggregate by the key reuses this shuffle.
    """
    left_cols = [c for c in left.columns if c != key]
    right_rank, left_rank = (0, 1) if inclusive else (1, 0)
    names = list(sides)
    types = {n: _struct_type(s.frame, s.payload) for n, s in sides.items()}
    left_type = _struct_type(left, left_cols) if left_cols else None

    parts = []
    for n, s in sides.items():
        cols = [F.col(key).alias("_k"), F.col(s.time).alias("_t"), F.lit(right_rank).alias("_side")]
        for m in names:
            val = F.struct(*[F.col(c) for c in s.payload]) if m == n else F.lit(None).cast(types[m])
            cols.append(val.alias(f"_m_{m}"))
        if left_type is not None:
            cols.append(F.lit(None).cast(left_type).alias("_left"))
        parts.append(s.frame.select(*cols))
    cols = [F.col(key).alias("_k"), F.col(left_time).alias("_t"), F.lit(left_rank).alias("_side")]
    cols += [F.lit(None).cast(types[m]).alias(f"_m_{m}") for m in names]
    if left_type is not None:
        cols.append(F.struct(*[F.col(c) for c in left_cols]).alias("_left"))
    parts.append(left.select(*cols))

    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    w = (Window.partitionBy("_k").orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = [F.last(f"_m_{m}", ignorenulls=True).over(w).alias(m) for m in names]
    out = both.select("_k", "_side", *([F.col("_left")] if left_type is not None else [F.col("_t")]), *found)
    out = out.where(F.col("_side") == left_rank)
    lefts = ([F.col("_left")[c].alias(c) for c in left_cols] if left_type is not None
             else [F.col("_t").alias(left_time)])
    return out.select(F.col("_k").alias(key), *lefts, *names)


def asof_backward(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  payload: Sequence[str], match_name: str = "match", inclusive: bool = True) -> DataFrame:
    """Single-side form of :func:`asof_backward_many`."""
    return asof_backward_many(left, key, left_time, {match_name: Side(right, right_time, payload)},
                              inclusive)


def asof_backward_by_day(left: DataFrame, right: DataFrame, key: str, left_time: str,
                         right_time: str, payload: Sequence[str], match_name: str = "match") -> DataFrame:
    """As-of on TIMESTAMP columns, skew-safe when one key has very many right rows.

    1. Within each (key, UTC day of the time) bucket, match left rows to the
       newest right row of the same bucket at or before them.
    2. Reduce the right side to its newest row per bucket and match each left
       row's bucket to the newest strictly earlier bucket.
    The match is the first of the two that exists. Buckets split a hot key
    across its days; step 2 sees one row per key and day.
    """
    payload_cols = list(dict.fromkeys([right_time, *payload]))
    lb = left.withColumn("_bucket", utc_day(left_time))
    rb = right.select(key, *payload_cols).withColumn("_bucket", utc_day(right_time))
    bucket_key = F.concat_ws("/", F.col(key).cast("string"), F.col("_bucket").cast("string"))

    same_day = asof_backward(
        lb.withColumn("_bk", bucket_key), rb.withColumn("_bk", bucket_key),
        "_bk", left_time, right_time, payload_cols, "_same")

    newest = F.max_by(F.struct(*[F.col(c) for c in payload_cols]),
                      F.struct(*[F.col(c) for c in payload_cols])).alias("_best")
    per_bucket = rb.groupBy(key, "_bucket").agg(newest)
    earlier = asof_backward(
        same_day.drop("_bk"), per_bucket, key, "_bucket", "_bucket", ["_best"], "_prev", inclusive=False)
    match: Column = F.coalesce(F.col("_same"), F.col("_prev._best"))
    out_cols = [c for c in left.columns]
    return earlier.select(*out_cols, F.struct(*[match[c].alias(c) for c in payload]).alias("_m"),
                          match.isNotNull().alias("_has")) \
        .select(*out_cols, F.when(F.col("_has"), F.col("_m")).alias(match_name))
