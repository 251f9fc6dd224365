"""Exports of tables as JSON or pipe-delimited text, and their read-back.

Every export is one distributed write: no table, day or file passes through
the driver. Per-day exports partition the write by a copy of the day, so
each record keeps its own ``load_date``, and then give each day's folder its
published name (``<prefix>yyyy-MM-dd``) with a metadata-only rename.

Every export goes to a new version folder under its target and counts once
its marker file is there. Readers take the newest finished version
(:func:`current`), so a failed run never hides or breaks the one before it, a
rerun publishes what the tables hold by then, and nothing is ever deleted.
"""

from __future__ import annotations

import os
import re
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from carledger.functions.dates import utc_day

EXPORT_DAY = "export_date"
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd",
                "ignoreNullFields": "true"}


DONE_MARKER = "_SUCCESS"

#: So many days' files at most are open in one task; rows of further days are sorted by day first.
OPEN_DAYS = 400


def current(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished export under ``path``, if there is one."""
    fs, jvm = _fs(spark, path)
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(path, "version-*", DONE_MARKER)))
    return max((str(s.getPath().getParent()) for s in done or []), default=None)


def new_version(path: str) -> str:
    return os.path.join(path, f"version-{time.time_ns():020d}")


def _mark_done(spark: SparkSession, version: str) -> None:
    fs, jvm = _fs(spark, version)
    fs.create(jvm.org.apache.hadoop.fs.Path(os.path.join(version, DONE_MARKER))).close()


def _nothing_to_write(df: DataFrame, path: str) -> bool:
    """Whether ``df`` is empty. Earlier rows under ``path`` then give way to a version without files."""
    if not df.isEmpty():
        return False
    if current(df.sparkSession, path):
        _mark_done(df.sparkSession, new_version(path))
    return True


def write_json(df: DataFrame, path: str) -> bool:
    """Write ``df`` as JSON Lines under ``path``; an empty table writes no file.

    Returns whether anything was written.
    """
    if _nothing_to_write(df, path):
        return False
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(new_version(path))
    return True


def write_json_arrays(df: DataFrame, path: str, rows_per_array: int = 100_000) -> bool:
    """Write ``df`` as text lines that each hold one JSON array of at most ``rows_per_array`` records.

    Consecutive rows of one input partition form an array (chunks of the
    monotonically increasing row id), so no array outgrows ``rows_per_array``
    whatever the keys or repeated rows in the data. An empty table writes no
    file.
    """
    if _nothing_to_write(df, path):
        return False
    chunk = F.floor(F.monotonically_increasing_id() / F.lit(rows_per_array))
    arrays = (df.withColumn("_chunk", chunk).groupBy("_chunk")
              .agg(F.to_json(F.collect_list(F.struct(*df.columns)), JSON_OPTIONS).alias("value")))
    arrays.select("value").write.mode("errorifexists").text(new_version(path))
    return True


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of files written by :func:`write_json_arrays`."""
    return read_text(spark, path).select(F.explode(F.from_json("line", ArrayType(schema), JSON_OPTIONS)).alias("r")).select("r.*")


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of the newest export under ``path``; none if there is no export."""
    version = current(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(version)


def read_json_in_order(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`read_json`, with the records in file-name and line order."""
    if current(spark, path) is None:
        return spark.createDataFrame([], schema)
    place = [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
             F.monotonically_increasing_id().alias("_line")]
    return (read_json(spark, path, schema).select("*", *place).orderBy("_file", "_block", "_line")
            .select(*schema.fieldNames()))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


@contextmanager
def _open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task of a partitioned write keep up to ``most`` files open, so that it need not sort its rows."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_json_by_day(df: DataFrame, folder: str, prefix: str, ts_col: str = "load_date") -> list[str]:
    """One group of JSON files per UTC day of ``ts_col``, named ``<prefix>yyyy-MM-dd``.

    Days without rows get no group; an empty table writes nothing. Each task
    writes its rows straight to their days' groups, so the texts are neither
    shuffled nor sorted. Returns the group folders written.
    """
    spark = df.sparkSession
    if _nothing_to_write(df, folder):
        return []
    version = new_version(folder)
    staging = os.path.join(version, "_by_day")
    with _open_files(spark, OPEN_DAYS):
        (df.withColumn(EXPORT_DAY, utc_day(ts_col)).write.mode("errorifexists")
           .partitionBy(EXPORT_DAY).options(**JSON_OPTIONS).json(staging))
    fs, jvm = _fs(spark, staging)
    written = []
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging)):
        name = status.getPath().getName()
        m = re.fullmatch(rf"{EXPORT_DAY}=(\d{{4}}-\d{{2}}-\d{{2}})", name)
        if status.isDirectory() and m:
            target = os.path.join(version, f"{prefix}{m.group(1)}")
            if not fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(target)):
                raise RuntimeError(f"could not publish {target}")
            written.append(target)
    _mark_done(spark, version)
    return sorted(written)


def read_json_by_day(spark: SparkSession, folder: str, prefix: str, schema: StructType) -> DataFrame:
    """Records of every ``<prefix>yyyy-MM-dd`` group, with the group's day as ``export_date``."""
    version = current(spark, folder)
    if version is None:
        return spark.createDataFrame([], schema).withColumn(EXPORT_DAY, F.lit(None).cast("date"))
    df = spark.read.schema(schema).options(recursiveFileLookup=True, **JSON_OPTIONS).json(version)
    day = F.regexp_extract(F.col("_metadata.file_path"), re.escape(prefix) + r"(\d{4}-\d{2}-\d{2})/", 1)
    return df.select(*schema.fieldNames(), day.cast("date").alias(EXPORT_DAY))


def write_sorted_json(df: DataFrame, path: str, order: list[str]) -> None:
    """JSON files whose concatenation in file-name order is sorted by ``order``.

    A global sort range-partitions the rows, and part files are numbered in
    range order.
    """
    df.orderBy(*order).write.mode("errorifexists").options(**JSON_OPTIONS).json(new_version(path))


def delimited_lines(df: DataFrame, sep: str = "|") -> DataFrame:
    """Each row as one line: values joined by ``sep``, NULL written ``null``, no quoting."""
    def text(c: str):
        dtype = df.schema[c].dataType.simpleString()
        if dtype == "date":
            v = F.date_format(c, "yyyy-MM-dd")
        else:
            v = F.col(c).cast("string")
        return F.coalesce(v, F.lit("null"))
    return df.select(F.concat_ws(sep, *[text(c) for c in df.columns]).alias("line"))


def write_text(lines: DataFrame, path: str) -> None:
    lines.write.mode("errorifexists").text(new_version(path))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the newest export under ``path``; none if there is no export."""
    version = current(spark, path)
    if version is None:
        return spark.createDataFrame([], "line string")
    return spark.read.text(version).withColumnRenamed("value", "line")
