"""Keyed tables on Parquet, with upsert by primary key and progress markers.

Each table is a folder of Parquet files partitioned by a DATE column
(``day`` for the landing tables, ``load_date`` for the snapshot); writing a
row whose primary key exists replaces that row. An upsert

1. reads only the partitions its new rows touch (static partition pruning),
2. unions old and new rows and keeps one row per key (``row_number`` by the
   table's ordering, new rows winning ties),
3. stages the merged partitions as a written table under the store, which
   cuts the lineage back to the target folder, and
4. overwrites exactly those partitions (dynamic partition overwrite).

A table without earlier rows has none to lose, so its first write skips the
staged copy. Rows are shuffled once: by partition and a share of the keys,
which both finds the rows of a key and lays out the files.

Untouched partitions are never rewritten. Staged copies are kept (a failure
during step 4 can be repaired from them) and are left to a retention policy
on the store folder. One writer per table is assumed.

Progress markers live in the small ``load_marker`` table, one row per table
name, and are moved only after the data write they describe has finished.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carledger.functions.dates import as_date, midnight_instant, utc_day
from carledger.sources.export import current, new_version

MARKER_TABLE = "load_marker"
DERIVED_PARTITION = "day"
KEY_BUCKET = "key_bucket"
REMOVED = "_removed"
# In the header table: which observation of the message topic a row comes from, NULL for other rows.
SEEN = "_seen"
SEEN_TYPE = "struct<received_at: timestamp, kafka_partition: int, msg_offset: bigint, pos: int>"


#: Shares of the keys that one partition's rows are dealt out by, so that a large day takes several tasks.
KEY_SHARES = 8
SHARE = "_share"
#: So many partitions at most are written by every task, each to files of its own.
FEW_PARTITIONS = 16
COMPRESSION = "zstd"


class TableStore:
    """A folder of keyed, day-partitioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str, files_per_partition: int = 1, key_buckets: int = 1):
        """``files_per_partition`` sets how many files one partition (day) is written as;
        raise it so that one file holds roughly 128-512 MB at the data's scale.

        ``key_buckets`` splits each day partition into that many sub-partitions
        by a hash of the key, so an upsert rewrites only the (day, bucket)
        partitions its rows fall in; raise it for stores that many small
        batches (a stream) update. Both settings belong to the store: keep
        them fixed for its lifetime."""
        self.spark = spark
        self.root = root
        self.files_per_partition = files_per_partition
        self.key_buckets = key_buckets
        self._attached: dict[str, DataFrame] = {}
        self._schemas: dict[str, StructType] = {}

    def attach(self, name: str, rows: DataFrame) -> None:
        """Serve reads of ``name`` from ``rows`` (for example landing files) until it is written here.

        Jobs that only read a table, such as the snapshot reading the landing
        tables, then need no copy of it. Upserting into an attached table is
        refused: import it with :meth:`create` first.
        """
        self._attached[name] = rows

    # -- paths and reads -------------------------------------------------

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str) -> bool:
        return name in self._attached or self._written(name)

    def _written(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return False
        # A table whose first version was never finished has no rows yet.
        versions = fs.globStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(self.path(name), "version-*")))
        return not versions or current(self.spark, self.path(name)) is not None

    def read(self, name: str) -> DataFrame:
        """The table's rows, without the columns that only the store uses."""
        if name in self._attached and not self._written(name):
            return self._attached[name]
        df = self.stored(name)
        return df.drop(DERIVED_PARTITION, KEY_BUCKET, SEEN)

    def stored(self, name: str) -> DataFrame:
        """All columns of a written table; partitioned tables without rows have no files to tell them."""
        if name not in self._schemas:
            return self.spark.read.parquet(current(self.spark, self.path(name)) or self.path(name))
        if not self._written(name):
            return self.spark.createDataFrame([], self._schemas[name])
        return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))

    def _read_partitions(self, name: str, partition_col: str, parts: Sequence[tuple],
                         keep_partition: bool) -> DataFrame:
        df = self.stored(name)
        if KEY_BUCKET in df.columns:
            cond = None
            for value, bucket in parts:
                c = (F.col(partition_col) == F.lit(value)) & (F.col(KEY_BUCKET) == F.lit(bucket))
                cond = c if cond is None else cond | c
            df = df.where(cond).drop(KEY_BUCKET)
        else:
            df = df.where(F.col(partition_col).isin(*sorted({v for v, _ in parts})))
        return df if keep_partition else df.drop(partition_col)

    def _bucket(self, rows: DataFrame, key: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(self.key_buckets)).cast("int")

    # -- writes ----------------------------------------------------------

    def create(self, name: str, rows: DataFrame, key: Sequence[str], order: Sequence[Column],
               partition_col: str = DERIVED_PARTITION) -> None:
        """Write a table from scratch, keeping one row per key (the first in ``order``).

        The rows must not be read from the table itself: nothing is staged.
        """
        kept, cols = self._laid_out(rows, partition_col, key, order)
        self._schemas[name] = kept.schema
        self._replace_partitions(name, kept, cols)

    def upsert(self, name: str, new_rows: DataFrame, key: Sequence[str], order: Sequence[Column] = (),
               partition_col: str = DERIVED_PARTITION) -> list[dt.date]:
        """Merge ``new_rows`` into the table by ``key``; returns the partitions rewritten.

        A new row whose boolean column ``_removed`` is true deletes the stored
        row of its key; the column itself is not stored.

        Among old and new rows of a key, the first in ``order`` wins and a new
        row wins a tie; with no ``order`` the new row always replaces the old.
        The list of touched partitions is a list of days, never data-sized.
        """
        part = _partition_value(partition_col, new_rows)
        fresh = new_rows.withColumn("_new", F.lit(1))
        bucket = self._bucket(new_rows, key) if self.key_buckets > 1 else F.lit(0)
        parts = sorted({(r[0], r[1]) for r in fresh.select(part.alias("_p"), bucket.alias("_b"))
                        .distinct().collect() if r[0] is not None})
        touched = sorted({p for p, _ in parts})
        if not touched:
            if not self.exists(name):
                self._schemas[name] = new_rows.schema
            return []
        merged = fresh
        if name in self._attached and not self._written(name):
            raise ValueError(f"{name} is attached read-only; import it with create() before upserting")
        if (len(parts) <= FEW_PARTITIONS and partition_col in key and REMOVED not in new_rows.columns
                and not self._written(name) and new_rows.groupBy(*key).count().where("count > 1").isEmpty()):
            # Nothing to merge: each task writes its rows to their few partitions, without a shuffle.
            rows, cols = self._with_bucket(new_rows, partition_col, key)
            self._write(name, rows, cols)
            return touched
        if self._written(name):
            old = self._read_partitions(name, partition_col, parts, partition_col in new_rows.columns)
            old = old.withColumn("_new", F.lit(0))
            optional = {REMOVED, SEEN} & {*old.columns, *fresh.columns}
            merged = old.unionByName(fresh, allowMissingColumns=bool(optional))
        kept, cols = self._laid_out(merged, partition_col, key, [*order, F.col("_new").desc()])
        kept = kept.drop("_new")
        if REMOVED in new_rows.columns:
            kept = kept.where(~F.coalesce(REMOVED, F.lit(False))).drop(REMOVED)
        self._write(name, kept, cols, parts if REMOVED in new_rows.columns else ())
        return touched

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Replace an unpartitioned table whole.

        The rows become a new version beside the last one, which readers keep
        until the write has finished. So they may come from the table itself,
        and a failed write changes nothing. Old versions are left to retention.
        """
        self._schemas.pop(name, None)
        rows.write.parquet(new_version(self.path(name)), compression=COMPRESSION)

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` once under the store's staging folder and read them back.

        Used to cut lineage before a table the rows came from is rewritten, and
        to compute a result once when it is both written and returned.
        """
        return self._stage(name, rows)

    def _stage(self, name: str, rows: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
        stage = os.path.join(self.root, "_staging", f"{name}-{uuid.uuid4().hex[:12]}")
        writer = rows.write.mode("errorifexists")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.parquet(stage, compression=COMPRESSION)
        # Partitioned rows that are all gone leave no file to tell their columns.
        return self.spark.read.schema(rows.schema).parquet(stage)

    def _with_bucket(self, rows: DataFrame, partition_col: str, key: Sequence[str]) -> tuple[DataFrame, list[str]]:
        if self.key_buckets <= 1:
            return rows, [partition_col]
        return rows.withColumn(KEY_BUCKET, self._bucket(rows, key)), [partition_col, KEY_BUCKET]

    def _laid_out(self, rows: DataFrame, partition_col: str, key: Sequence[str],
                  order: Sequence[Column]) -> tuple[DataFrame, list[str]]:
        """One row per key, the rows grouped by partition for the write; also the partition columns.

        Where the key tells the partition, as it does for all tables by day,
        one shuffle serves both. Other rows are first reduced by their key.
        """
        told = partition_col in key or (partition_col not in rows.columns and "load_date" in key)
        if not told:
            rows = _one_per_key(rows, key, order)
        if partition_col not in rows.columns:
            rows = rows.withColumn(partition_col, _partition_value(partition_col, rows))
        rows, cols = self._with_bucket(rows, partition_col, key)
        if not told and self.files_per_partition <= 1:
            return rows.hint("rebalance", *cols), cols
        shares = self.files_per_partition if self.files_per_partition > 1 or self.key_buckets > 1 else KEY_SHARES
        rows = rows.withColumn(SHARE, F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(shares)))
        rows = rows.repartition(*cols, SHARE)
        if told:
            rows = _one_per_key(rows, list(dict.fromkeys([*cols, SHARE, *key])), order)
        return rows.drop(SHARE), cols

    def _replace_partitions(self, name: str, rows: DataFrame, cols: Sequence[str]) -> None:
        (rows.write.partitionBy(*cols).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.path(name), compression=COMPRESSION))

    def _write(self, name: str, rows: DataFrame, cols: Sequence[str], parts: Sequence[tuple] = ()) -> None:
        """Stage the merged partitions, then overwrite exactly those partitions of the table.

        Those of ``parts`` that have no rows left are overwritten with none.
        """
        self._schemas[name] = rows.schema
        if not self._written(name):
            self._replace_partitions(name, rows, cols)
            return
        staged = self._stage(name, rows, cols)
        self._replace_partitions(name, staged, cols)
        if parts:
            left = {tuple(r) for r in staged.select(*cols).distinct().collect()}
            for part in {p[:len(cols)] for p in parts} - left:
                folder = "/".join(f"{c}={v}" for c, v in zip(cols, part))
                staged.drop(*cols).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")

    # -- progress markers ------------------------------------------------

    def markers(self) -> DataFrame:
        return self.read(MARKER_TABLE)

    def marker_day(self, table_name: str) -> dt.date | None:
        """UTC day of a table's marker, or None when it has none."""
        if not self.exists(MARKER_TABLE):
            return None
        row = (self.markers().where(F.col("table_name") == table_name)
               .select(utc_day("load_date").alias("d")).first())
        return None if row is None else row["d"]

    def set_markers(self, days: Mapping[str, dt.date | str]) -> None:
        """Upsert marker rows (midnight UTC of each day), other names unchanged."""
        new = self.spark.createDataFrame(
            [(name, midnight_instant(as_date(d))) for name, d in days.items()],
            "table_name string, load_date timestamp")
        if self.exists(MARKER_TABLE):
            old = self.markers().select("table_name", "load_date").join(
                new.select("table_name"), "table_name", "left_anti")
            new = old.unionByName(new)
        self.overwrite(MARKER_TABLE, new)


def _one_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    if not order:
        return rows.dropDuplicates(list(key))
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _partition_value(partition_col: str, rows: DataFrame) -> Column:
    """The rows' partition column, or for landing rows without one, the UTC day of ``load_date``."""
    if partition_col in rows.columns:
        return F.col(partition_col)
    return utc_day("load_date")
