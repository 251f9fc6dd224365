"""Mirror tables into an external keyed store with overwrite-by-key semantics.

A wide-column store such as Cassandra overwrites a row when a write carries
an existing primary key, so mirroring a table is a plain append through the
store's Spark connector (``format`` and ``options``). Without such a
connector the target is a :class:`TableStore` folder, whose upsert has the
same semantics. Each table is written in one distributed job; the report
counts rows written and distinct keys per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carledger.functions.dates import utc_day
from carledger.sources.store import TableStore

# Primary key of each mirrored table.
TABLE_KEYS = {
    "raw_header": ("finnkode", "load_date"),
    "raw_detail": ("finnkode", "load_date"),
    "ingest_log": ("load_date", "finnkode"),
    "listing_daily": ("listing_id", "load_date"),
    "listing_summary": ("listing_id",),
    "load_marker": ("table_name",),
}


#: Parts by key hash of mirrored tables that have no timestamp to partition by.
KEY_BUCKETS = 16


@dataclass
class KeyedTarget:
    """Where to mirror: a connector format with options, or a store folder."""

    store: TableStore | None = None
    format: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        if self.format is not None:
            (rows.write.format(self.format).options(**self.options).option("table", name)
             .mode("append").save())
            return
        assert self.store is not None
        # Several rows of one key in a batch: the newest write wins, as in the store itself.
        order = [F.col("load_time").desc_nulls_last()] if "load_time" in rows.columns else []
        if "load_date" in rows.columns and dict(rows.dtypes)["load_date"] == "timestamp":
            self.store.upsert(name, rows, list(key), order)
        else:
            bucket = F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS)).cast("int")
            self.store.upsert(name, rows.withColumn("_bucket", bucket), [*key, "_bucket"], order, partition_col="_bucket")


def sync_tables(spark: SparkSession, tables: Mapping[str, DataFrame], target: KeyedTarget) -> DataFrame:
    """Write every table to the target by key; one report row per table."""
    report = []
    for name, df in tables.items():
        key = TABLE_KEYS[name]
        target.write(name, df, key)
        stats = df.agg(F.count(F.lit(1)).alias("rows_written"),
                       F.count_distinct(*[F.col(k) for k in key]).alias("distinct_keys")).first()
        report.append((name, stats["rows_written"], stats["distinct_keys"]))
    return spark.createDataFrame(report, "table_name string, rows_written bigint, distinct_keys bigint")


#: Tables whose rows :func:`stored_rows` shows.
MIRRORED = ("raw_header", "raw_detail", "ingest_log", "listing_daily", "listing_summary")


def stored_rows(store: TableStore) -> DataFrame:
    """The rows of all mirrored tables in one shape: key, write time, and the other columns as text by name."""
    rows = [_as_record(name, store.read(name)) for name in MIRRORED]
    return reduce(DataFrame.unionByName, rows)


def _as_record(name: str, rows: DataFrame) -> DataFrame:
    types = dict(rows.dtypes)
    landing = types.get("load_date") == "timestamp"
    decoded = types.get("equipment") == "array<string>"
    apart = {"listing_id", "finnkode", "load_date", "load_time", "_bucket",
             *(("properties", "equipment") if decoded else ())}
    names = [c for c in rows.columns if c not in apart]
    texts = F.map_from_arrays(F.array(*[F.lit(c) for c in names]).cast("array<string>"),
                              F.array(*[F.col(c).cast("string") for c in names]).cast("array<string>"))
    nothing = F.lit(None)
    return rows.select(
        F.lit(name).alias("table_name"),
        F.col("finnkode" if "finnkode" in types else "listing_id").cast("bigint").alias("listing_id"),
        (utc_day("load_date") if landing else F.col("load_date") if "load_date" in types else nothing.cast("date"))
        .alias("load_date"),
        (F.col("load_time") if landing else nothing.cast("timestamp")).alias("load_time"),
        F.map_filter(texts, lambda _, text: text.isNotNull()).alias("fields"),
        (F.col("properties") if decoded else nothing.cast("map<string,string>")).alias("properties"),
        (F.col("equipment") if decoded else nothing.cast("array<string>")).alias("equipment"))
