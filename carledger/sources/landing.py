"""Scans of the landing tables and the other inputs.

Each table is a Parquet data set named ``<name>.parquet`` under a source
folder (a single file or a folder of files). Scans are lazy; Catalyst prunes
the columns a job does not use and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LANDING_TABLES = ("raw_header", "raw_detail", "ingest_log")


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, schema: StructType | str | None = None) -> DataFrame:
    """Scan one input table; Parquet by default, any Spark source by ``fmt`` and ``options``.

    A declared ``schema`` is applied when the format needs one (JSON, CSV) or
    to pin column types; Parquet carries its own.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    path = table_path(source_dir, name) if fmt == "parquet" else os.path.join(source_dir, name)
    return reader.load(path)


def raw_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "raw_header")


def raw_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "raw_detail")


def ingest_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ingest_log")


def load_marker(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "load_marker")


def advert_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "advert_messages")


def message_pattern(source_dir: str) -> str:
    """Pattern of the message table for a stream, be it one file or a folder of files.

    A stream takes a plain path for a folder; a pattern may match either.
    """
    return table_path(source_dir, "advert_messages") + "*"


def fetched_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fetched_pages")
