"""Helpers shared by the text operators: reading, staging and hashing splits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from carledger.session import checkpoint_root


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder and reread.

    What is computed from the result survives the loss of any executor
    without repeating the work behind ``df``. The files stay as long as the
    checkpoint folder keeps them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id) -> F.Column:
    """True for the quarter of documents that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
