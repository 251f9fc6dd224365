"""Structured Streaming ingest of header messages.

The message source is any streaming DataFrame with the message columns:
Kafka (``value`` cast to string, partition, offset, timestamp) on a cluster,
or a folder of Parquet files, which is how tests and backfills replay stored
messages. Each micro-batch goes through :func:`carledger.plans.ingest.ingest_batch`
inside ``foreachBatch``; the sinks are keyed upserts, so a micro-batch that
is replayed after a failure writes the same rows again and changes nothing.
Offsets are kept in the checkpoint folder, so a restart neither skips nor
repeats messages. Empty micro-batches are skipped and move no marker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from carledger.functions import cleaning
from carledger.plans.ingest import ingest_batch
from carledger.sources.store import TableStore

MESSAGE_SCHEMA = StructType([
    StructField("msg_offset", LongType()),
    StructField("kafka_partition", IntegerType()),
    StructField("received_at", TimestampType()),
    StructField("msg_key", StringType()),
    StructField("value", StringType()),
])


def read_message_files(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages stored as Parquet files under ``folder`` (a path or pattern), read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Messages from a Kafka topic, shaped like the stored message table."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).load())
    return raw.selectExpr("offset AS msg_offset", "partition AS kafka_partition",
                          "timestamp AS received_at", "CAST(key AS STRING) AS msg_key",
                          "CAST(value AS STRING) AS value")


def batch_writer(store: TableStore, fetched_pages: DataFrame | Callable[[], DataFrame],
                 url_prefix: str = cleaning.DEFAULT_URL_PREFIX) -> Callable[[DataFrame, int], None]:
    """Ingest one micro-batch at a time.

    A DataFrame keeps the files it had when it was made. Pass a function as
    ``fetched_pages`` so that each batch also finds the pages stored since.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        pages = fetched_pages() if callable(fetched_pages) else fetched_pages
        ingest_batch(store, batch, pages, url_prefix, run_id=f"epoch-{epoch_id}")
    return write


def start_ingest(store: TableStore, messages: DataFrame, fetched_pages: DataFrame | Callable[[], DataFrame],
                 checkpoint: str,
                 processing_time: str | None = "5 seconds", available_now: bool = False,
                 url_prefix: str = cleaning.DEFAULT_URL_PREFIX) -> StreamingQuery:
    """Start the continuous ingest; ``available_now`` drains what is there and stops."""
    writer = (messages.writeStream.foreachBatch(batch_writer(store, fetched_pages, url_prefix))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
