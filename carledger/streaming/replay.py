"""Reads the message topic again from a past moment.

Each topic partition starts at its own offset, the first one sent at or after
the moment, and is read from there to its end. The start offsets are stored
before the first batch, so a restart goes on with the same ones. Which records
were given is kept in Spark's state store: a copy delivered again later gives
nothing. Each micro-batch is written to a folder of its own, which a repeated
batch overwrites, so stopping at any point neither loses nor repeats a record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carledger.plans.messages import RECORD_KEY
from carledger.sources.store import TableStore

STARTS = "replay_starts"
REPLAYED = "replayed_messages"
PROGRESS = "replay_progress"
MESSAGE_COLUMNS = ["kafka_partition", "msg_offset", "received_at", "msg_key", "value"]
REPLAYED_SCHEMA = "kafka_partition int, msg_offset bigint, received_at timestamp, msg_key string, value string"


def start_offsets(messages: DataFrame, since: dt.datetime) -> DataFrame:
    """Per topic partition the least offset of a record received at or after ``since``; none if there is no such record."""
    return (messages.where(F.col("received_at") >= F.lit(since))
            .groupBy("kafka_partition").agg(F.min("msg_offset").alias("first_offset")))


def start_replay(store: TableStore, messages: DataFrame, stored: DataFrame, since: dt.datetime, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Replay the stream ``messages`` from ``since``; ``stored`` is the same topic as a table, to find the offsets.

    A replay that was started before goes on where it stopped, whatever
    ``since`` says. :func:`replayed` gives what it has read.
    """
    if not store.exists(STARTS):
        store.overwrite(STARTS, start_offsets(stored, since))
    # One row per topic partition.
    starts = F.broadcast(store.read(STARTS))
    wanted = (messages.join(starts, "kafka_partition").where("msg_offset >= first_offset")
              .select(*MESSAGE_COLUMNS).dropDuplicates(list(RECORD_KEY)))

    def write(batch: DataFrame, epoch_id: int) -> None:
        folder = f"{store.path(REPLAYED)}/batch={epoch_id}"
        batch.write.mode("overwrite").parquet(folder)
        done = store.spark.read.schema(REPLAYED_SCHEMA).parquet(folder).groupBy("kafka_partition").agg(
            (F.max("msg_offset") + 1).alias("next_offset"))
        if store.exists(PROGRESS):
            done = store.read(PROGRESS).unionByName(done).groupBy("kafka_partition").agg(F.max("next_offset").alias("next_offset"))
        store.overwrite(PROGRESS, done)

    writer = wanted.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def replayed(store: TableStore) -> DataFrame:
    """All records the replay has given so far, each once."""
    if not store.exists(REPLAYED):
        return store.spark.createDataFrame([], REPLAYED_SCHEMA)
    return store.spark.read.schema(REPLAYED_SCHEMA).parquet(store.path(REPLAYED)).select(*MESSAGE_COLUMNS)


def progress(store: TableStore) -> DataFrame:
    """Per topic partition the offset after the greatest one given so far."""
    return store.read(PROGRESS)
