"""Replays over several topic partitions, stopped and restarted between deliveries."""

from __future__ import annotations

import datetime as dt

from carledger.session import new_work_dir
from carledger.sources.store import TableStore
from carledger.streaming import replay
from carledger.streaming.ingest import MESSAGE_SCHEMA, read_message_files


def test_restarted_replay_gives_each_record_once(spark):
    """Made-up records: gaps, copies delivered again later, late offsets, and a partition without new ones."""
    at = lambda hour: dt.datetime(2026, 5, 3, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    record = lambda partition, offset, hour, value="[]": (offset, partition, at(hour), None, value)
    deliveries = [
        [record(0, 5, -2), record(0, 9, -1), record(0, 7, 1), record(1, 3, -5), record(2, 4, 0, None)],
        [record(0, 8, -3, "late"), record(0, 7, 1), record(2, 3, -1), record(2, 11, 2, "  x")],
        [record(0, 12, 5), record(0, 12, 5), record(2, 4, 0, None), record(1, 2, -6)],
    ]
    store = TableStore(spark, new_work_dir(spark, "replay-test"))
    assert replay.replayed(store).count() == 0
    stored = spark.createDataFrame([r for part in deliveries for r in part], MESSAGE_SCHEMA)
    inbox, given = store.path("inbox"), []
    for number, part in enumerate(deliveries):
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{inbox}/{number}")
        stream = read_message_files(spark, inbox + "/*")
        # A later moment makes no difference once the replay has begun.
        replay.start_replay(store, stream, stored, at(number), store.path("checkpoint")).awaitTermination()
        given.append(replay.replayed(store).count())
    found = replay.replayed(store).collect()
    assert given == [3, 5, 6]
    assert sorted((r.kafka_partition, r.msg_offset, r.value) for r in found if r.value) == [
        (0, 7, "[]"), (0, 8, "late"), (0, 9, "[]"), (0, 12, "[]"), (2, 11, "  x")]
    assert [(r.kafka_partition, r.msg_offset) for r in found if r.value is None] == [(2, 4)]
    assert {tuple(r) for r in replay.progress(store).collect()} == {(0, 13), (2, 12)}
