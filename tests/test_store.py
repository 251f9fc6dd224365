"""Keyed upserts, markers and incremental loads over the store."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carledger import jobs
from carledger.operators.latest import newest_first
from carledger.plans import snapshot
from carledger.session import new_work_dir
from carledger.sources import landing, sync
from carledger.sources.store import TableStore

UTC = dt.timezone.utc
SCHEMA = "finnkode bigint, load_date timestamp, load_time timestamp, v string"


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


def test_upsert_rewrites_only_touched_days(spark):
    store = TableStore(spark, new_work_dir(spark, "test-upsert"))
    old = spark.createDataFrame([(1, ts(1), ts(1, 5), "a"), (1, ts(1), ts(1, 9), "b"), (2, ts(2), ts(2, 5), "c")],
                                SCHEMA)
    store.create("t", old, ["finnkode", "load_date"], newest_first(["load_time"]))
    assert sorted(r.v for r in store.read("t").collect()) == ["b", "c"]
    day2 = os.path.join(store.path("t"), "day=2026-01-02")
    before = sorted(os.listdir(day2))
    new = spark.createDataFrame([(1, ts(1), ts(1, 7), "d"), (3, ts(1), ts(1, 1), "e")], SCHEMA)
    touched = store.upsert("t", new, ["finnkode", "load_date"], newest_first(["load_time"]))
    assert touched == [dt.date(2026, 1, 1)]
    assert sorted(os.listdir(day2)) == before
    assert sorted(r.v for r in store.read("t").collect()) == ["b", "c", "e"]
    store.upsert("t", new, ["finnkode", "load_date"])
    assert sorted(r.v for r in store.read("t").collect()) == ["c", "d", "e"]
    again = store.read("t").collect()
    store.upsert("t", new, ["finnkode", "load_date"])
    assert sorted(map(tuple, store.read("t").collect()), key=repr) == sorted(map(tuple, again), key=repr)


def test_markers(spark):
    store = TableStore(spark, new_work_dir(spark, "test-markers"))
    assert store.marker_day("x") is None
    store.set_markers({"x": "2026-01-05", "y": "2026-01-06"})
    store.set_markers({"x": "2026-01-07"})
    assert (store.marker_day("x"), store.marker_day("y")) == (dt.date(2026, 1, 7), dt.date(2026, 1, 6))


def _snapshot_rows(df):
    return sorted((tuple(r) for r in df.drop("load_time").select(
        "listing_id", "load_date", "title", "price", "sold", F.to_json("properties"), "equipment").collect()),
        key=repr)


def test_key_buckets_rewrite_only_touched_buckets(spark):
    plain = TableStore(spark, new_work_dir(spark, "test-plain"))
    split = TableStore(spark, new_work_dir(spark, "test-buckets"), key_buckets=4)
    old = spark.createDataFrame([(k, ts(1), ts(1, 5), f"v{k}") for k in range(1, 41)], SCHEMA)
    new = spark.createDataFrame([(7, ts(1), ts(1, 9), "new"), (99, ts(1), ts(1, 9), "added")], SCHEMA)
    for store in (plain, split):
        store.create("t", old, ["finnkode", "load_date"], newest_first(["load_time"]))
    day = os.path.join(split.path("t"), "day=2026-01-01")
    buckets = sorted(os.listdir(day))
    before = {b: sorted(os.listdir(os.path.join(day, b))) for b in buckets if b.startswith("key_bucket=")}
    for store in (plain, split):
        store.upsert("t", new, ["finnkode", "load_date"], newest_first(["load_time"]))
    after = {b: sorted(os.listdir(os.path.join(day, b))) for b in before}
    changed = [b for b in before if before[b] != after.get(b)]
    assert 1 <= len(changed) <= 2 < len(before)
    plain_rows = sorted(tuple(r) for r in plain.read("t").collect())
    split_rows = sorted(tuple(r) for r in split.read("t").collect())
    assert split_rows == plain_rows and len(split_rows) == 41


def test_a_failed_overwrite_keeps_the_last_rows(spark):
    store = TableStore(spark, new_work_dir(spark, "overwrite"))
    rows = spark.range(3).withColumnRenamed("id", "a")
    with pytest.raises(Exception):
        store.overwrite("t", rows.withColumn("a", F.expr("if(a = 2, raise_error('stop'), a)")))
    assert not store.exists("t")
    store.overwrite("t", rows)
    with pytest.raises(Exception):
        store.overwrite("t", store.read("t").withColumn("a", F.expr("if(a = 2, raise_error('stop'), a + 10)")))
    assert sorted(r.a for r in store.read("t").collect()) == [0, 1, 2]
    store.overwrite("t", store.read("t").where("a > 0"))
    assert sorted(r.a for r in store.read("t").collect()) == [1, 2]


def test_first_writes_are_shuffled_once_and_not_staged(spark):
    store = TableStore(spark, new_work_dir(spark, "test-first"))
    rows = spark.createDataFrame([(1, ts(1), ts(1, 5), "a"), (1, ts(1), ts(1, 9), "b"), (2, ts(2), ts(2, 5), "c")], SCHEMA)
    shuffled = []
    write = store._replace_partitions
    store._replace_partitions = lambda name, df, cols: (shuffled.append(
        df._jdf.queryExecution().executedPlan().toString().count("Exchange ")), write(name, df, cols))
    store.upsert("t", rows, ["finnkode", "load_date"], newest_first(["load_time"]))
    assert shuffled == [1]
    assert not os.path.exists(store.path("_staging"))
    assert sorted(r.v for r in store.read("t").collect()) == ["b", "c"]


def test_a_new_mirror_keeps_one_row_of_a_repeated_key(spark):
    unique = spark.range(40).select(F.col("id").alias("listing_id"), F.lit("x").alias("v"))
    for rows in (unique, unique.unionByName(unique)):
        store = TableStore(spark, new_work_dir(spark, "test-mirror"))
        for _ in range(2):
            sync.KeyedTarget(store=store).write("t", rows, ["listing_id"])
            assert sorted(r.listing_id for r in store.read("t").collect()) == list(range(40))


def test_snapshot_days_are_matched_without_texts(spark, sf_tiny, monkeypatch):
    carried = []
    match = snapshot.asof_backward_many

    def watched(left, key, time, sides):
        carried.extend(side.payload for side in sides.values())
        return match(left, key, time, sides)

    monkeypatch.setattr(snapshot, "asof_backward_many", watched)
    snapshot.daily_snapshot(*jobs._landing3(spark, sf_tiny))
    assert carried == [["day"], ["day"]]
