"""Jobs that store what they return, and streams over tables that grow."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carledger import jobs
from carledger.functions.dates import days_between_text
from carledger.session import new_work_dir
from carledger.sources import landing
from carledger.sources.store import TableStore
from carledger.streaming import counts


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_stream_reads_a_message_table_of_several_files(spark, sf_tiny):
    folder = new_work_dir(spark, "folder-table")
    landing.advert_messages(spark, sf_tiny).repartition(4).write.parquet(landing.table_path(folder, "advert_messages"))
    for job in (jobs.stream_latest_price, jobs.stream_daily_counts):
        assert rows(job(spark, folder)) == rows(job(spark, sf_tiny))


def test_live_prices_survive_a_failure_within_their_write(spark, sf_tiny, monkeypatch):
    batch = landing.advert_messages(spark, sf_tiny)
    want = TableStore(spark, new_work_dir(spark, "live-whole"))
    counts.update_latest_price(want, batch, "a#0")
    store = TableStore(spark, new_work_dir(spark, "live-broken"))

    def failing(self, name, *args, **options):
        raise OSError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "upsert", failing)
        with pytest.raises(OSError):
            counts.update_latest_price(store, batch, "a#0")
    # Half of the buckets were written before the failure.
    half = spark.read.parquet(want.path(counts.LIVE_PRICE)).where("bucket < 32")
    half.write.partitionBy("bucket").parquet(store.path(counts.LIVE_PRICE))
    for _ in range(2):
        counts.update_latest_price(store, batch, "a#0")
        assert rows(counts.latest_price(store)) == rows(counts.latest_price(want))


def test_an_oversized_day_is_written_as_several_files(spark):
    day = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    big = spark.range(200_000).select(F.col("id").alias("finnkode"), F.lit(day).alias("load_date"), F.sha2(F.col("id").cast("string"), 512).alias("t"))
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        store = TableStore(spark, new_work_dir(spark, "big-day"))
        store.create("t", big, ["finnkode", "load_date"], [])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert store.read("t").select("_metadata.file_path").distinct().count() > 1


def test_sync_reads_back_all_tables(spark, sf_tiny):
    report = {r.table_name: r for r in jobs.keyed_store_sync(spark, sf_tiny).collect()}
    assert {"raw_header", "raw_detail", "ingest_log", "listing_daily", "listing_summary", "load_marker"} <= {*report}
    assert all(r["rows"] == r.distinct_keys > 0 for r in report.values())


def test_an_end_of_1900_means_not_sold(spark):
    days = spark.createDataFrame([("2026-03-01", "2026-03-11"), ("2026-03-01", "1900-01-01"), ("x", None)], "a string, b string")
    assert [r[0] for r in days.select(days_between_text(F.col("a"), F.col("b"))).collect()] == [10, None, None]


@pytest.fixture(scope="module")
def no_rows(spark, sf_tiny):
    folder = new_work_dir(spark, "no-rows")
    for name in (*landing.LANDING_TABLES, "load_marker", "advert_messages", "fetched_pages"):
        landing.read_table(spark, sf_tiny, name).limit(0).write.parquet(landing.table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", [
    "daily_snapshot", "incremental_snapshot", "batch_run", "header_upsert", "ingest_backfill", "stream_ingest",
    "stream_daily_counts", "stream_latest_price", "keyed_store_sync_parquet", "export_headers_by_day"])
def test_jobs_take_empty_tables(spark, no_rows, name):
    assert getattr(jobs, name)(spark, no_rows).collect() == []


def test_empty_live_tables_have_the_columns_of_full_ones(spark, no_rows, sf_tiny):
    for job in (jobs.stream_latest_price, jobs.stream_daily_counts):
        assert job(spark, no_rows).dtypes == job(spark, sf_tiny).dtypes


def test_bootstrapped_markers_and_mirror_without_rows(spark, no_rows):
    assert {r.table_name for r in jobs.load_markers(spark, no_rows).collect()} == {"listing_daily", "listing_summary"}
    assert all(r["rows"] == 0 for r in jobs.keyed_store_sync(spark, no_rows).collect() if r.table_name != "load_marker")
