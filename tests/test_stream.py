"""Streaming ingest: equal to the batch ingest, across restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carledger import jobs
from carledger.plans import ingest
from carledger.session import new_work_dir
from carledger.sources import landing
from carledger.sources.store import TableStore
from carledger.streaming import counts
from carledger.streaming import ingest as stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_equals_batch_across_restart(spark, sf_tiny):
    batch = jobs._fresh_store(spark, sf_tiny, "test-batch")
    msgs = landing.advert_messages(spark, sf_tiny)
    pages = landing.fetched_pages(spark, sf_tiny)
    ingest.ingest_batch(batch, msgs, pages)

    live = jobs._fresh_store(spark, sf_tiny, "test-live", key_buckets=jobs.STREAM_KEY_BUCKETS)
    inbox, checkpoint = live.path("_inbox"), live.path("_checkpoint")
    for i in range(3):
        part = msgs.where(F.pmod("msg_offset", F.lit(3)) == i)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(inbox, f"portion_{i}"))
        source = stream.read_message_files(spark, inbox + "/*")
        stream.start_ingest(live, source, pages, checkpoint, available_now=True).awaitTermination()
    # Replaying every message again changes nothing.
    ingest.ingest_batch(live, msgs, pages)
    for table in ("raw_header", "raw_detail", "ingest_log"):
        assert _rows(live.read(table)) == _rows(batch.read(table)), table
    assert _rows(ingest.stream_written_headers(live)) == _rows(ingest.stream_written_headers(batch))


def test_running_counts_equal_batch_counts(spark, sf_tiny):
    out = {r.load_date: tuple(r)[1:] for r in jobs.stream_daily_counts(spark, sf_tiny).collect()}
    from carledger.functions.dates import utc_day
    from carledger.plans import messages as msg
    m = landing.advert_messages(spark, sf_tiny)
    recs = msg.records(m).groupBy(utc_day("received_at").alias("d")).count().collect()
    dec = msg.decode_messages(m).groupBy(utc_day("received_at").alias("d")).agg(
        F.count("*").alias("n"), F.count_distinct("listing_id").alias("l")).collect()
    expected_messages = {r.d: r["count"] for r in recs}
    assert {d: v[0] for d, v in out.items()} == expected_messages
    for r in dec:
        assert out[r.d][1:3] == (r.n, r.l)
    assert sum(v[3] for v in out.values()) == msg.rejected_messages(m).count()


def test_running_views_across_restarts_and_late_copies(spark, sf_tiny):
    """Views stopped after each portion, with earlier records delivered again, equal those of one run."""
    msgs = landing.advert_messages(spark, sf_tiny)
    store = TableStore(spark, new_work_dir(spark, "running-views"))
    inbox = store.path("_inbox")
    for i in range(3):
        part = msgs.where(F.pmod("msg_offset", F.lit(3)).isin(i, 0))
        part.coalesce(1).write.parquet(os.path.join(inbox, f"portion_{i}"))
        source = stream.read_message_files(spark, inbox + "/*")
        for query in [*counts.start_daily_counts(store, source, store.path("_counts"), available_now=True),
                      counts.start_latest_price(store, source, store.path("_prices"), available_now=True)]:
            query.awaitTermination()
    assert _rows(counts.daily_counts(store)) == _rows(jobs.stream_daily_counts(spark, sf_tiny))
    assert _rows(counts.latest_price(store)) == _rows(jobs.stream_latest_price(spark, sf_tiny))
    # A batch repeated after its totals were published adds nothing.
    last = store.read(counts.RECORD_COUNTS).first()["batch_id"]
    counts.add_records(store, msgs, last)
    assert _rows(counts.daily_counts(store)) == _rows(jobs.stream_daily_counts(spark, sf_tiny))


def test_ingest_records_run_metrics(spark, sf_tiny):
    store = jobs._fresh_store(spark, sf_tiny, "test-runs")
    ingest.ingest_batch(store, landing.advert_messages(spark, sf_tiny), landing.fetched_pages(spark, sf_tiny),
                        run_id="backfill-1")
    run = store.read("ingest_runs").where("run_id = 'backfill-1'").first()
    from carledger.plans import messages as msg
    rows = msg.classified(landing.advert_messages(spark, sf_tiny))
    assert (run.rows, run.accepted, run.rejected) == (
        rows.count(), rows.where("problem is null").count(), rows.where("problem is not null").count())
