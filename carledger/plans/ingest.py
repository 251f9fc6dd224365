"""Ingest of header messages into the keyed landing tables.

The same function serves a backfill over all stored messages and every
micro-batch of the streaming ingest, so stream and batch give the same
tables. Each call

1. decodes the messages, quarantining rejects with a reason;
2. reduces the accepted observations to the winner per advert and day (the
   greatest received_at, partition, offset, position) and upserts its header
   row, which keeps that order in a column of its own. A stored row gives way
   to a greater observation only. Taking a maximum is associative and
   idempotent, so it doesn't matter how records were split into batches, and a
   record delivered again, however late, changes nothing. No other table or
   state is needed to know what won before;
3. upserts, for the header rows that now stand, the detail rows built from
   that day's fetched pages (a tombstone when none), and the log rows; and
4. moves the raw-table markers after those writes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carledger.functions import cleaning
from carledger.functions.dates import utc_day
from carledger.operators.latest import newest_first
from carledger.plans import messages as msg
from carledger.plans.pages import details_from_pages
from carledger.sources.store import SEEN, TableStore

RUNS = "ingest_runs"
QUARANTINE = "rejected_messages"
HEADER_KEY = ["finnkode", "load_date"]


def stored_details(details: DataFrame) -> DataFrame:
    """Detail rows with payloads serialised as the detail table stores them (JSON text)."""
    return details.select(
        "finnkode", "load_date", "load_time",
        F.when(F.col("properties").isNotNull(), F.to_json("properties")).alias("properties"),
        F.when(F.col("equipment").isNotNull(), F.to_json("equipment")).alias("equipment"),
        "information", "deleted", "url")


def _header_rows(winners: DataFrame, url_prefix: str) -> DataFrame:
    """Header rows with the order of the observations they come from."""
    return msg.header_rows(winners, url_prefix, F.struct(*msg.OBSERVATION_ORDER).alias(SEEN))


def _merge_headers(store: TableStore, decoded: DataFrame, url_prefix: str) -> DataFrame:
    """Merge the batch's winners into the header table; the rows that now stand for their adverts and days."""
    batch = store.stage("winners", msg.winning_observations(decoded))
    days = store.upsert("raw_header", _header_rows(batch, url_prefix), HEADER_KEY, [F.col(SEEN).desc_nulls_last()])
    stored = store.stored("raw_header").where(F.col("day").isin(*days))
    touched = batch.select(F.col("listing_id").alias("finnkode"), "day")
    return stored.join(touched, ["finnkode", "day"], "left_semi").select(*msg.HEADER_COLUMNS)


def ingest_batch(store: TableStore, messages: DataFrame, fetched_pages: DataFrame,
                 url_prefix: str = cleaning.DEFAULT_URL_PREFIX, run_id: str | None = None) -> DataFrame:
    """Ingest one batch of messages; returns the header rows of its adverts and days (staged).

    Run metrics (elements, accepted, rejected) are observed while the batch is
    staged, at no extra pass, and appended to the ``ingest_runs`` table.
    """
    observation = Observation("ingest")
    observed = msg.classified(messages).observe(
        observation, F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("problem").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("problem").isNotNull(), 1)).alias("rejected"))
    rows = store.stage("classified", observed)
    _record_run(store, run_id, observation.get)
    quarantined = msg.rejects(rows, with_day=True)
    if not quarantined.isEmpty():
        store.upsert(QUARANTINE, quarantined, ["kafka_partition", "msg_offset", "pos"], partition_col="day")
    decoded = msg.accepted(rows)
    if decoded.isEmpty():
        return store.stage("headers", msg.header_rows(msg.winning_observations(decoded), url_prefix))
    headers = store.stage("headers", _merge_headers(store, decoded, url_prefix))
    details = store.stage("details", stored_details(details_from_pages(headers, fetched_pages)))
    store.upsert("raw_detail", details, HEADER_KEY)
    store.upsert("ingest_log", headers.select(*HEADER_KEY, "load_time"), HEADER_KEY)
    last = headers.agg(F.max(utc_day("load_date"))).first()[0]
    _advance_markers(store, ("raw_header", "raw_detail", "ingest_log"), last)
    return headers


def _record_run(store: TableStore, run_id: str | None, metrics: dict) -> None:
    run = run_id or uuid.uuid4().hex
    row = store.spark.createDataFrame(
        [(run, dt.datetime.now(dt.timezone.utc), int(metrics.get("rows", 0)), int(metrics.get("accepted", 0)),
          int(metrics.get("rejected", 0)))],
        "run_id string, finished_at timestamp, rows bigint, accepted bigint, rejected bigint")
    store.upsert(RUNS, row.withColumn("day", F.to_date("finished_at")), ["run_id"], partition_col="day")


def _advance_markers(store: TableStore, names, day: dt.date | None) -> None:
    if day is None:
        return
    moves = {}
    for n in names:
        current = store.marker_day(n)
        moves[n] = day if current is None or day > current else current
    store.set_markers(moves)


def header_upsert(store: TableStore, messages: DataFrame, url_prefix: str = cleaning.DEFAULT_URL_PREFIX) -> DataFrame:
    """Merge the messages' header rows into the stored header table, newest write winning."""
    decoded = msg.decode_messages(messages)
    headers = store.stage("headers", _header_rows(msg.winning_observations(decoded), url_prefix))
    store.upsert("raw_header", headers, HEADER_KEY, newest_first(["load_time"]))
    return store.read("raw_header")


def stream_written_headers(store: TableStore) -> DataFrame:
    """The stored header rows that come from messages."""
    headers = store.stored("raw_header")
    written = headers.where(F.col(SEEN).isNotNull()) if SEEN in headers.columns else headers.limit(0)
    return written.select(*msg.HEADER_COLUMNS)
