"""Named jobs, each a function of ``(spark, source_dir)`` returning a DataFrame.

``source_dir`` is the folder holding the input tables as ``<name>.parquet``.
Parameters default to the values a nightly run over the current data uses;
every job also exists as a plain DataFrame function in ``carledger.plans``
for callers that want other parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carledger.functions import cleaning, payloads
from carledger.functions.dates import utc_day, utc_midnight
from carledger.plans import (catch_up, details, fair_price, headers, incremental, ingest, lifecycle, messages, monitoring, pages,
                             snapshot, stock, summary, versions)
from carledger.session import new_work_dir
from carledger.sources import export, landing, sync
from carledger.sources.store import TableStore
from carledger.streaming import counts, replay
from carledger.streaming import ingest as stream_ingest_mod

# Default parameters of the named jobs.
RUN_DATE = dt.date(2026, 5, 2)
PAST_DAY = dt.date(2026, 3, 15)
SLICE_DAY = dt.date(2026, 4, 10)
RANGE_START = dt.date(2026, 3, 1)
RANGE_END = dt.date(2026, 3, 31)
STALE_DAYS = 7
LOOKBACK_DAYS = 7
FALLBACK_START_DAY = dt.date(2016, 7, 1)
PROMOTED_LISTING = 9000001
REPLAY_FROM = dt.datetime(2026, 5, 3, tzinfo=dt.timezone.utc)


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return headers.cleaned_daily_headers(landing.raw_header(spark, source_dir))


def _prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return headers.daily_prices(landing.raw_header(spark, source_dir))


# --- headers -------------------------------------------------------------

def clean_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_headers(landing.raw_header(spark, source_dir))


def daily_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    return headers.daily_dedupe(landing.raw_header(spark, source_dir))


def latest_per_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return headers.latest_per_listing(landing.raw_header(spark, source_dir))


def point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return headers.point_in_time(landing.raw_header(spark, source_dir), PAST_DAY)


def listing_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = landing.raw_header(spark, source_dir)
    return headers.listing_lookup(raw, headers.default_lookup_keys(raw, PROMOTED_LISTING))


def listing_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    return headers.listing_urls(landing.ingest_log(spark, source_dir))


def url_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return headers.url_keys(landing.raw_header(spark, source_dir), landing.raw_detail(spark, source_dir))


def day_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    return headers.day_slice(landing.ingest_log(spark, source_dir), SLICE_DAY)


# --- lifecycle and market views -------------------------------------------

def listing_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.lifecycle(_daily(spark, source_dir))


def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.listing_history(_prices(spark, source_dir))


def carry_forward_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.carry_forward_price(_prices(spark, source_dir))


def price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.price_changes(_prices(spark, source_dir))


def price_cuts_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.price_cuts_per_day(lifecycle.price_changes(_prices(spark, source_dir)))


def relisted_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.relisted_listings(_prices(spark, source_dir))


def daily_market_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.daily_market_counts(_prices(spark, source_dir))


def stale_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.stale_listings(_prices(spark, source_dir), STALE_DAYS)


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.approx_price_quantiles(_prices(spark, source_dir))


# --- details ---------------------------------------------------------------

def decode_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.decode_details(landing.raw_detail(spark, source_dir))


def vehicle_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return details.vehicle_features(landing.raw_detail(spark, source_dir))


def equipment_item_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return details.equipment_item_counts(landing.raw_detail(spark, source_dir))


def property_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return details.property_key_counts(landing.raw_detail(spark, source_dir))


# --- as-of matches and the daily snapshot -------------------------------------

def asof_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.asof_headers(landing.ingest_log(spark, source_dir), landing.raw_header(spark, source_dir))


def asof_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.asof_details(landing.ingest_log(spark, source_dir), landing.raw_detail(spark, source_dir))


def asof_live_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.asof_live_details(landing.raw_header(spark, source_dir),
                                      landing.raw_detail(spark, source_dir))


def headerless_log_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.headerless_log_rows(landing.ingest_log(spark, source_dir),
                                        landing.raw_header(spark, source_dir))


def masked_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.masked_details(landing.ingest_log(spark, source_dir), landing.raw_detail(spark, source_dir))


def _landing3(spark: SparkSession, source_dir: str):
    return (landing.ingest_log(spark, source_dir), landing.raw_header(spark, source_dir),
            landing.raw_detail(spark, source_dir))


def daily_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole daily snapshot, written partitioned by day and read back.

    Logged adverts and days without a header are reported in the table
    ``headerless_log_rows`` beside it.
    """
    folder = new_work_dir(spark, "daily-snapshot")
    path = f"{folder}/{incremental.SNAPSHOT_TABLE}"
    headerless_log_rows(spark, source_dir).write.parquet(f"{folder}/headerless_log_rows")
    rows = snapshot.daily_snapshot(*_landing3(spark, source_dir)).withColumn("day", F.col("load_date"))
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.drop("day").columns)


def snapshot_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot.snapshot_range(*_landing3(spark, source_dir), RANGE_START, RANGE_END)


def listing_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each advert's states with the days they held."""
    return versions.listing_versions(snapshot.daily_snapshot(*_landing3(spark, source_dir)))


# --- summary ---------------------------------------------------------------

def _summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.summary_from_tables(*_landing3(spark, source_dir), RUN_DATE)


def listing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The summary of all adverts, stored whole; its marker moves after the write."""
    store = TableStore(spark, new_work_dir(spark, "listing-summary"))
    store.attach("load_marker", landing.load_marker(spark, source_dir))
    store.overwrite(incremental.SUMMARY_TABLE, _summary(spark, source_dir))
    store.set_markers({incremental.SUMMARY_TABLE: RUN_DATE})
    return store.read(incremental.SUMMARY_TABLE)


def summary_with_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.with_sentinels(_summary(spark, source_dir))


def summary_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.summary_as_of(*_landing3(spark, source_dir), PAST_DAY)


def logged_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.logged_keys(landing.ingest_log(spark, source_dir))


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.orphan_keys(landing.ingest_log(spark, source_dir), landing.raw_header(spark, source_dir))


def fair_price_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each advert's asking price against the price that similar cars suggest."""
    path = f"{new_work_dir(spark, 'fair-price')}/cars"
    _summary(spark, source_dir).select(*fair_price.MODEL_COLUMNS).write.parquet(path)
    return fair_price.fair_price_estimates(spark.read.parquet(path))


def removed_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return details.removed_listings(landing.raw_header(spark, source_dir), landing.raw_detail(spark, source_dir))


def sales_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    days = snapshot.header_days(landing.ingest_log(spark, source_dir), landing.raw_header(spark, source_dir))
    return summary.sales_by_location(summary.sales(days))


# --- monitoring ------------------------------------------------------------

def _landing_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: landing.read_table(spark, source_dir, name) for name in landing.LANDING_TABLES}


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.load_audit(_landing_tables(spark, source_dir))


def date_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.date_extent(_landing_tables(spark, source_dir))


def latest_loaded_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.latest_loaded_day(_landing_tables(spark, source_dir), RUN_DATE, LOOKBACK_DAYS,
                                        FALLBACK_START_DAY)


def landing_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.landing_duplicates(_landing_tables(spark, source_dir))


def ingest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advert-days on which the header table and the messages disagree."""
    return monitoring.ingest_reconciliation(landing.advert_messages(spark, source_dir),
                                            landing.raw_header(spark, source_dir))


def landing_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violations, also written to a quarantine table under the working folder."""
    problems = monitoring.landing_validation(_landing_tables(spark, source_dir))
    path = f"{new_work_dir(spark, 'landing-validation')}/quarantine"
    problems.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cleaning_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.cleaning_failures(landing.raw_header(spark, source_dir))


def pending_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.pending_days(landing.load_marker(spark, source_dir), landing.ingest_log(spark, source_dir),
                                    RUN_DATE)


def approx_listings_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.approx_listings_per_day(landing.raw_header(spark, source_dir))


# --- messages and pages --------------------------------------------------------

def decode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return messages.decode_messages(landing.advert_messages(spark, source_dir))


def rejected_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejects, also written to a quarantine table under the working folder."""
    rejects = messages.rejected_messages(landing.advert_messages(spark, source_dir))
    path = f"{new_work_dir(spark, 'rejected-messages')}/quarantine"
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _upserted(spark: SparkSession, source_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Merge ``rows`` by advert and day into a store's copy of a landing table; the rows merged."""
    store = TableStore(spark, new_work_dir(spark, name))
    key = ["finnkode", "load_date"]
    store.create(name, landing.read_table(spark, source_dir, name).withColumn("load_date", utc_midnight(utc_day("load_date"))),
                 key, [F.col("load_time").desc_nulls_last()])
    rows = store.stage(f"new_{name}", rows)
    stored = rows
    if "properties" in rows.columns:
        stored = ingest.stored_details(rows)
    store.upsert(name, stored, key)
    return rows


def ingest_log_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which adverts the messages show on which day, also merged into the ingest log."""
    winners = messages.winning_observations(messages.decode_messages(landing.advert_messages(spark, source_dir)))
    return _upserted(spark, source_dir, "ingest_log", messages.log_rows(winners))


def resolve_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.resolve_fetches(landing.fetched_pages(spark, source_dir))


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.extract_pages(pages.resolve_fetches(landing.fetched_pages(spark, source_dir)))


def extract_shared_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages.extract_shared_pages(landing.read_table(spark, source_dir, "pages"))


def details_from_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    winners = messages.winning_observations(messages.decode_messages(landing.advert_messages(spark, source_dir)))
    found = pages.details_from_pages(messages.header_rows(winners), landing.fetched_pages(spark, source_dir))
    return _upserted(spark, source_dir, "raw_detail", found)


# --- keyed store: ingest, incremental loads, exports --------------------------------

# Key-hash sub-partitions per day for stores that a stream updates in small batches.
STREAM_KEY_BUCKETS = 8


def _fresh_store(spark: SparkSession, source_dir: str, label: str, key_buckets: int = 1) -> TableStore:
    """A new store under the working folder, loaded from the landing tables and markers.

    Used by the ingest jobs, which upsert into the landing tables.
    """
    store = TableStore(spark, new_work_dir(spark, label), key_buckets=key_buckets)
    incremental.import_landing(store, _landing_tables(spark, source_dir), landing.load_marker(spark, source_dir))
    return store


def _reading_store(spark: SparkSession, source_dir: str, label: str) -> TableStore:
    """A new store that reads the landing tables and markers in place.

    Used by jobs that only write derived tables (snapshot, summary, markers):
    the landing files are attached, not copied.
    """
    store = TableStore(spark, new_work_dir(spark, label))
    for name, df in _landing_tables(spark, source_dir).items():
        store.attach(name, df)
    store.attach("load_marker", landing.load_marker(spark, source_dir))
    return store


def ingest_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, source_dir, "ingest-backfill")
    return ingest.ingest_batch(store, landing.advert_messages(spark, source_dir),
                               landing.fetched_pages(spark, source_dir))


def header_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, source_dir, "header-upsert")
    return ingest.header_upsert(store, landing.advert_messages(spark, source_dir))


def stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the streaming ingest over the stored messages until drained; the header rows it wrote."""
    store = _fresh_store(spark, source_dir, "stream-ingest", STREAM_KEY_BUCKETS)
    stream = stream_ingest_mod.read_message_files(spark, landing.message_pattern(source_dir))
    query = stream_ingest_mod.start_ingest(store, stream, lambda: landing.fetched_pages(spark, source_dir),
                                           store.path("_checkpoint"), available_now=True)
    query.awaitTermination()
    return ingest.stream_written_headers(store)


def stream_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, "stream-counts"))
    stream = stream_ingest_mod.read_message_files(spark, landing.message_pattern(source_dir))
    for query in counts.start_daily_counts(store, stream, store.path("_checkpoint"), available_now=True):
        query.awaitTermination()
    return counts.daily_counts(store)


def stream_latest_price(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, "stream-latest-price"))
    stream = stream_ingest_mod.read_message_files(spark, landing.message_pattern(source_dir))
    counts.start_latest_price(store, stream, store.path("_checkpoint"), available_now=True).awaitTermination()
    return counts.latest_price(store)


def load_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _reading_store(spark, source_dir, "load-markers")
    _bootstrap_snapshot(store)
    incremental.batch_run(store, RUN_DATE, store.path("_exports"))
    return store.markers()


def _bootstrap_snapshot(store: TableStore) -> None:
    """Bring ``listing_daily`` to the state its marker claims, from the landing tables."""
    marker = store.marker_day(incremental.SNAPSHOT_TABLE)
    if marker is not None and not store.exists(incremental.SNAPSHOT_TABLE):
        incremental.rebuild_snapshot(store, marker)


def incremental_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _reading_store(spark, source_dir, "incremental-snapshot")
    _bootstrap_snapshot(store)
    return incremental.incremental_snapshot(store, RUN_DATE)


def batch_run(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _reading_store(spark, source_dir, "batch-run")
    _bootstrap_snapshot(store)
    return incremental.batch_run(store, RUN_DATE, store.path("_exports"))


def summary_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.summary_refresh(_reading_store(spark, source_dir, "summary-refresh"), RUN_DATE)


def export_summary_json(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = _summary(spark, source_dir)
    path = f"{new_work_dir(spark, 'export-summary')}/listing_summary"
    export.write_json(rows, path)
    return export.read_json(spark, path, rows.schema)


def export_raw_json(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = landing.raw_header(spark, source_dir)
    path = f"{new_work_dir(spark, 'export-raw')}/raw_header"
    export.write_json(rows, path)
    return export.read_json(spark, path, rows.schema)


def export_headers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = landing.raw_header(spark, source_dir)
    folder = new_work_dir(spark, "export-headers")
    export.write_json_by_day(rows, folder, "raw_header_")
    return export.read_json_by_day(spark, folder, "raw_header_", rows.schema)


def export_details_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = landing.raw_detail(spark, source_dir)
    folder = new_work_dir(spark, "export-details")
    export.write_json_by_day(rows, folder, "raw_detail_")
    return export.read_json_by_day(spark, folder, "raw_detail_", rows.schema)


def export_sorted_details(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = landing.raw_detail(spark, source_dir)
    path = f"{new_work_dir(spark, 'export-sorted')}/raw_detail"
    export.write_sorted_json(rows, path, ["load_date", "finnkode", "load_time"])
    return export.read_json_in_order(spark, path, rows.schema)


def export_delimited(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = export.delimited_lines(_summary(spark, source_dir))
    path = f"{new_work_dir(spark, 'export-delimited')}/listing_summary"
    export.write_text(lines, path)
    return export.read_text(spark, path)


def keyed_store_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mirror the landing tables, the snapshot, the summary and the markers into a keyed store.

    The target here is a store folder under the working folder; pass a
    connector format to :func:`carledger.sources.sync.sync_tables` for an
    external store. The report is read back from the target.
    """
    store = _reading_store(spark, source_dir, "keyed-sync-source")
    _bootstrap_snapshot(store)
    incremental.incremental_snapshot(store, RUN_DATE)
    incremental.write_summary(store, RUN_DATE)
    target = TableStore(spark, new_work_dir(spark, "keyed-sync-target"))
    tables = {name: store.read(name) for name in sync.TABLE_KEYS if name != "load_marker"}
    tables["load_marker"] = store.markers()
    sync.sync_tables(spark, tables, sync.KeyedTarget(store=target))
    mirrored = []
    for name, key in sync.TABLE_KEYS.items():
        df = target.read(name).drop("_bucket")
        mirrored.append(df.agg(F.count(F.lit(1)).alias("rows"),
                               F.count_distinct(*[F.col(k) for k in key]).alias("distinct_keys"))
                        .select(F.lit(name).alias("table_name"), "rows", "distinct_keys"))
    out = mirrored[0]
    for m in mirrored[1:]:
        out = out.unionByName(m)
    return out


def price_cuts_before_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.price_cuts_before_sale(_prices(spark, source_dir))


def time_to_sale_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.time_to_sale_quantiles(headers.daily_offers(landing.raw_header(spark, source_dir)))


def keyed_store_sync_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mirror the landing tables, the snapshot and the summary into a keyed Parquet store; the rows it then holds."""
    store = TableStore(spark, new_work_dir(spark, "keyed-mirror"))
    tables = {name: df.withColumn("load_date", utc_midnight(utc_day("load_date")))
              for name, df in _landing_tables(spark, source_dir).items()}
    tables["listing_daily"] = store.stage("listing_daily", snapshot.daily_snapshot(*_landing3(spark, source_dir)))
    tables["listing_summary"] = store.stage("listing_summary",
                                            summary.listing_summary(tables["listing_daily"], RUN_DATE))
    target = sync.KeyedTarget(store=store)
    for name, rows in tables.items():
        target.write(name, rows, sync.TABLE_KEYS[name])
    return sync.stored_rows(store)


def snapshot_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored snapshot from its marker day to the run date; the rows that this changed.

    The stored snapshot is first built from the landing rows there were on its marker day.
    """
    store = _reading_store(spark, source_dir, "snapshot-catch-up")
    marker = store.marker_day(incremental.SNAPSHOT_TABLE)
    if marker is not None:
        catch_up.catch_up(store, marker)
    return catch_up.catch_up(store, RUN_DATE)


def unsold_stock_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock.unsold_stock_age(headers.daily_offers(landing.raw_header(spark, source_dir)), STALE_DAYS)


def unsold_share_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock.unsold_share_by_age(headers.daily_offers(landing.raw_header(spark, source_dir)))


def rolling_distinct_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct adverts over the last 7 and 30 days, counted from stored daily digests."""
    store = TableStore(spark, new_work_dir(spark, "listing-digests"))
    store.upsert("listing_digests", stock.daily_digests(landing.raw_header(spark, source_dir)), ["load_date"], partition_col="load_date")
    return stock.rolling_distinct_listings(store.read("listing_digests"))


def topic_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the message topic again from the moment the landing tables end."""
    store = TableStore(spark, new_work_dir(spark, "topic-replay"))
    stream = stream_ingest_mod.read_message_files(spark, landing.message_pattern(source_dir))
    replay.start_replay(store, stream, landing.advert_messages(spark, source_dir), REPLAY_FROM, store.path("_checkpoint")).awaitTermination()
    return replay.replayed(store)
