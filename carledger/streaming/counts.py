"""Running views over the message stream: per-day counts and each advert's latest price.

Which records, and which adverts of a day, were seen before is kept in Spark's
state store. So a micro-batch brings only new ones, and its counts are added to
totals without reading what earlier batches stored: its cost follows its own
size, not the day's. A record delivered again, however late, changes nothing.

The state holds one key per record and one per advert and day, and never
expires, since copies may come at any time. The totals belong to the stream's
checkpoint: start both anew together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carledger.functions import cleaning
from carledger.functions.dates import utc_day
from carledger.plans import messages as msg
from carledger.sources.store import TableStore

RECORD_COUNTS = "stream_record_counts"
LISTING_COUNTS = "stream_listing_counts"
LIVE_PRICE = "live_price"
LATEST_PRICE_SCHEMA = ("listing_id bigint, first_seen timestamp, last_seen timestamp, price int, sold boolean, "
                       "observations bigint")
DAILY_COUNTS_SCHEMA = "load_date date, messages bigint, headers bigint, listings bigint, rejected bigint"


def _add(store: TableStore, table: str, counts: DataFrame, batch_id: str) -> None:
    """Add a batch's counts per ``load_date`` to the totals in ``table``, one row per day.

    The totals are published whole with the id of the batch they include last,
    so a batch repeated after a failure is not added twice.
    """
    counts = counts.withColumn("batch_id", F.lit(batch_id))
    if store.exists(table):
        totals = store.read(table)
        if totals.where(F.col("batch_id") == batch_id).limit(1).count():
            return
        counts = totals.unionByName(counts)
    sums = [F.sum(c).alias(c) for c in counts.columns if c not in ("load_date", "batch_id")]
    store.overwrite(table, counts.groupBy("load_date").agg(*sums).withColumn("batch_id", F.lit(batch_id)))


def add_records(store: TableStore, records: DataFrame, batch_id: str) -> None:
    """Count new records, their headers and their rejects by day of receipt."""
    rows = msg.classified(records).select(
        utc_day("received_at").alias("load_date"), F.lit(0).alias("messages"),
        F.col("problem").isNull().cast("int").alias("headers"), F.col("problem").isNotNull().cast("int").alias("rejected"))
    whole = records.select(utc_day("received_at").alias("load_date"), F.lit(1).alias("messages"),
                           F.lit(0).alias("headers"), F.lit(0).alias("rejected"))
    _add(store, RECORD_COUNTS, rows.unionByName(whole).groupBy("load_date").agg(
        *[F.sum(c).alias(c) for c in ("messages", "headers", "rejected")]), batch_id)


def add_listings(store: TableStore, listings: DataFrame, batch_id: str) -> None:
    """Count adverts that are new on their day."""
    _add(store, LISTING_COUNTS, listings.groupBy("load_date").agg(F.count("*").alias("listings")), batch_id)


def start_daily_counts(store: TableStore, messages: DataFrame, checkpoint: str, available_now: bool = False,
                       processing_time: str = "5 seconds") -> list[StreamingQuery]:
    """Keep counts per day of receipt; one query counts records, the other distinct adverts."""
    listings = (msg.decode_elements(messages).select("listing_id", utc_day("received_at").alias("load_date"))
                .dropDuplicates(["listing_id", "load_date"]))
    return [_start(add, store, rows, f"{checkpoint}/{name}", available_now, processing_time)
            for name, add, rows in (("records", add_records, msg.records(messages)), ("listings", add_listings, listings))]


def daily_counts(store: TableStore) -> DataFrame:
    """Counts per day of receipt; empty before the first message."""
    if not store.exists(RECORD_COUNTS):
        return store.spark.createDataFrame([], DAILY_COUNTS_SCHEMA)
    counts = store.read(RECORD_COUNTS).drop("batch_id")
    if store.exists(LISTING_COUNTS):
        counts = counts.join(store.read(LISTING_COUNTS).drop("batch_id"), "load_date", "left")
    else:
        counts = counts.withColumn("listings", F.lit(None).cast("bigint"))
    return counts.select("load_date", "messages", "headers", F.coalesce("listings", F.lit(0).cast("bigint")).alias("listings"), "rejected")


def update_latest_price(store: TableStore, records: DataFrame, batch_id: str, buckets: int = 64) -> None:
    """Merge new records into the per-advert latest-price table.

    Each row keeps the id of the batch that changed it last. So a batch
    repeated after a failure within the write changes what is missing and
    nothing twice.
    """
    order = F.struct("received_at", "kafka_partition", "msg_offset", "pos")
    new = store.stage("live_new", msg.decode_messages(records).groupBy("listing_id").agg(
        F.min("received_at").alias("first_seen"),
        F.max_by(F.struct(order.alias("o"), F.col("price").alias("raw_price")), order).alias("last"),
        F.count(F.lit(1)).alias("observations"))
        .withColumn("batch_id", F.lit(batch_id))
        .withColumn("bucket", F.pmod(F.xxhash64("listing_id"), F.lit(buckets)).cast("int")))
    if store.exists(LIVE_PRICE):
        touched = sorted(r[0] for r in new.select("bucket").distinct().collect())
        old = (store.spark.read.parquet(store.path(LIVE_PRICE)).where(F.col("bucket").isin(*touched))
               .join(new.select("listing_id"), "listing_id", "left_semi"))
        new = new.join(old.where(F.col("batch_id") == batch_id).select("listing_id"), "listing_id", "left_anti")
        both = old.unionByName(new)
        new = both.groupBy("listing_id", "bucket").agg(
            F.min("first_seen").alias("first_seen"),
            F.max_by("last", F.col("last.o")).alias("last"),
            F.sum("observations").alias("observations"),
            F.max_by("batch_id", F.col("batch_id") == batch_id).alias("batch_id"))
    store.upsert(LIVE_PRICE, new, ["listing_id"], partition_col="bucket")


def start_latest_price(store: TableStore, messages: DataFrame, checkpoint: str, available_now: bool = False,
                       processing_time: str = "5 seconds") -> StreamingQuery:
    """Keep every advert's latest price, see :func:`latest_price`."""
    return _start(update_latest_price, store, msg.records(messages), checkpoint, available_now, processing_time)


def latest_price(store: TableStore) -> DataFrame:
    """The live table in its published shape; empty before the first message."""
    if not store.exists(LIVE_PRICE):
        return store.spark.createDataFrame([], LATEST_PRICE_SCHEMA)
    live = store.spark.read.parquet(store.path(LIVE_PRICE))
    raw = F.col("last.raw_price")
    return live.select("listing_id", "first_seen", F.col("last.o.received_at").alias("last_seen"),
                       cleaning.clean_price(raw).alias("price"), cleaning.is_sold(raw).alias("sold"),
                       F.col("observations").cast("bigint").alias("observations"))


def _start(update, store: TableStore, rows: DataFrame, checkpoint: str, available_now: bool, processing_time: str) -> StreamingQuery:
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Reading a batch updates the state, so it is read whole and only once.
        batch = store.stage("stream_new", batch)
        if not batch.isEmpty():
            update(store, batch, f"{checkpoint}#{epoch_id}")

    writer = rows.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
