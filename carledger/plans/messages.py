"""Decoding of header messages into observations, with a quarantine for bad input.

A message is a JSON array of advert headers. It is parsed once into a
VARIANT (``try_parse_json``), so one malformed message or element is
quarantined with a reason instead of failing the batch. Redelivered records
(same partition and offset) count once.

An observation is one accepted array element. Per advert and UTC day of
receipt, the observation with the greatest (received_at, kafka_partition,
msg_offset, pos) is the one written, so replays and reordering change
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carledger.functions import cleaning
from carledger.functions.dates import utc_day, utc_midnight
from carledger.functions.payloads import one_value
from carledger.operators.latest import latest_per_key

HEADER_FIELDS = ("location", "title", "year", "km", "price")
RECORD_KEY = ("kafka_partition", "msg_offset")
OBSERVATION_ORDER = ("received_at", "kafka_partition", "msg_offset", "pos")
# From the end of the last match: everything up to the next number outside a string, then that number.
BARE_NUMBER = (r'(?s)\G([^"\d-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+)*+)'
               r'(-?\d[\d.eE+-]*+)')

HEADER_COLUMNS = ["finnkode", "load_date", "load_time", "title", "location", "year", "km", "price", "url"]
DECODED_COLUMNS = ["kafka_partition", "msg_offset", "pos", "received_at", "listing_id",
                   "location", "title", "year", "km", "price"]


def records(messages: DataFrame) -> DataFrame:
    """One row per (kafka_partition, msg_offset): redelivered copies count once."""
    return messages.dropDuplicates(list(RECORD_KEY))


def field_text(element: Column, name: str) -> Column:
    """A string field as is; anything else NULL. Numbers are strings by then, see :func:`parsed_messages`."""
    kind = F.schema_of_variant(F.try_variant_get(element, f"$.{name}", "variant"))
    return F.when(kind == "STRING", F.try_variant_get(element, f"$.{name}", "string"))


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Each record once with its parse, see :func:`parse`."""
    return parse(records(messages))


def parse(messages: DataFrame) -> DataFrame:
    """Messages with their parse: ``doc`` VARIANT and ``problem`` for whole-message rejects.

    Sets the session to accept repeated fields, of which the last counts: one
    such object must not cost the other adverts of its message. Numbers are
    put in quotes before the parse, so that ``1.50`` keeps its text.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    recs = messages.select("kafka_partition", "msg_offset", "received_at", "value")
    valid = one_value(F.col("value")) & F.try_parse_json("value").isNotNull()
    doc = F.when(valid, F.try_parse_json(F.regexp_replace("value", BARE_NUMBER, '$1"$2"')))
    kind = F.schema_of_variant(doc)
    problem = (F.when(F.col("value").isNull(), F.lit("null_value"))
               .when(doc.isNull(), F.lit("bad_json"))
               .when(~kind.startswith("ARRAY"), F.lit("not_array")))
    return recs.select("kafka_partition", "msg_offset", "received_at", doc.alias("doc"),
                       problem.alias("problem"))


def elements(parsed: DataFrame) -> DataFrame:
    """One row per array element with its key text and element-level problem."""
    arrays = parsed.where(F.col("problem").isNull())
    el = arrays.select("kafka_partition", "msg_offset", "received_at",
                       F.posexplode(F.try_variant_get("doc", "$", "array<variant>")).alias("pos", "el"))
    is_object = F.schema_of_variant("el").startswith("OBJECT")
    raw_key = F.when(is_object, field_text(F.col("el"), "finnkode"))
    key = cleaning.digits_to_key(raw_key)
    problem = (F.when(~is_object, F.lit("not_object"))
               .when(key.isNull(), F.lit("bad_key")))
    return el.select(
        "kafka_partition", "msg_offset", F.col("pos").cast("int").alias("pos"), "received_at",
        key.alias("listing_id"), raw_key.alias("raw_key"), problem.alias("problem"),
        *[F.when(is_object, field_text(F.col("el"), f)).alias(f) for f in HEADER_FIELDS],
    )


def classified(messages: DataFrame) -> DataFrame:
    """Every record and element once, with ``problem`` NULL for accepted elements.

    Whole-message rejects have a NULL ``pos``. The result has no VARIANT
    column, so it can be staged as a written table.
    """
    parsed = parsed_messages(messages)
    whole = (parsed.where(F.col("problem").isNotNull())
             .select("kafka_partition", "msg_offset", F.lit(None).cast("int").alias("pos"), "received_at",
                     F.lit(None).cast("bigint").alias("listing_id"), F.lit(None).cast("string").alias("raw_key"),
                     "problem", *[F.lit(None).cast("string").alias(f) for f in HEADER_FIELDS]))
    return whole.unionByName(elements(parsed))


def accepted(classified_rows: DataFrame) -> DataFrame:
    return classified_rows.where(F.col("problem").isNull()).select(*DECODED_COLUMNS)


def rejects(classified_rows: DataFrame, with_day: bool = False) -> DataFrame:
    """Rejected records and elements; ``with_day`` adds the UTC day of receipt as ``day``."""
    extra = [utc_day("received_at").alias("day")] if with_day else []
    return (classified_rows.where(F.col("problem").isNotNull())
            .select("kafka_partition", "msg_offset", "pos", F.col("problem").alias("reason"),
                    F.when(F.col("problem") == "bad_key", F.col("raw_key")).alias("raw_key"), *extra))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Accepted elements as typed rows."""
    return decode_elements(records(messages))


def decode_elements(messages: DataFrame) -> DataFrame:
    """Accepted elements of every message as typed rows, those of repeated records repeated."""
    return elements(parse(messages)).where(F.col("problem").isNull()).select(*DECODED_COLUMNS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Whole messages and single elements the decoder rejects, with a reason."""
    return rejects(classified(messages))


def winning_observations(decoded: DataFrame) -> DataFrame:
    """Per advert and UTC day of receipt, the greatest (received_at, partition, offset, pos)."""
    with_day = decoded.withColumn("day", utc_day("received_at"))
    return latest_per_key(with_day, ["listing_id", "day"], [F.col(c).desc() for c in OBSERVATION_ORDER])


def header_rows(winners: DataFrame, url_prefix: str = cleaning.DEFAULT_URL_PREFIX, *more: Column) -> DataFrame:
    """Raw header rows as the ingest writes them, and ``more`` columns of the winners."""
    return winners.select(
        F.col("listing_id").alias("finnkode"),
        utc_midnight("day").alias("load_date"),
        F.col("received_at").alias("load_time"),
        "title", "location", "year", "km", "price",
        cleaning.listing_url("listing_id", url_prefix).alias("url"), *more,
    )


def log_rows(winners: DataFrame) -> DataFrame:
    """Ingest log rows: one per advert and day seen."""
    return winners.select(F.col("listing_id").alias("finnkode"), utc_midnight("day").alias("load_date"),
                          F.col("received_at").alias("load_time"))
