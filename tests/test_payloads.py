"""Decoding of detail payloads and the 17 features, on hand-written rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from carledger.functions.payloads import decode_equipment, decode_information, decode_properties

NBSP = " "

# An advert made up for the test, with just what the features read.
ADVERT_PROPS = {"Girkasse": "Automat", "Drivstoff": "Diesel", "Farge": "Grønn", "Sylindervolum": "1,9 l", "Effekt": "96 Hk",
                "Antall eiere": "4", "Vekt": "1 310 kg", "Tilstandsrapport": "Ja"}
ADVERT_EQUIPMENT = ["Hengerfeste", "Skinnseter", "Regnsensor", "Cruisekontroll"]


def decode(spark, rows):
    df = spark.createDataFrame(rows, "p string, e string, i string")
    return df.select(decode_properties(F.col("p")).alias("p"), decode_equipment(F.col("e")).alias("e"),
                     decode_information(F.col("i")).alias("i")).collect()


def test_text_after_a_value_and_single_quotes_are_not_json(spark):
    rows = decode(spark, [('{"A":"1"} x', '["a"] x', '"a" b "c"'), ("{'A':'1'}", None, '"a \\" b"')])
    assert [r.p for r in rows] == [None, None] and rows[0].e is None
    assert [r.i for r in rows] == ['"a" b "c"', 'a " b']


def test_placeholders_and_bad_text_are_null(spark):
    rows = decode(spark, [
        ('{"NULL":"NULL"}', '["NULL"]', "NULL"),
        ('{"MissingKeys":"MissingValues"}', '["MissingValues"]', "MissingValues"),
        ("{not json", "[1, 2", None),
        ('["a"]', '{"a": "b"}', '"quoted | text"'),
    ])
    assert [tuple(r) for r in rows[:3]] == [(None, None, None)] * 3
    assert rows[3].p is None and rows[3].e is None and rows[3].i == "quoted  text"


def test_repair_and_last_key_wins(spark):
    rows = decode(spark, [
        ('  "{"A":"1","B":"x|y","A":"2"}"\t', '"["b","a","b","c]"]"', "  plain text  "),
    ])
    r = rows[0]
    assert r.p == {"A": "2", "B": "xy"}
    assert r.e == ["a", "b", "c]"]
    assert r.i == "plain text"
