"""Message decoding and quarantine on made-up messages (invented for the test)."""

from __future__ import annotations

import datetime as dt

from carledger.plans import messages as msg

UTC = dt.timezone.utc
T = dt.datetime(2026, 4, 27, 12, 0, tzinfo=UTC)

MESSAGES = [
    (0, 0, T, None, '[{"finnkode": "10000001", "title": "A | b", "year": "2003", "km": "1 km", "price": "5,-"},'
                    ' {"finnkode": 10000002, "title": 7, "year": true, "extra": 1}, 3, {"finnkode": ""},'
                    ' {"finnkode": "x1"}, {"title": "no key"}, {"finnkode": "10000001", "price": "6,-"}]'),
    (0, 0, T, None, '[{"finnkode": "10000001", "title": "A | b", "year": "2003", "km": "1 km", "price": "5,-"},'
                    ' {"finnkode": 10000002, "title": 7, "year": true, "extra": 1}, 3, {"finnkode": ""},'
                    ' {"finnkode": "x1"}, {"title": "no key"}, {"finnkode": "10000001", "price": "6,-"}]'),
    (0, 1, T, None, None),
    (0, 2, T, None, "[]"),
    (1, 0, T, None, '[{"finnkode": "1"'),
    (1, 1, T, None, '{"finnkode": "1"}'),
    (1, 2, T, None, "not json at all"),
]
SCHEMA = "kafka_partition int, msg_offset bigint, received_at timestamp, msg_key string, value string"


def test_decode(spark):
    df = spark.createDataFrame(MESSAGES, SCHEMA)
    rows = sorted(msg.decode_messages(df).collect(), key=lambda r: r.pos)
    assert [(r.pos, r.listing_id) for r in rows] == [(0, 10000001), (1, 10000002), (6, 10000001)]
    assert rows[0].title == "A | b" and rows[0].km == "1 km"
    assert rows[1].title == "7" and rows[1].year is None and rows[1].price is None


def test_rejects(spark):
    df = spark.createDataFrame(MESSAGES, SCHEMA)
    rej = {(r.kafka_partition, r.msg_offset, r.pos): (r.reason, r.raw_key)
           for r in msg.rejected_messages(df).collect()}
    assert rej == {
        (0, 0, 2): ("not_object", None), (0, 0, 3): ("bad_key", ""), (0, 0, 4): ("bad_key", "x1"),
        (0, 0, 5): ("bad_key", None), (0, 1, None): ("null_value", None), (1, 0, None): ("bad_json", None),
        (1, 1, None): ("not_array", None), (1, 2, None): ("bad_json", None),
    }


def test_winner_per_day(spark):
    later = T + dt.timedelta(hours=1)
    rows = [(0, 5, later, None, '[{"finnkode": "7", "price": "1,-"}]'),
            (1, 2, later, None, '[{"finnkode": "7", "price": "2,-"}, {"finnkode": "7", "price": "3,-"}]'),
            (2, 9, T, None, '[{"finnkode": "7", "price": "4,-"}]'),
            (2, 10, T + dt.timedelta(days=1), None, '[{"finnkode": "7", "price": "5,-"}]')]
    df = spark.createDataFrame(rows, SCHEMA)
    heads = msg.header_rows(msg.winning_observations(msg.decode_messages(df))).collect()
    by_day = {r.load_date.date(): r.price for r in heads}
    assert by_day == {dt.date(2026, 4, 27): "3,-", dt.date(2026, 4, 28): "5,-"}
    assert heads[0].url.endswith("finnkode=7")


def test_numbers_keep_their_text(spark):
    at = dt.datetime(2026, 5, 1)
    value = (r'[{"finnkode": 11, "price": 1.50, "km": -2e3, "title": "a \" 7, \\", "year": 2003},'
             ' {"finnkode": 12345678.0}, {"finnkode": "12", "price": null, "title": "' + "x 1 " * 20_000 + '"}]')
    df = spark.createDataFrame([(0, 1, at, None, value), (0, 2, at, None, '[{"finnkode": 01}]')], SCHEMA)
    first, last = sorted(msg.decode_messages(df).collect(), key=lambda r: r.pos)
    assert (first.listing_id, first.price, first.km, first.year) == (11, "1.50", "-2e3", "2003")
    assert first.title == 'a " 7, \\'
    assert last.listing_id == 12 and last.title == "x 1 " * 20_000
    rejected = {(r.msg_offset, r.pos): (r.reason, r.raw_key) for r in msg.rejected_messages(df).collect()}
    assert rejected == {(1, 1): ("bad_key", "12345678.0"), (2, None): ("bad_json", None)}


def test_repeated_fields_and_trailing_text(spark):
    at = dt.datetime(2026, 5, 1)
    rows = [(0, 1, at, None, '[{"finnkode":"1","price":"5","price":"6"},{"finnkode":"2"}]'), (0, 2, at, None, '[{"finnkode":"3"}] garbage')]
    df = spark.createDataFrame(rows, "kafka_partition int, msg_offset long, received_at timestamp, msg_key string, value string")
    assert {(r.listing_id, r.price) for r in msg.decode_messages(df).collect()} == {(1, "6"), (2, None)}
    assert [(r.msg_offset, r.reason) for r in msg.rejected_messages(df).collect()] == [(2, "bad_json")]
