"""Header cleaning rules, checked against a plain-Python statement of each rule."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from carledger.functions import cleaning

NBSP = " "
INT_MAX = 2**31 - 1


def py_digits(s):
    if s is None or not re.fullmatch(r"[0-9]+", s):
        return None
    v = int(s)
    return v if v <= INT_MAX else None


def py_km(s):
    if s is None:
        return None
    s = re.sub(r"[^\x00-\x7f]", "", s).replace(" ", "").replace("km", "").replace('"', "")
    return py_digits(s)


def py_year(s):
    return None if s is None else py_digits(s.replace('"', ""))


def py_price(s):
    if s is None or s == "Solgt":
        return None
    s = re.sub(r"[^\x00-\x7f]", "", s.replace(",-", "")).replace(" ", "").replace('"', "")
    return py_digits(s)


RAW = [
    f"130{NBSP}000 km", "99 000 km", None, "-5", "", "km", "99999999999", "2007", ' 2007', '"2007"',
    f"99{NBSP}500,-", "Solgt", '"Solgt"', "solgt", "Pris på forespørsel", "-1", "0042", "12\n",
    "2147483647", "2147483648", "k m", "1 2 3",
]


def test_rules_match_plain_python(spark):
    df = spark.createDataFrame([(s,) for s in RAW], "s string")
    rows = df.select("s", cleaning.clean_km("s").alias("km"), cleaning.clean_year("s").alias("year"),
                     cleaning.clean_price("s").alias("price"), cleaning.is_sold("s").alias("sold")).collect()
    for r in rows:
        assert r["km"] == py_km(r["s"]), r
        assert r["year"] == py_year(r["s"]), r
        assert r["price"] == py_price(r["s"]), r
        assert r["sold"] == (r["s"] == "Solgt"), r


def test_documented_examples(spark):
    df = spark.createDataFrame([(f"130{NBSP}000 km", "99999999999", " 2007", '"2007"', '"Solgt"')],
                               "a string, b string, c string, d string, e string")
    r = df.select(cleaning.clean_km("a"), cleaning.clean_km("b"), cleaning.clean_year("c"),
                  cleaning.clean_year("d"), cleaning.clean_price("e"), cleaning.is_sold("e")).first()
    assert list(r) == [130000, None, None, 2007, None, False]


def test_clean_headers_keeps_rows_and_repeats(spark):
    ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    midnight = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    row = (5, midnight, ts, "A|B", " Oslo ", '"2010"', "10 000 km", "Solgt", '"http://x/ad.html?finnkode=5"')
    raw = spark.createDataFrame([row, row], "finnkode bigint, load_date timestamp, load_time timestamp, "
                                "title string, location string, year string, km string, price string, url string")
    out = cleaning.clean_headers(raw).collect()
    assert len(out) == 2
    r = out[0]
    assert (r.listing_id, r.load_date, r.title, r.location, r.year, r.km, r.price, r.sold, r.url) == (
        5, dt.date(2026, 3, 1), "AB", " Oslo ", 2010, 10000, None, True, "http://x/ad.html?finnkode=5")


def test_url_and_key_round_trip(spark):
    df = spark.createDataFrame([(88450076,), (9000001,), (123456789012,)], "k bigint")
    out = df.select("k", cleaning.listing_url("k").alias("u")).select(
        "k", "u", cleaning.key_from_url("u").alias("back")).collect()
    assert out[0].u == "http://m.bilmarked.test/car/used/ad.html?finnkode=88450076"
    assert all(r.k == r.back for r in out)
    odd = spark.createDataFrame([('"http://a/b.html?x=1&finnkode=77"',), ("http://a/b.html?x=1",),
                                 ("http://a/b.html?finnkode=12ab",)], "u string")
    assert [r[0] for r in odd.select(cleaning.key_from_url("u")).collect()] == [77, None, None]


def test_calendar_helpers(spark):
    from carledger.functions.dates import day_range, days_between_text, utc_day, utc_midnight
    df = spark.createDataFrame([("2017-01-01", "2017-01-03"), ("2017-01-03", "2017-01-01"),
                                ("2017-01-01", "1900-01-01")], "a string, b string")
    out = df.select(F.size(day_range(F.col("a").cast("date"), F.col("b").cast("date"))).alias("n"),
                    days_between_text(F.col("a"), F.col("b")).alias("d")).collect()
    assert [(r.n, r.d) for r in out] == [(3, 2), (0, -2), (0, None)]
    ts = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 59, 59, tzinfo=dt.timezone.utc),)], "t timestamp")
    r = ts.select(utc_day("t").alias("d"), utc_midnight(utc_day("t")).alias("m")).first()
    assert r.d == dt.date(2026, 3, 1) and r.m == dt.datetime(2026, 3, 1)
