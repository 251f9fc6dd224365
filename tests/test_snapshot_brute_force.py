"""Daily snapshot and advert summary against an independent statement of the rules.

The as-of matches are stated with DuckDB's ASOF JOIN; cleaning, decoding and
the summary aggregate are plain Python.
"""

from __future__ import annotations

import datetime as dt
import pathlib

import duckdb
import pytest

from carledger import jobs
from test_cleaning import py_km, py_price, py_year
from test_details_brute_force import decode_row, features

DAY = "CAST(timezone('UTC', {}) AS DATE)"
MATCHES = f"""
WITH hd AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, {DAY.format('load_date')} AS day, row_number() OVER (
      PARTITION BY finnkode, {DAY.format('load_date')} ORDER BY load_time DESC, title DESC NULLS LAST,
      location DESC NULLS LAST, year DESC NULLS LAST, km DESC NULLS LAST, price DESC NULLS LAST,
      url DESC NULLS LAST) AS r FROM raw_header) WHERE r = 1
), dd AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, {DAY.format('load_date')} AS day, row_number() OVER (
      PARTITION BY finnkode, {DAY.format('load_date')} ORDER BY load_time DESC, deleted DESC NULLS LAST,
      properties DESC NULLS LAST, equipment DESC NULLS LAST, information DESC NULLS LAST,
      url DESC NULLS LAST) AS r FROM raw_detail) WHERE r = 1
), pairs AS (SELECT DISTINCT finnkode, {DAY.format('load_date')} AS log_date FROM ingest_log),
m AS (
  SELECT p.finnkode, p.log_date, h.day AS hday, h.title, h.location, h.year, h.km, h.price, h.url
  FROM pairs p ASOF JOIN hd h ON p.finnkode = h.finnkode AND p.log_date >= h.day
), md AS (
  SELECT m.*, d.properties, d.equipment, d.information, d.deleted
  FROM m ASOF LEFT JOIN dd d ON m.finnkode = d.finnkode AND m.log_date >= d.day
)
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY finnkode, hday ORDER BY log_date DESC) AS r FROM md) WHERE r = 1
"""


def expected_snapshot(folder: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("raw_header", "raw_detail", "ingest_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{pathlib.Path(folder) / (t + '.parquet')}')")
    cur = con.execute(MATCHES)
    cols = [d[0] for d in cur.description]
    out = []
    for rec in (dict(zip(cols, r)) for r in cur.fetchall()):
        has_detail = rec["deleted"] is not None
        p, e, i = decode_row(rec) if has_detail else (None, None, None)
        out.append({
            "listing_id": rec["finnkode"], "load_date": rec["hday"],
            "title": None if rec["title"] is None else rec["title"].replace("|", ""),
            "location": rec["location"], "year": py_year(rec["year"]), "km": py_km(rec["km"]),
            "price": py_price(rec["price"]), "sold": rec["price"] == "Solgt",
            "properties": p, "equipment": e, "information": i, "deleted": False,
            "url": None if rec["url"] is None else rec["url"].replace('"', ""),
        })
    return out


def canon(row: dict) -> str:
    r = dict(row)
    r.pop("load_time", None)
    if r.get("properties") is not None:
        r["properties"] = sorted(r["properties"].items())
    return repr(sorted(r.items()))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_daily_snapshot(spark, folder):
    want = sorted(canon(r) for r in expected_snapshot(folder))
    got = sorted(canon(r.asDict()) for r in jobs.daily_snapshot(spark, folder).collect())
    assert got == want


def test_listing_summary(spark, folder):
    by_key: dict[int, list[dict]] = {}
    for r in expected_snapshot(folder):
        by_key.setdefault(r["listing_id"], []).append(r)
    want = {}
    for k, rows in by_key.items():
        rows.sort(key=lambda r: r["load_date"])
        latest = rows[-1]
        unsold = [r for r in rows if not r["sold"]]
        first = unsold[0]["price"] if unsold else None
        last = unsold[-1]["price"] if unsold else None
        sold_days = [r["load_date"] for r in rows if r["sold"]]
        sold_date = sold_days[0] if sold_days else None
        want[k] = {
            "title": latest["title"], "location": latest["location"], "year": latest["year"],
            "km": latest["km"], "price_first": first, "price_last": last,
            "price_delta": None if first is None or last is None else last - first,
            "sold": latest["sold"], "sold_date": sold_date,
            "lead_time_sold": None if sold_date is None else (sold_date - rows[0]["load_date"]).days,
            "deleted": False, "deleted_date": None, "lead_time_deleted": None,
            "load_date_first": rows[0]["load_date"], "load_date_latest": latest["load_date"],
            "kommune": None, "fylke": None, "last_updated": dt.date(2026, 5, 2), "url": latest["url"],
            **features(latest["properties"], latest["equipment"], latest["information"]),
        }
    got = {r.listing_id: {c: v for c, v in r.asDict().items() if c != "listing_id"}
           for r in jobs.listing_summary(spark, folder).collect()}
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, {c: (got[k][c], want[k][c]) for c in want[k] if got[k][c] != want[k][c]}) for k in bad[:3]]
