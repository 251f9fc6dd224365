"""Catching up equals a full rebuild, whenever rows land and however the days are split."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carledger import jobs
from carledger.plans import catch_up, snapshot
from carledger.session import new_work_dir
from carledger.sources import landing
from carledger.sources.store import TableStore

TIMES = "finnkode bigint, load_date timestamp, load_time timestamp"


def _values(df) -> dict:
    return {(r.listing_id, r.load_date): (r.title, r.location, r.year, r.km, r.price, r.sold, r.equipment, r.information,
                                          r.url, r.properties) for r in df.collect()}


def _rebuilt(tables: dict, day: dt.date) -> dict:
    return _values(snapshot.daily_snapshot(*[catch_up.visible(tables[n], day) for n in ("ingest_log", "raw_header", "raw_detail")]))


def _store(spark, tables: dict) -> TableStore:
    store = TableStore(spark, new_work_dir(spark, "catch-up-test"))
    for name, rows in tables.items():
        store.attach(name, rows)
    return store


@pytest.fixture(scope="module")
def late_rows(spark):
    """Made-up landing tables in which many rows are written days or weeks after the day they are filed under."""
    rng = random.Random(7)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = {"ingest_log": [], "raw_header": [], "raw_detail": []}
    for name, found in rows.items():
        for i in range(260):
            day = start + dt.timedelta(days=rng.randrange(30))
            written = day + dt.timedelta(hours=5, days=rng.choice([0, 0, 0, 1, 3, 9, 25]), seconds=i)
            payload = {"ingest_log": (), "raw_header": (f"car {i}", None, "2010", f"{i} km", str(i), "u"),
                       "raw_detail": (rng.random() < 0.3, f'{{"a": "{i % 3}"}}', '["x"]', None, "u")}[name]
            found.append((rng.randrange(1, 80), day, written, *payload))
    return {"ingest_log": spark.createDataFrame(rows["ingest_log"], TIMES).cache(),
            "raw_header": spark.createDataFrame(rows["raw_header"], TIMES + ", title string, location string, year string, km string, price string, url string").cache(),
            "raw_detail": spark.createDataFrame(rows["raw_detail"], TIMES + ", deleted boolean, properties string, equipment string, information string, url string").cache()}


def test_catching_up_equals_a_rebuild_on_every_day(spark, late_rows):
    store, changes, before = _store(spark, late_rows), set(), {}
    for day in (dt.date(2026, 3, 10), dt.date(2026, 3, 20), dt.date(2026, 3, 20), dt.date(2026, 4, 20)):
        found = catch_up.catch_up(store, day, late_days=4).collect()
        after = _rebuilt(late_rows, day)
        assert _values(store.read("listing_daily")) == after
        want = {k: "removed" if k not in after else "changed" if k in before else "added"
                for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
        assert {(r.listing_id, r.load_date): r.change for r in found} == want
        changes |= set(want.values())
        before = after
    assert changes == {"added", "changed", "removed"}
    assert catch_up.catch_up(store, dt.date(2026, 3, 1)).count() == 0
    assert store.marker_day("listing_daily") == dt.date(2026, 4, 20)


def test_a_day_that_loses_its_only_row(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    header = lambda day, written, title: (1, at(day, 0), at(written, 1), title, None, None, None, None, "u")
    tables = {"ingest_log": spark.createDataFrame([(1, at(5, 0), at(5, 1))], TIMES),
              "raw_header": spark.createDataFrame([header(2, 2, "old"), header(4, 9, "late")], TIMES + ", title string, location string, year string, km string, price string, url string"),
              "raw_detail": spark.createDataFrame([], TIMES + ", deleted boolean, properties string, equipment string, information string, url string")}
    store = _store(spark, tables)
    catch_up.catch_up(store, dt.date(2026, 3, 6))
    changes = catch_up.catch_up(store, dt.date(2026, 3, 9)).collect()
    assert sorted((r.load_date.day, r.change, r.title) for r in changes) == [(2, "removed", "old"), (4, "added", "late")]
    assert [r.title for r in store.read("listing_daily").collect()] == ["late"]


def test_job_over_the_landing_tables(spark, sf_small):
    tables = {n: landing.read_table(spark, sf_small, n) for n in landing.LANDING_TABLES}
    before, after = _rebuilt(tables, dt.date(2026, 4, 3)), _rebuilt(tables, jobs.RUN_DATE)
    changes = jobs.snapshot_catch_up(spark, sf_small)
    assert {c: t for c, t in changes.dtypes}["properties"] == "map<string,string>"
    for key, values in _values(changes.where("change != 'removed'")).items():
        before[key] = values
    for r in changes.where("change = 'removed'").collect():
        del before[r.listing_id, r.load_date]
    assert before == after


def test_recent_rows_and_the_base_are_enough(spark, late_rows):
    """History before the base day is not even looked at when no row lands that late."""
    in_time = {n: rows.where(F.datediff("load_time", "load_date") <= 3) for n, rows in late_rows.items()}
    store = _store(spark, in_time)
    catch_up.catch_up(store, dt.date(2026, 3, 20), late_days=7)
    for name, rows in in_time.items():
        store.attach(name, rows.where("load_date > '2026-03-13'"))
    catch_up.catch_up(store, dt.date(2026, 4, 2), late_days=7)
    assert _values(store.read("listing_daily")) == _rebuilt(in_time, dt.date(2026, 4, 2))


def _summaries(df) -> dict:
    return {r.listing_id: r for r in df.drop("last_updated").collect()}


SNAPSHOT = ("listing_id bigint, load_date date, title string, location string, year int, km int, price int, sold boolean, "
            "properties map<string,string>, equipment array<string>, information string, url string")
