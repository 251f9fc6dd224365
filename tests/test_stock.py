"""Distinct adverts over spans of days against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carledger import jobs
from carledger.plans import stock
from carledger.sources import landing


def test_digests_count_any_span_within_bounds(spark, sf_small):
    raw = landing.raw_header(spark, sf_small).where("day(load_date) % 9 != 4")
    seen = defaultdict(set)
    for r in raw.select("finnkode", F.to_date("load_date").alias("day")).distinct().collect():
        seen[r.day].add(r.finnkode)
    digests = stock.daily_digests(raw.union(raw.limit(500)))
    found = {r.load_date: r for r in stock.rolling_distinct_listings(digests, (1, 7, 30)).collect()}
    assert found.keys() == seen.keys()
    for day, r in found.items():
        for span in (1, 7, 30):
            exact = len(set().union(*(seen[day - dt.timedelta(days=i)] for i in range(span) if day - dt.timedelta(days=i) in seen)))
            assert r[f"listings_{span}d"] == pytest.approx(exact, rel=0.05)


def test_job_reads_stored_digests(spark, sf_tiny):
    found = jobs.rolling_distinct_listings(spark, sf_tiny)
    assert found.columns == ["load_date", "listings_7d", "listings_30d"]
    assert found.count() == landing.raw_header(spark, sf_tiny).select(F.to_date("load_date")).distinct().count()
    assert "raw_header" not in found._jdf.queryExecution().toString()
