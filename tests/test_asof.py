"""As-of matching against a brute-force search over small random tables."""

from __future__ import annotations

import datetime as dt
import random

from carledger.operators.asof import Side, asof_backward, asof_backward_by_day, asof_backward_many

D0 = dt.date(2026, 1, 1)
UTC = dt.timezone.utc


def brute(left, right, strict=False):
    out = {}
    for k, t in left:
        cands = [(rt, v) for rk, rt, v in right if rk == k and (rt < t if strict else rt <= t)]
        out[(k, t)] = max(cands)[1] if cands else None
    return out


def test_day_asof_matches_brute_force(spark):
    rnd = random.Random(7)
    left = list({(rnd.randint(1, 6), D0 + dt.timedelta(days=rnd.randint(0, 30))) for _ in range(80)})
    right_keys = {(rnd.randint(1, 6), D0 + dt.timedelta(days=rnd.randint(0, 30))) for _ in range(60)}
    right = [(k, d, f"{k}-{d}") for k, d in right_keys]
    ldf = spark.createDataFrame(left, "k int, t date")
    rdf = spark.createDataFrame(right, "k int, rt date, v string")
    for strict in (False, True):
        got = {(r.k, r.t): (r.m.v if r.m else None)
               for r in asof_backward(ldf, rdf, "k", "t", "rt", ["v"], "m", inclusive=not strict).collect()}
        assert got == brute(left, right, strict)


def test_two_sides_in_one_pass(spark):
    left = spark.createDataFrame([(1, D0 + dt.timedelta(days=3))], "k int, t date")
    h = spark.createDataFrame([(1, D0, "h0"), (1, D0 + dt.timedelta(days=3), "h3")], "k int, rt date, v string")
    d = spark.createDataFrame([(1, D0 + dt.timedelta(days=1), "d1"), (1, D0 + dt.timedelta(days=4), "d4")],
                              "k int, rt date, v string")
    r = asof_backward_many(left, "k", "t", {"h": Side(h, "rt", ["v"]), "d": Side(d, "rt", ["v"])}).first()
    assert (r.h.v, r.d.v) == ("h3", "d1")


def test_timestamp_asof_by_day_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)

    def ts():
        return base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 10))
    left = list({(rnd.randint(1, 3), ts()) for _ in range(60)})
    right = [(k, t, str(t)) for k, t in {(rnd.randint(1, 3), ts()) for _ in range(300)}]
    ldf = spark.createDataFrame(left, "k int, t timestamp")
    rdf = spark.createDataFrame(right, "k int, rt timestamp, v string")
    got = {(r.k, r.t.replace(tzinfo=UTC)): (r.m.v if r.m else None)
           for r in asof_backward_by_day(ldf, rdf, "k", "t", "rt", ["v"], "m").collect()}
    want = brute(left, right)
    assert got == want
