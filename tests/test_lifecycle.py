"""Advert lifecycle on hand-made histories, including sold, relisted and gap cases."""

from __future__ import annotations

import datetime as dt

from carledger.plans import lifecycle

D0 = dt.date(2026, 1, 1)

# (key, [(day offset, price or None, sold)]); None with sold False is an invalid price.
CASES = {
    1: [(0, 100, False), (1, 90, False), (2, None, True)],
    2: [(0, 100, False), (1, 110, False)],
    3: [(0, None, True), (1, None, True)],
    4: [(0, 100, False), (1, None, True), (2, 95, False)],
    5: [(0, None, False), (1, 100, False)],
    6: [(0, 100, False), (9, None, True)],
}
# first, last, delta, sold, sold day offset, lead time
EXPECTED = {
    1: (100, 90, -10, True, 2, 2),
    2: (100, 110, 10, False, None, None),
    3: (None, None, None, True, 0, 0),
    4: (100, 95, -5, False, 1, 1),
    5: (None, 100, None, False, None, None),
    6: (100, 100, 0, True, 9, 9),
}


def daily(spark):
    rows = [(k, D0 + dt.timedelta(days=o), p, s, "t", "l", 2000, 1, "u")
            for k, hist in CASES.items() for o, p, s in hist]
    return spark.createDataFrame(rows, "listing_id bigint, load_date date, price int, sold boolean, "
                                 "title string, location string, year int, km int, url string")


def test_history_cases(spark):
    out = {r.listing_id: r for r in lifecycle.lifecycle(daily(spark)).collect()}
    for k, (first, last, delta, sold, sold_off, lead) in EXPECTED.items():
        r = out[k]
        sold_day = None if sold_off is None else D0 + dt.timedelta(days=sold_off)
        assert (r.price_first, r.price_last, r.price_delta, r.sold, r.sold_date, r.lead_time_sold) == (
            first, last, delta, sold, sold_day, lead), k


def test_relisted_and_changes(spark):
    rel = {r.listing_id: r for r in lifecycle.relisted_listings(daily(spark)).collect()}
    assert list(rel) == [4]
    assert (rel[4].sold_date, rel[4].relisted_date, rel[4].relisted_price, rel[4].sold_now) == (
        D0 + dt.timedelta(days=1), D0 + dt.timedelta(days=2), 95, False)
    changes = {(r.listing_id, r.price_change) for r in lifecycle.price_changes(daily(spark)).collect()}
    assert changes == {(1, -10), (2, 10), (4, -5)}
    carried = {(r.listing_id, r.load_date): r.asking_price
               for r in lifecycle.carry_forward_price(daily(spark)).collect()}
    assert carried[(1, D0 + dt.timedelta(days=2))] == 90
    assert carried[(3, D0)] is None
    assert carried[(6, D0 + dt.timedelta(days=9))] == 100
