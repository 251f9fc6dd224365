"""Physical plan checks: filters reach the scan, no pairwise joins, Python only for pages."""

from __future__ import annotations

import re

import pytest

from carledger import jobs
from carledger.plans import messages, pages
from carledger.sources import landing

LAZY_JOBS = [
    "clean_headers", "daily_dedupe", "latest_per_listing", "point_in_time", "listing_lookup", "listing_urls",
    "url_keys", "day_slice", "listing_lifecycle", "listing_history", "carry_forward_price", "price_changes",
    "price_cuts_per_day", "relisted_listings", "daily_market_counts", "stale_listings", "approx_price_quantiles",
    "approx_listings_per_day", "price_cuts_before_sale", "decode_details", "vehicle_features",
    "equipment_item_counts", "property_key_counts", "asof_headers", "asof_details", "asof_live_details",
    "headerless_log_rows", "masked_details", "snapshot_range",
    "summary_with_sentinels", "summary_as_of", "logged_keys", "orphan_keys", "sales_by_location", "removed_listings", "load_audit",
    "date_extent", "latest_loaded_day", "landing_duplicates", "cleaning_failures", "pending_days",
    "decode_messages", "resolve_fetches", "extract_pages", "extract_shared_pages",
]
PYTHON_JOBS = {"extract_pages", "extract_shared_pages", "details_from_pages"}


def _winners(spark, folder):
    return messages.winning_observations(messages.decode_messages(landing.advert_messages(spark, folder)))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["point_in_time", "day_slice", "summary_as_of", "snapshot_range",
                                  "latest_loaded_day"])
def test_day_cuts_reach_the_scan(spark, sf_tiny, name):
    text = plan(getattr(jobs, name)(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(load_date), LessThan(load_date" in text or \
        "GreaterThanOrEqual(load_date" in text


PRICE_COLUMNS = {"finnkode", "load_date", "load_time", "price"}
SCANNED = {
    "asof_headers": {"finnkode", "load_date", "load_time"},
    "headerless_log_rows": {"finnkode", "load_date", "load_time"},
    "asof_details": {"finnkode", "load_date", "load_time", "deleted"},
    "masked_details": {"finnkode", "load_date", "load_time", "deleted"},
    "sales_by_location": PRICE_COLUMNS | {"location"},
    **{name: PRICE_COLUMNS for name in (
        "price_changes", "price_cuts_per_day", "carry_forward_price", "listing_history", "relisted_listings",
        "daily_market_counts", "stale_listings", "approx_price_quantiles", "price_cuts_before_sale")},
}


@pytest.mark.parametrize("name", SCANNED)
def test_histories_read_no_unused_text(spark, sf_tiny, name):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan(getattr(jobs, name)(spark, sf_tiny)))
    assert {field.split(":")[0] for schema in schemas for field in schema.split(",")} == SCANNED[name]


def test_scans_read_only_needed_columns(spark, sf_tiny):
    text = plan(jobs.listing_urls(spark, sf_tiny))
    assert "ReadSchema: struct<finnkode:bigint>" in text
    text = plan(jobs.logged_keys(spark, sf_tiny))
    assert "ReadSchema: struct<finnkode:bigint,load_date:timestamp>" in text
