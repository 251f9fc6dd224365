"""Each job with reference SQL beside its code returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from carledger import jobs
from compare import SQL_DIR, duck_rows, reference_sql, spark_rows

TABLES = ["raw_header", "raw_detail", "ingest_log", "load_marker", "advert_messages", "fetched_pages",
          "events", "pages"]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    expected, cols = duck_rows(reference_sql(name), sf_small, TABLES)
    assert df.columns == cols
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
