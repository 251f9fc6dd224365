"""Jobs over stored web pages: resolve fetch attempts, extract advert details.

Pages are fetched up to several times; an address counts as fetched on a day
if any attempt that day returned a page. Extraction is the only Python that
runs on executors: ``mapInPandas`` parses each page once per Arrow batch with
the small reader in ``carledger.functions.html``. Columns are pruned to the
page text and its keys before the Python stage, and everything after it is
plain DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carledger.functions import cleaning
from carledger.functions import html as H
from carledger.functions.dates import utc_day, utc_midnight
from carledger.operators.latest import latest_per_key
from carledger.session import ship_package

EXTRACT_SCHEMA = ("url string, load_date date, properties map<string,string>, equipment array<string>, "
                  "information string, price string, title string, location string, year string, km string")
SHARED_SCHEMA = "page_id bigint, title string, nav_items array<string>, ad_blocks int"

# Where each field sits on an advert page.
PROPERTY_LIST = ("dl", ("col-count2from990",), "hr", ("mvn",))
EQUIPMENT_LIST = ("ul", ("col-count2upto990",))
DESCRIPTION = (("object-description",), "p", "data-automation-id")
PRICE = ("div", ("mtn", "r-margin"))
TITLE = ("h1", ("tcon",))
LOCATION = (("hide-lt768",), "h2")
YEAR_CHILD, KM_CHILD = 1, 5
PAGES_AT_ONCE = 500
#: Tasks a core that pages are dealt out to for parsing.
TASKS_PER_CORE = 4


def resolve_fetches(fetched_pages: DataFrame) -> DataFrame:
    """The latest successful attempt per (url, UTC day); failed-only days have no row."""
    ok = (fetched_pages.where(F.col("html").isNotNull())
          .select("url", "html", "fetched_at", utc_day("fetched_at").alias("load_date")))
    latest = latest_per_key(ok, ["url", "load_date"],
                            [F.col("fetched_at").desc(), F.col("html").desc()])
    return latest.select("url", "load_date", "fetched_at", "html")


def extract_advert(html: str) -> dict:
    """Fields of one advert page; a missing section or element gives None."""
    root = H.parse(html)
    dl = H.first_after(root, *PROPERTY_LIST)
    ul = root.find(*EQUIPMENT_LIST)
    fields = {
        "properties": None if dl is None else H.definition_pairs(dl),
        "equipment": None if ul is None else [li.text() for li in ul.elements() if li.tag == "li"],
        "information": H.text_of(H.first_within(root, *DESCRIPTION)),
        "price": H.text_of(root.find(*PRICE)),
        "title": H.text_of(root.find(*TITLE)),
        "location": H.text_of(H.first_within(root, *LOCATION)),
        "year": H.child_text(dl, YEAR_CHILD),
        "km": H.child_text(dl, KM_CHILD),
    }
    H.release(root)
    return fields


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in portions, so that the fields of only so many pages are held at once."""
    for pdf in batches:
        for start in range(0, len(pdf), PAGES_AT_ONCE):
            yield pdf.iloc[start:start + PAGES_AT_ONCE]


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _portions(batches):
        fields = [extract_advert(h) for h in pdf["html"]]
        out = pd.DataFrame(fields, columns=["properties", "equipment", "information", "price",
                                            "title", "location", "year", "km"])
        out.insert(0, "load_date", pdf["load_date"].to_numpy())
        out.insert(0, "url", pdf["url"].to_numpy())
        out["fetched_at"] = pdf["fetched_at"].to_numpy()
        yield out


def extract_pages(resolved: DataFrame, keep_fetch_time: bool = False) -> DataFrame:
    """Parse each resolved page into properties, equipment, description and header fields.

    With ``keep_fetch_time`` the attempt's ``fetched_at`` is carried along.

    Pages are small but slow to parse. Partitions sized by bytes would be few,
    and most cores would wait for the last of them, so the number is fixed here.
    """
    spark = resolved.sparkSession
    ship_package(spark)
    tasks = max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = resolved.select("url", "load_date", "html", "fetched_at").repartition(tasks)
    parsed = dealt.mapInPandas(
        _extract_batches, EXTRACT_SCHEMA + ", fetched_at timestamp")
    return parsed if keep_fetch_time else parsed.drop("fetched_at")


def extract_shared(html: str | None) -> dict:
    """Title, navigation items and number of ad blocks of a third-party page."""
    if html is None:
        return {"title": None, "nav_items": None, "ad_blocks": 0}
    root = H.parse(html)
    nav = root.find("nav")
    items = None
    if nav is not None:
        seen: set[int] = set()
        items = []
        for ul in nav.find_all("ul"):
            for li in ul.find_all("li"):
                if id(li) not in seen:
                    seen.add(id(li))
                    items.append(li)
        order = {id(e): i for i, e in enumerate(nav.iter())}
        items = [li.text() for li in sorted(items, key=lambda e: order[id(e)])]
    return {
        "title": H.text_of(root.find("title")),
        "nav_items": items,
        "ad_blocks": sum(1 for e in root.iter() if "ad" in e.classes),
    }


def _shared_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        fields = [extract_shared(h) for h in pdf["html"]]
        out = pd.DataFrame(fields, columns=["title", "nav_items", "ad_blocks"])
        out.insert(0, "page_id", pdf["page_id"].to_numpy())
        out["ad_blocks"] = out["ad_blocks"].astype("int32")
        yield out


def extract_shared_pages(pages: DataFrame) -> DataFrame:
    ship_package(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(_shared_batches, SHARED_SCHEMA)


def details_from_pages(header_rows: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """One detail row per header row: its page that day, or a tombstone.

    ``header_rows`` has ``finnkode``, ``load_date`` (midnight TIMESTAMP),
    ``load_time`` and ``url``. Only attempts whose address and day some header
    asks for are resolved and parsed: a semi join on (address, day) prunes the
    attempts before the per-day dedupe, so a micro-batch touches only its own
    pages.
    """
    wanted = header_rows.select(cleaning.clean_url("url").alias("url"),
                                utc_day("load_date").alias("load_date")).distinct()
    attempts = (fetched_pages.withColumn("_day", utc_day("fetched_at"))
                .join(wanted.withColumnRenamed("load_date", "_day"), ["url", "_day"], "left_semi")
                .drop("_day"))
    resolved = resolve_fetches(attempts)
    pages = (extract_pages(resolved, keep_fetch_time=True)
             .withColumnRenamed("url", "page_url").withColumnRenamed("load_date", "page_day"))
    h = header_rows.select("finnkode", "load_date", "load_time",
                           cleaning.clean_url("url").alias("url"), utc_day("load_date").alias("_day"))
    joined = h.join(pages, (h["url"] == pages["page_url"]) & (h["_day"] == pages["page_day"]), "left")
    found = F.col("page_url").isNotNull()
    return joined.select(
        "finnkode", utc_midnight("_day").alias("load_date"),
        F.when(found, F.col("fetched_at")).otherwise(F.col("load_time")).alias("load_time"),
        "properties", "equipment", "information",
        (~found).alias("deleted"),
        "url",
    )
