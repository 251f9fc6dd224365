"""Page extraction on hand-written pages, including broken markup."""

from __future__ import annotations

import datetime as dt
import gc

from pyspark.sql import functions as F

from carledger.functions import html as H
from carledger.plans import pages

NBSP = "\u00a0"

SAMPLE = f"""
<h1 class="tcon">Test car</h1>
<div class="mtn r-margin">80{NBSP}000,-</div>
<div class="hide-lt768"><h2>Oslo</h2></div>
<hr class="mvn">
<dl class="col-count2from990">
  <dt>Årsmodell</dt><dd>2010</dd><dt>Girkasse</dt><dd>Automat{NBSP}</dd><dt>Km.stand</dt><dd>90 000 km</dd>
</dl>
<ul class="col-count2upto990"><li>Xenon</li><li>Delskinn</li></ul>
<div class="object-description"><p data-automation-id="d">Med <b>servicehefte</b></p></div>
"""


def test_sample_page():
    f = pages.extract_advert(SAMPLE)
    assert f["properties"] == {"Årsmodell": "2010", "Girkasse": f"Automat{NBSP}", "Km.stand": "90 000 km"}
    assert f["equipment"] == ["Xenon", "Delskinn"]
    assert f["information"] == "Med servicehefte"
    assert (f["title"], f["location"], f["year"], f["km"]) == ("Test car", "Oslo", "2010", "90 000 km")
    assert f["price"] == f"80{NBSP}000,-"


def test_no_break_spaces_are_text():
    root = H.parse(f"<p>{NBSP}A{NBSP}{NBSP}B \n\t C\u2003\f</p>")
    assert root.find("p").text() == f"{NBSP}A{NBSP}{NBSP}B C\u2003"


def test_missing_sections_duplicates_and_unpaired():
    page = """<h1 class="tcon">T</h1><hr class="mvn"><dl class="col-count2from990">
      <dt>A</dt><dd>1</dd><dt>B</dt><dt>A</dt><dd>2</dd><dt>C</dt></dl>
      <ul class="col-count2upto990"></ul><p>unclosed <b>bold</div>"""
    f = pages.extract_advert(page)
    assert f["properties"] == {"A": "2"}
    assert f["equipment"] == []
    assert f["information"] is None and f["price"] is None and f["location"] is None
    assert pages.extract_advert("<p>nothing")["properties"] is None


def test_lenient_reader():
    root = H.parse("<div class='x ad'><p>one<p>two</div><script>var a='<li>';</script>"
                   "<!-- <li>c</li> --><span class=ad>&amp; &lt;b&gt;</span>")
    assert root.find("div").text() == "onetwo"
    assert len(root.find_all(classes=("ad",))) == 2
    assert root.find("span").text() == "& <b>"
    assert root.find("li") is None


def test_shared_page_fields():
    page = ("<html><head><title> A  &amp; B </title><style>li{}</style></head><body>"
            "<nav><ul><li>x</li><li>y<ul><li>z</li></ul></li></ul></nav><nav><ul><li>no</li></ul></nav>"
            "<div class='ad'>1</div><div class='header-ad'>2</div></body></html>")
    f = pages.extract_shared(page)
    assert f["title"] == "A & B"
    assert f["nav_items"] == ["x", "yz", "z"]
    assert f["ad_blocks"] == 1
    assert pages.extract_shared(None) == {"title": None, "nav_items": None, "ad_blocks": 0}


def test_resolve_and_details_from_pages(spark):
    utc = dt.timezone.utc
    url = "http://m.bilmarked.test/car/used/ad.html?finnkode=5"
    attempts = spark.createDataFrame([
        (url, None, dt.datetime(2026, 4, 27, 10, 0, tzinfo=utc)),
        (url, SAMPLE, dt.datetime(2026, 4, 27, 10, 0, 3, tzinfo=utc)),
        (url, None, dt.datetime(2026, 4, 27, 10, 0, 6, tzinfo=utc)),
        (url, None, dt.datetime(2026, 4, 28, 10, 0, tzinfo=utc)),
    ], "url string, html string, fetched_at timestamp")
    resolved = pages.resolve_fetches(attempts).collect()
    assert [(r.load_date, r.fetched_at.second) for r in resolved] == [(dt.date(2026, 4, 27), 3)]
    headers = spark.createDataFrame([
        (5, dt.datetime(2026, 4, 27, tzinfo=utc), dt.datetime(2026, 4, 27, 9, tzinfo=utc), '"' + url + '"'),
        (5, dt.datetime(2026, 4, 28, tzinfo=utc), dt.datetime(2026, 4, 28, 9, tzinfo=utc), url),
    ], "finnkode bigint, load_date timestamp, load_time timestamp, url string")
    out = sorted(pages.details_from_pages(headers, attempts).collect(), key=lambda r: r.load_date)
    assert [r.deleted for r in out] == [False, True]
    assert out[0].equipment == ["Xenon", "Delskinn"] and out[0].url == url
    assert out[0].load_time.second == 3 and out[0].properties["Girkasse"] == f"Automat{NBSP}"
    assert out[1].properties is None and out[1].load_time.hour == 9


def test_parsed_pages_leave_memory_without_the_garbage_collector():
    page = "<div class='object-description'><p data-automation-id='x'>text</p></div>"
    gc.collect()
    gc.disable()
    try:
        assert pages.extract_advert(page)["information"] == "text"
        assert not [o for o in gc.get_objects() if isinstance(o, H.Element)]
    finally:
        gc.enable()


def test_small_pages_are_parsed_by_all_cores(spark):
    # Pages made up for this test.
    rows = [(f"http://cars.test/{i}", dt.datetime(2026, 5, 1), SAMPLE) for i in range(200)]
    fetched = spark.createDataFrame(rows, "url string, fetched_at timestamp, html string")
    parsed = pages.extract_pages(pages.resolve_fetches(fetched)).select("title", F.spark_partition_id().alias("part")).collect()
    assert [r.title for r in parsed] == ["Test car"] * 200
    assert len({r.part for r in parsed}) >= spark.sparkContext.defaultParallelism
