"""Cleaning of raw header text into typed values.

Raw headers hold whatever the listing page showed: mileage like
``197 000 km`` (often with U+00A0 between thousands), model years sometimes
quoted, asking prices like ``26 500,-`` or the word ``Solgt`` once the car is
sold. Each rule here is a Column expression, so cleaning runs inside Spark's
generated code rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carledger.functions.dates import utc_day

# The asking-price text that marks an advert as sold.
SOLD_MARKER = "Solgt"

# Address of an advert's page; the advert key follows the prefix.
DEFAULT_URL_PREFIX = "http://m.bilmarked.test/car/used/ad.html?finnkode="

NON_ASCII = r"[^\x00-\x7F]"
ALL_DIGITS = r"\A[0-9]+\z"
KEY_DIGITS = r"\A[0-9]{1,18}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column, pattern: str) -> Column:
    return F.regexp_replace(c, pattern, "")


def digits_to_int(c: Column) -> Column:
    """INT when the text is one or more ASCII digits within INT range, else NULL."""
    return F.when(c.rlike(ALL_DIGITS), c.try_cast("int"))


def digits_to_key(c: Column) -> Column:
    """BIGINT when the text is 1 to 18 ASCII digits, else NULL."""
    return F.when(c.rlike(KEY_DIGITS), c.try_cast("bigint"))


def clean_km(raw: Column | str) -> Column:
    """Mileage: drop non-ASCII, ASCII spaces, ``km`` and quotes, in that order."""
    c = strip(_c(raw), NON_ASCII)
    c = F.replace(c, F.lit(" "), F.lit(""))
    c = F.replace(c, F.lit("km"), F.lit(""))
    c = F.replace(c, F.lit('"'), F.lit(""))
    return digits_to_int(c)


def clean_year(raw: Column | str) -> Column:
    """Model year: drop double quotes only, no trimming."""
    return digits_to_int(F.replace(_c(raw), F.lit('"'), F.lit("")))


def is_sold(raw_price: Column | str, marker: str = SOLD_MARKER) -> Column:
    """True exactly when the price text is the sold marker (case and spaces count)."""
    return _c(raw_price).eqNullSafe(F.lit(marker))


def clean_price(raw_price: Column | str, marker: str = SOLD_MARKER) -> Column:
    """Asking price: NULL once sold; else drop ``,-``, non-ASCII, spaces and quotes."""
    raw = _c(raw_price)
    c = F.replace(raw, F.lit(",-"), F.lit(""))
    c = strip(c, NON_ASCII)
    c = F.replace(c, F.lit(" "), F.lit(""))
    c = F.replace(c, F.lit('"'), F.lit(""))
    return F.when(~is_sold(raw, marker), digits_to_int(c))


def clean_title(raw: Column | str) -> Column:
    return F.replace(_c(raw), F.lit("|"), F.lit(""))


def clean_url(raw: Column | str) -> Column:
    return F.replace(_c(raw), F.lit('"'), F.lit(""))


def listing_url(key: Column | str, prefix: str = DEFAULT_URL_PREFIX) -> Column:
    """Page address of an advert: the prefix followed by the decimal key."""
    return F.concat(F.lit(prefix), _c(key).cast("bigint").cast("string"))


def url_param(url: Column | str, name: str) -> Column:
    """Raw value of query parameter ``name`` in a URL (double quotes removed first), else NULL.

    Read with a pattern rather than a URL parser, so an address with
    characters a strict parser rejects still yields its parameter.
    """
    unquoted = F.replace(_c(url), F.lit('"'), F.lit(""))
    pattern = rf"[?&]{name}=([^&#]*)"
    return F.when(unquoted.rlike(pattern), F.regexp_extract(unquoted, pattern, 1))


def key_from_url(url: Column | str) -> Column:
    """Advert key from the ``finnkode`` query parameter, any number of digits."""
    return digits_to_key(url_param(url, "finnkode"))


def clean_headers(raw: DataFrame, marker: str = SOLD_MARKER) -> DataFrame:
    """Row-for-row cleaning of a raw header table into typed columns."""
    return raw.select(
        F.col("finnkode").cast("bigint").alias("listing_id"),
        utc_day("load_date").alias("load_date"),
        F.col("load_time"),
        clean_title("title").alias("title"),
        F.col("location"),
        clean_year("year").alias("year"),
        clean_km("km").alias("km"),
        clean_price("price", marker).alias("price"),
        is_sold("price", marker).alias("sold"),
        clean_url("url").alias("url"),
    )
