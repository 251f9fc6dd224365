"""Decoding of the stored detail payloads.

A detail row keeps three payloads as text: a JSON object of page properties,
a JSON array of equipment items and a free description. Text written by
earlier ingests is sometimes wrapped in a stray pair of double quotes, holds
pipes, repeats a key, or is a placeholder written when the page or a section
was missing. These expressions turn the text into a ``map<string,string>``,
a sorted distinct ``array<string>`` and plain text, with NULL for anything
that is a placeholder or cannot be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carledger.functions.dates import utc_day

# Placeholders written instead of a payload: page not fetched, section missing.
PLACEHOLDER_PROPERTIES = ({"NULL": "NULL"}, {"MissingKeys": "MissingValues"})
PLACEHOLDER_EQUIPMENT = (["NULL"], ["MissingValues"])
PLACEHOLDER_TEXT = ("NULL", "MissingValues")

EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
QUOTED_JSON = r'(?s)\A"(\{.*\}|\[.*\])"\z'
JSON_STRING = r'(?s)\A".*"\z'


def repair_text(c: Column) -> Column:
    """Remove pipes, trim control characters and spaces, unwrap ``"{...}"`` / ``"[...]"``."""
    c = F.replace(c, F.lit("|"), F.lit(""))
    c = F.regexp_replace(c, EDGE_CONTROL, "")
    return F.regexp_replace(c, QUOTED_JSON, "$1")


def one_value(text: Column) -> Column:
    """Whether the text is exactly one JSON value, with nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def _parsed_map(text: Column) -> Column:
    return F.when(one_value(text), F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"}))


def _parsed_text(text: Column) -> Column:
    """A JSON string literal decoded, else the text itself."""
    return F.coalesce(F.when(text.rlike(JSON_STRING) & one_value(text), F.get_json_object(text, "$")), text)


def _last_value_per_key(m: Column) -> Column:
    """Rebuild a map parsed from JSON so a repeated key keeps its last value."""
    entries = F.map_entries(m)
    keys = F.array_distinct(F.map_keys(m))
    last = F.transform(keys, lambda k: F.struct(
        k.alias("key"),
        F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"].alias("value")))
    return F.map_from_entries(last)


def _is_placeholder_map(m: Column) -> Column:
    out = F.lit(False)
    for p in PLACEHOLDER_PROPERTIES:
        cond = F.size(m) == len(p)
        for k, v in p.items():
            cond = cond & F.coalesce(F.try_element_at(m, F.lit(k)) == F.lit(v), F.lit(False))
        out = out | cond
    return out


def decode_properties(text: Column) -> Column:
    """Properties text to ``map<string,string>``; NULL for placeholders and bad JSON."""
    parsed = _parsed_map(repair_text(text))
    m = _last_value_per_key(parsed)
    return F.when(parsed.isNotNull() & ~F.coalesce(_is_placeholder_map(m), F.lit(False)), m)


def decode_equipment(text: Column) -> Column:
    """Equipment text to a distinct, ascending ``array<string>``; NULL for placeholders."""
    repaired = repair_text(text)
    is_array = one_value(repaired) & F.json_array_length(repaired).isNotNull()
    arr = F.from_json(repaired, "array<string>")
    placeholder = F.lit(False)
    for p in PLACEHOLDER_EQUIPMENT:
        placeholder = placeholder | (arr == F.array(*[F.lit(x) for x in p]))
    return F.when(is_array & arr.isNotNull() & ~F.coalesce(placeholder, F.lit(False)),
                  F.array_sort(F.array_distinct(arr)))


def decode_information(text: Column) -> Column:
    """Description: a JSON string literal decoded, else the text itself; NULL for placeholders."""
    repaired = repair_text(text)
    plain = _parsed_text(repaired)
    return F.when(~plain.isin(*PLACEHOLDER_TEXT), plain)


def decode_payloads(df: DataFrame, live: Column | None = None, exclude_keys: tuple[str, ...] = (),
                    exclude_items: tuple[str, ...] = ()) -> DataFrame:
    """Replace the ``properties``, ``equipment`` and ``information`` text columns by decoded ones.

    Decoding runs in three projections (repair and parse, rebuild, placeholder
    checks) so that each parse happens once per row: Spark does not inline a
    costly expression into a later projection that refers to it twice. Rows
    where ``live`` is false get NULL payloads. ``exclude_keys`` and
    ``exclude_items`` drop property names and equipment items from the result.
    """
    keep = [c for c in df.columns if c not in ("properties", "equipment", "information")]
    ok = F.lit(True) if live is None else F.coalesce(live, F.lit(False))
    parsed = df.select(
        *keep,
        F.when(ok, _parsed_map(repair_text(F.col("properties")))).alias("_pm"),
        F.when(ok, repair_text(F.col("equipment"))).alias("_et"),
        F.when(ok, repair_text(F.col("information"))).alias("_it"),
    )
    rebuilt = parsed.select(
        *keep,
        F.when(F.size(F.array_distinct(F.map_keys("_pm"))) == F.size("_pm"), F.col("_pm"))
         .otherwise(_last_value_per_key(F.col("_pm"))).alias("_pm"),
        F.when(one_value(F.col("_et")) & F.json_array_length("_et").isNotNull(), F.from_json("_et", "array<string>")).alias("_ea"),
        _parsed_text(F.col("_it")).alias("_it"),
    )
    placeholder = F.lit(False)
    for p in PLACEHOLDER_EQUIPMENT:
        placeholder = placeholder | (F.col("_ea") == F.array(*[F.lit(x) for x in p]))
    props = F.col("_pm")
    if exclude_keys:
        props = F.map_filter(props, lambda k, v: ~k.isin(*exclude_keys))
    items = F.array_sort(F.array_distinct("_ea"))
    if exclude_items:
        items = F.array_except(items, F.array(*[F.lit(i) for i in exclude_items]))
    return rebuilt.select(
        *keep,
        F.when(~F.coalesce(_is_placeholder_map(F.col("_pm")), F.lit(False)), props).alias("properties"),
        F.when(~F.coalesce(placeholder, F.lit(False)), items).alias("equipment"),
        F.when(~F.col("_it").isin(*PLACEHOLDER_TEXT), F.col("_it")).alias("information"),
    )


def decode_details(raw_detail: DataFrame, exclude_keys: tuple[str, ...] = (),
                   exclude_items: tuple[str, ...] = ()) -> DataFrame:
    """Row-for-row decoding of a detail table; a tombstone's payloads are all NULL."""
    rows = raw_detail.select(
        F.col("finnkode").cast("bigint").alias("listing_id"),
        utc_day("load_date").alias("load_date"),
        "load_time", "properties", "equipment", "information", "deleted",
    )
    out = decode_payloads(rows, ~F.col("deleted"), exclude_keys, exclude_items)
    return out.select("listing_id", "load_date", "load_time", "properties", "equipment", "information", "deleted")
