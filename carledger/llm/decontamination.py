"""Finds passages of a benchmark in training documents and cuts them out.

The benchmark's items are cut into windows of consecutive words. Their hash
set is broadcast, and every window of every document looks itself up in it; a
hit is then compared word by word. All steps are built-in Spark functions, and
no document text is shuffled.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window, functions as F

from carledger.llm.common import staged

#: Everything but digits, letters and characters beyond ASCII, for texts in any case.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: How much text of benchmark windows is broadcast at once.
BROADCAST_BYTES = 64 << 20


def words(text: Column) -> Column:
    """The words of a text in order, with only A-Z lowered; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    # Full lower-casing is faster and the same where all characters are ASCII.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, f"[{SEPARATORS}]+"), "")


def item_windows(items: DataFrame, ngram: int) -> DataFrame:
    """``item_id`` and ``gram``, each window of ``ngram`` words; a shorter item is one window."""
    texts = items.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - ngram + 1, F.lit(1)))).alias("start")
    return texts.select("item_id", "words", start).select("item_id", F.slice("words", F.col("start"), ngram).alias("gram")).distinct()


def _key(array: str, start, size) -> Column:
    """Hash of four words spread over a window; what agrees on it is compared in full."""
    return F.xxhash64(size, *[F.get(array, (start + F.floor((size - 1) * i / 3)).cast("int")) for i in range(4)])


def _scan(docs: DataFrame, grams: DataFrame, sizes: list[int]) -> DataFrame:
    """Every window that is in ``grams``, and the first of each document in any case."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    starts = F.explode_outer(F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))).alias("start")
    windows = texts.select("doc_id", "text_key", "words", starts)
    windows = windows.select("*", F.explode(F.array(*map(F.lit, sizes))).alias("size"))
    fits = F.col("start") + F.col("size") <= F.size("words")
    key = F.when(fits, _key("words", F.col("start"), F.col("size")))
    same = F.array_contains(F.array("gram"), F.slice("words", F.col("start") + 1, F.col("size")))
    found = windows.withColumn("key", key).join(F.broadcast(grams), (F.col("key") == F.col("gram_key")) & same, "left")
    return found.where("gram_id is not null or start is null or start = 0").select(
        "doc_id", "text_key", F.size("words").cast("long").alias("n_words"), "start", (F.col("start") + F.col("size")).alias("end"), "gram_id")


def find_passages(docs: DataFrame, items: DataFrame, ngram: int = 10, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Where the windows of ``items`` (``item_id``, ``text``) occur in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_key`` (hash of the text), ``n_words``, ``spans``
    (array of ``start`` and ``end`` in words, in order and apart from each
    other) and ``items`` (sorted ids, as strings, of the items that occur).
    Rows equal in ``doc_id`` and text give one row; a row without ``doc_id``
    counts as well. A null or empty text has no words. Items without words
    never occur, and one without an id is found but not listed.

    The set is broadcast in parts of about ``broadcast_bytes``; a benchmark of
    any size is looked up part by part, each with one pass over the documents.
    """
    windows = staged(item_windows(items, ngram), "benchmark-windows")
    grams = windows.select("gram").distinct().select(
        "gram", F.xxhash64("gram").alias("gram_id"), F.size("gram").alias("size"), _key("gram", F.lit(0), F.size("gram")).alias("gram_key"))
    size, sizes = grams.agg(F.sum(F.octet_length(F.array_join("gram", " ")) + 64), F.collect_set("size")).first()
    parts = max(1, math.ceil((size or 0) / broadcast_bytes))
    found = None
    for part in range(parts):
        chosen = grams.where(F.pmod("gram_id", F.lit(parts)) == part).select("gram", "gram_id", "gram_key")
        scan = _scan(docs, chosen, sorted(sizes) or [ngram])
        found = scan if found is None else found.union(scan)
    found = staged(found, "benchmark-hits")
    key = ["doc_id", "text_key"]
    counted = found.select(*key, "n_words").distinct()
    hits = found.where("gram_id is not null")
    ids = windows.select(F.xxhash64("gram").alias("gram_id"), F.col("item_id").cast("string").alias("item_id"))
    listed = hits.select(*key, "gram_id").distinct().join(ids, "gram_id").groupBy(*key).agg(
        F.array_sort(F.collect_set("item_id")).alias("items"))
    result = counted
    for side in (_merged_spans(hits, key), listed):
        side = side.toDF(*[f"_{k}" for k in key], side.columns[-1])
        result = result.join(side, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")), "left").drop(
            "_doc_id", "_text_key")
    return result.select(*key, "n_words", F.coalesce("spans", F.array().cast(_merged_spans(hits, key).schema["spans"].dataType)).alias("spans"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _merged_spans(hits: DataFrame, key: list[str]) -> DataFrame:
    """The words that windows cover in each document, as spans that don't touch."""
    order = Window.partitionBy(*key).orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = hits.groupBy(*key, "start").agg(F.max("end").alias("end")).withColumn("apart", (F.col("start") > before).cast("int"))
    spans = spans.withColumn("span", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy(*key, F.coalesce("span", F.lit(0)).alias("span")).agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def hit_words(spans: Column) -> Column:
    """How many words the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def decontaminate(docs: DataFrame, items: DataFrame, ngram: int = 10, max_share: float = 0.5) -> DataFrame:
    """The documents without the passages they share with the benchmark.

    A document that shares over ``max_share`` of its words is dropped; from
    the others each shared passage is cut, with the marks and blanks after its
    words. With ``max_share`` 0 every document with a hit goes. Documents
    without a hit and all other columns stay as they are.
    """
    found = find_passages(docs, items, ngram).where("size(spans) > 0").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans"), F.col("n_words").alias("_n_words"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("row.text") == F.col("_text_key"))
    kept = rows.join(found, same, "left").where(F.col("_spans").isNull() | (hit_words(F.col("_spans")) <= max_share * F.col("_n_words")))
    text = F.when(F.col("_spans").isNull(), F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("_spans"), F.col("_n_words")))
    return kept.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def _without(text: Column, spans: Column, n_words: Column) -> Column:
    """The text less the words in ``spans`` and what follows each of them up to the next word."""
    lead = F.regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    pieces = F.split(F.substring(text, F.char_length(lead) + 1, F.char_length(text)), f"(?<=[{SEPARATORS}])(?=[^{SEPARATORS}])")
    froms = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    upto = F.concat(F.transform(spans, lambda s: s["start"]), F.array(n_words.cast("int")))
    kept = F.flatten(F.zip_with(froms, upto, lambda a, b: F.slice(pieces, a + 1, b - a)))
    return F.concat(lead, F.array_join(kept, ""))
