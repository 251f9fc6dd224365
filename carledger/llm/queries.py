"""The text operators applied to the tables of a folder, one function per report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from carledger.llm import decontamination, html_text, language, mixing, neighbours, packing, quality, ranked_search, simhash, substring, tokens
from carledger.llm.common import held_out, read


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    counts = tokens.count_tokens(read(spark, folder, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labelled ones that are not held out."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scores = quality.score(docs, quality.fit(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learnt from the ``lang`` of those not held out."""
    docs = read(spark, folder, "documents")
    found = language.identify(docs, language.fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the rest."""
    kept = substring.remove_repeats(read(spark, folder, "documents"), min_words=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer_file(), end_id=1, window=2048)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The domain of each labelled document: clean, toxic or junk."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "clean")
    return read(spark, folder, "labels").select("doc_id", domain.alias("domain"))


#: Weight of each domain in the mix.
DOMAIN_TARGETS = {"clean": 0.85, "toxic": 0.05, "junk": 0.1}


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that domains meet their target weights."""
    docs = read(spark, folder, "documents")
    rates = mixing.mix(docs, labelled_domains(spark, folder), DOMAIN_TARGETS)
    return rates.withColumn("copies", mixing.copies(F.col("rate"), F.col("doc_id")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors by cosine of every fiftieth embedding."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every stored page, laid out as a reader sees it."""
    return html_text.render_pages(read(spark, folder, "pages"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is in the benchmark, and in which of its items."""
    found = decontamination.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"), ngram=10)
    return found.select("doc_id", "n_words", decontamination.hit_words(F.col("spans")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans")


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return ranked_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=10)
