"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, source_dir)`` and returns a DataFrame. ``run``
writes each result to the shared checkpoint folder and hands on the reread
table, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from carledger.llm import mixing, packing, quality, simhash, substring
from carledger.llm.common import read, staged
from carledger.llm.queries import tokenizer_file

QUALITY_THRESHOLD = 0.7
#: Share of tokens by domain after mixing.
DOMAIN_TARGETS = {"clean": 0.95, "toxic": 0.05}


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows in one column beside ``doc_id``, so that no name can clash in a join."""
    return docs.select("doc_id", F.struct(*docs.columns).alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = quality.score(docs, quality.fit(docs, read(spark, source_dir, "labels")))
    rejected = scores.where(F.col("score") < QUALITY_THRESHOLD).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents left without words."""
    kept = substring.remove_repeats(docs, min_words=50).where("n_removed > 0").dropDuplicates(["doc_id"])
    joined = _rows(docs).join(kept, "doc_id", "left").where("n_removed is null or n_removed < n_words")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(F.when(F.col("n_removed").isNull(), F.col("row")).otherwise(row).alias("row")).select("row.*")


def mix_domains(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or drop documents by their rates so that domains meet their target weights."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean").alias("domain")
    rates = mixing.mix(docs, read(spark, source_dir, "labels").select("doc_id", domain), DOMAIN_TARGETS)
    uses = rates.select("doc_id", mixing.copies(F.col("rate"), F.col("doc_id")).alias("uses")).dropDuplicates(["doc_id"])
    repeated = _rows(docs).join(uses, "doc_id", "left")
    return repeated.select("row", F.explode(F.array_repeat(F.lit(0), F.coalesce("uses", F.lit(1))))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file(), end_id=1, window=2048)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of all documents in a folder of tables."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
