"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns packed pieces.  ``run``
writes the result of every stage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm import exact_dedup, minhash_dedup, mixing, packing, quality
from venuelens.llm.queries import GOOD, word_tokenizer_file
from venuelens.sources.runtables import RunTables


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model, score_col="_score").where(F.col("_score") >= GOOD).drop("_score")


def _kept(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without the copies.  Their list grows with the corpus, so it is
    never broadcast."""
    return docs.join(groups.where("not kept").select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return _kept(docs, exact_dedup.exact_duplicates(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates: five-word shingles, similarity 0.8."""
    return _kept(docs, minhash_dedup.near_duplicates(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order in which their sources take turns."""
    return mixing.in_mixed_order(docs, mixing.tempered_weights(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, and their place in a training sequence.
    Sequences follow the order in which the sources take turns; it depends on
    the documents alone, so it is the order of :func:`mixed`."""
    return packing.pack_in_order(docs, mixing.mix(docs, mixing.tempered_weights(docs)), word_tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    tables = RunTables(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.store(stage(spark, docs, sf_dir))
    return docs
