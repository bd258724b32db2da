"""Corpus preparation jobs over the tables of a folder.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``, and works on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm import decontaminate, embedding_dedup, exact_dedup, html_text, language_id, minhash_dedup, mixing, packing, quality, token_alignment, url_filter, whitening
from venuelens.sources.runtables import RunTables

#: Quality scores from here on count as good enough to train on.
GOOD = 0.3

#: Which sites and sections to take or leave, whatever their address looks like.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def word_tokenizer_file() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % folds


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of nearly equal vectors, and how many each vector is linked with."""
    found = embedding_dedup.near_duplicate_vectors(_table(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page."""
    texts = html_text.extract_text(_table(spark, base_dir, "pages"), html_text.default_labeller())
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed training
    sequences, with a checksum of its token ids."""
    pieces = packing.token_pieces(_table(spark, base_dir, "documents"), word_tokenizer_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(RunTables(spark, "piece-digests").store(digests), ["doc_id", "piece"])


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to take, judged by their address alone."""
    judged = url_filter.judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), URL_RULES, url_filter.default_model())
    return judged.select("page_id", "host", "path", "rule", "verdict")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order in which to train on all documents, with small sources lifted
    to the square root of their size."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs, mixing.tempered_weights(docs))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, by a model that has not seen the
    fifth of them held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, _table(spark, base_dir, "labels").where(_fold("doc_id", 5) != 0))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def exact_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which of each group stays."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the quarter
    of them held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(_fold("doc_id", 4) != 2))
    judged = language_id.identify(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return minhash_dedup.near_duplicates(_table(spark, base_dir, "documents"), width=2)


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and which
    items they come from."""
    found = decontaminate.find_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's place along the 16 leading principal directions, in standard
    deviations, with the share of the variance that each direction explains."""
    vectors = _table(spark, base_dir, "embeddings")
    fitted = whitening.fit_whitening(vectors, "embedding", components=16)
    placed = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = [] if fitted is None else (fitted.variances / fitted.total_variance).tolist()
    return placed.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fitted.rows if fitted else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"),
    )


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary line up with those of a
    SentencePiece model in every document."""
    files = _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model")
    found = token_alignment.align_tokens(_table(spark, base_dir, "documents"), *files, groups=F.sha2("groups", 256))
    return found.withColumnRenamed("groups", "groups_sha256")
