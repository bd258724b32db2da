"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_rows: int, max_chars: int) -> list[Row]:
    """``(text, label)`` of at most ``max_rows`` rows of ``labels`` (with
    ``id_col`` and a label that is not null), chosen by a hash of their id.
    Texts longer than ``max_chars`` are left out.  The choice is made on ids
    alone; the texts then come from one pass over ``documents``."""
    usable = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    chosen = F.broadcast(usable.orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(F.coalesce(F.length("_text"), F.lit(0)) <= max_chars)
    return sorted(texts.join(chosen, "_id").select("_id", "_text", "_label").collect(), key=lambda row: row["_id"])
