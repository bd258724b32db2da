"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are shipped to every task; larger ones are
# joined by shuffle instead.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even on a
    large input; beyond the bound the join is left to a shuffle (and to AQE).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def relabel_codes(rows: DataFrame, column: str, labels: DataFrame, key: str = "code", value: str = "label") -> DataFrame:
    """``rows`` with every element of the code array ``column`` replaced by its label,
    keeping unknown codes, order and repeats; a NULL array stays NULL.  Codes must
    be unique in ``labels``.

    Each distinct array is relabelled once, so ``rows`` is read twice."""
    codes = rows.select(F.col(column).alias("__codes")).where(F.size(column) > 0).distinct()
    single = codes.select("__codes", F.posexplode("__codes").alias("pos", "__code"))
    found = single.join(labels.select(F.col(key).alias("__code"), F.col(value).alias("__label")), "__code", "left")
    named = found.groupBy("__codes").agg(F.sort_array(F.collect_list(F.struct("pos", F.coalesce("__label", "__code").alias("label")))).alias("__named"))
    joined = rows.join(named, F.col(column) == F.col("__codes"), "left")
    return joined.withColumn(column, F.coalesce(F.col("__named.label"), F.col(column))).drop("__codes", "__named")
