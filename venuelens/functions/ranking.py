"""Global ranking without funnelling every row through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.sources.sinks import cut_lineage

_PID = "__rank_pid"
_MID = "__rank_mid"
_OFFSET = "__rank_offset"


def top_ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1.

    A row_number filter over a global window is planned with a partial
    per-partition limit before the exchange, so only ``k`` rows per input
    partition travel to the final task.
    """
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= k)


def rank_all(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Number every row of ``df`` from 1 in ``order`` (which must be a total
    order for a deterministic result), at any size.

    The rows are range-partitioned on the full sort key (so even a value shared
    by a third of the rows spreads over several tasks), sorted inside each
    partition and
    checkpointed so that partition boundaries stay fixed; each row's rank is
    its position inside its partition plus the number of rows in earlier
    partitions, from an offset table with one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    tagged = laid_out.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(_OFFSET),
    )
    ranked = tagged.join(F.broadcast(offsets), _PID).withColumn(
        rank_col,
        (F.col(_OFFSET) + (F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)) + 1).cast("long"),
    )
    return ranked.drop(_PID, _MID, _OFFSET)


def running_total(df: DataFrame, keys: list[str], value: str, total_col: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including this one, in
    the order of ``keys`` (unique together), at any size: totals inside range
    partitions, plus those of the partitions before."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = cut_lineage(df.repartitionByRange(n, *keys)).withColumn(_PID, F.spark_partition_id())
    before = F.sum("part").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))
    offsets = tagged.groupBy(_PID).agg(F.sum(value).alias("part")).select(_PID, F.coalesce(before, F.lit(0)).alias(_OFFSET))
    inside = F.sum(value).over(Window.partitionBy(_PID).orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0))
    return tagged.withColumn(total_col, inside).join(offsets, _PID).withColumn(total_col, F.col(total_col) + F.col(_OFFSET)).drop(_PID, _OFFSET)
