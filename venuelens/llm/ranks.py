"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(table: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``table`` with the position of each row among those of its ``group``,
    from 0, in an order that looks random but only depends on the ``order``
    columns, which identify a row.

    Every group is dealt into lanes by a hash and numbered lane by lane, so a
    group with a third of all rows is spread over many tasks.  ``table`` is
    read twice and should be stored."""
    lanes = 4 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = table.withColumn("_lane", F.pmod(F.xxhash64(*order), F.lit(lanes)))
    sizes = dealt.groupBy(group, "_lane").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_lane").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy(group, "_lane").orderBy(*order)) - 1
    joined = dealt.withColumn("_own", own).join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_lane") == F.col("_of")))
    return joined.withColumn(name, F.col("_start") + F.col("_own")).drop("_lane", "_own", "_group", "_of", "_start")
