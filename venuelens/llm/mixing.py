"""Interleaving sources to target weights by fair scheduling.

The documents of each source are cut into blocks.  A source with a share of
one in four has one block due in every four places: its n-th block is released
when the blocks before it are due, and has to be placed before its own time is
over.  Always placing the released block with the earliest deadline keeps every
source within less than one block of its share, at every point of the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.ranks import rank_within
from venuelens.session import prepare
from venuelens.sources.runtables import RunTables


def tempered_weights(documents: DataFrame, source_col: str = "source", power: float = 0.5) -> DataFrame:
    """Target weights ``(source, weight)`` that lift small sources: the number
    of documents of each source to ``power``."""
    return documents.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


#: Times this close to a whole place are that place, whatever the rounding of sums.
CLOSE = 1e-6


def _due(sources: Column, clock: Column) -> Column:
    """How many blocks of all ``sources`` are due when each has been served for
    ``clock`` times its weight, or has run out."""
    return F.aggregate(sources, F.lit(0.0), lambda a, x: a + F.least(clock * x["w"], x["blocks"].cast("double")))


def _turns(sources: Column, done: Column, first: Column, start: Column, end: Column) -> Column:
    """Which ``source`` (by number) and ``block`` fill the places from ``start``
    to before ``end``, when ``done`` blocks of each source fill those before ``first``."""

    def ticket(x: Column, i: Column, block: Column) -> Column:
        release, deadline = F.floor(_due(sources, block / x["w"]) + CLOSE), F.ceil(_due(sources, (block + 1) / x["w"]) - CLOSE)
        return F.when(block < x["blocks"], F.struct(release.alias("release"), deadline.alias("deadline"), i.alias("source"), block.alias("block")))

    def place(state: Column, slot: Column) -> Column:
        waiting = F.transform(state["next"], lambda t: F.when(t.isNotNull(), F.struct((t["release"] > slot).alias("early"), t["deadline"], t["source"], t["block"])))

        def put(t: Column) -> Column:
            after = F.transform(state["next"], lambda old, i: F.when(i == t["source"], ticket(F.get(sources, i), i, t["block"] + 1)).otherwise(old))
            full = F.size(state["turns"]) >= 1000  # long arrays are copied rarely
            turn = F.when(slot >= start, F.array(F.struct(t["source"], t["block"]))).otherwise(F.array().cast(turns))
            return F.struct(
                after.alias("next"),
                F.when(full, turn).otherwise(F.concat(state["turns"], turn)).alias("turns"),
                F.when(full, F.concat(state["pages"], F.array(state["turns"]))).otherwise(state["pages"]).alias("pages"),
            )

        return F.get(F.transform(F.array(F.array_min(waiting)), put), F.lit(0))

    turns = "array<struct<source:int,block:bigint>>"
    begin = F.struct(F.transform(sources, lambda x, i: ticket(x, i, F.get(done, i))).alias("next"), F.array().cast(turns).alias("turns"), F.array().cast(f"array<{turns}>").alias("pages"))
    return F.aggregate(F.sequence(first, end - 1), begin, place, lambda s: F.flatten(F.concat(s["pages"], F.array(s["turns"]))))


def mix(
    documents: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", block_docs: int = 16, cycle: int = 100
) -> DataFrame:
    """A place in the mixed order for every document: ``id_col``, ``source_col``,
    ``block`` (number of the block in its source), ``position`` (place of the
    block in the mix) and ``place`` (of the document in its block).

    ``weights`` has one ``(source, weight)`` per source; a source that it lacks,
    or gives no positive weight, gets the smallest weight of the others.  Once a
    source has no blocks left, the others keep their shares among themselves:
    nothing is dropped or repeated.  A null source is a source of its own.  Ids
    must be unique.

    The order is worked out in stretches of ``cycle`` blocks or more, side by
    side; their length does not change it.  Each stretch starts with the places
    of the one before.  Whichever blocks were under way at the start of those,
    all are placed by their end, so from there on the order is the same as if
    it had been worked out from the first place.
    """
    spark = prepare(documents.sparkSession)
    tables = RunTables(documents.sparkSession, "mixing")
    docs = tables.store(documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source")))
    usable = (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    given = weights.where(usable).groupBy(F.col("source").alias("_s")).agg(F.max("weight").cast("double").alias("weight"))
    counted = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n")).join(given, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    one = counted.agg(F.sort_array(F.collect_list(F.struct("source", F.ceil(F.col("n") / block_docs).alias("blocks"), "weight"))).alias("s"), F.coalesce(F.min("weight"), F.lit(1.0)).alias("least"))
    one = one.where(F.size("s") > 0).withColumn("total", F.aggregate("s", F.lit(0.0), lambda a, x: a + F.coalesce(x["weight"], F.col("least"))))
    have = one.select(F.transform("s", lambda x: F.struct(x["source"], x["blocks"], (F.coalesce(x["weight"], F.col("least")) / F.col("total")).alias("w"))).alias("s"))
    # A block is under way for at most 1 / w; four times that also covers rounding to whole places.
    long = F.greatest(F.lit(cycle).cast("double"), F.ceil(4 / F.array_min(F.transform("s", lambda x: x["w"]))).cast("double"))
    last = F.floor(F.array_max(F.transform("s", lambda x: x["blocks"] / x["w"])) / F.col("long"))
    have = tables.store(have.withColumn("long", long).withColumn("last", last))

    stretches = have.select("s", "long", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("nth")).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "nth")
    edge = lambda nth: F.floor(_due(F.col("s"), nth * F.col("long")) + CLOSE)
    done = F.transform("s", lambda x: F.least(F.floor(F.greatest(F.col("nth") - 1, F.lit(0)) * F.col("long") * x["w"]), x["blocks"]))
    stretches = stretches.select("s", edge(F.col("nth")).alias("start"), edge(F.col("nth") + 1).alias("end"), done.alias("done")).where("end > start")
    first = F.aggregate("done", F.lit(0).cast("long"), lambda a, n: a + n)
    turns = stretches.select("s", "start", _turns(F.col("s"), F.col("done"), first, F.col("start"), F.col("end")).alias("turns"))
    turns = turns.select("s", "start", F.posexplode("turns").alias("slot", "turn"))
    slots = tables.store(turns.select(F.get("s", F.col("turn.source"))["source"].alias("_s"), F.col("turn.block").alias("_block"), (F.col("start") + F.col("slot")).alias("position")))

    ranked = rank_within(docs, "source", ["id"], "rank")
    dealt = ranked.select("id", "source", F.floor(F.col("rank") / block_docs).alias("block"), (F.col("rank") % block_docs).cast("int").alias("place"))
    out = dealt.join(slots, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_block")))
    return out.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "block", "position", "place")


def in_mixed_order(documents: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """All rows and columns of ``documents`` in the order of :func:`mix`: written
    to files, they are read one after the other in the mixed order."""
    places = mix(documents, weights, id_col, source_col, **options).select(F.col(id_col).alias("_id"), F.col("position").alias("_position"), F.col("place").alias("_place"))
    joined = documents.join(places.hint("merge"), F.col(id_col) == F.col("_id"))
    order = ["_position", "_place"]
    return joined.repartitionByRange(*order).sortWithinPartitions(*order).select(*(f"`{c}`" for c in documents.columns))
