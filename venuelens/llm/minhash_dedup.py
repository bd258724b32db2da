"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function orders all shingles.  A document's sketch is the ``k``
smallest hashes of its shingle set.  Documents of the wanted similarity share
many retained values, so each document is filed only under its rarest ones:
enough of them that two such documents meet in at least one inverted list,
too few for passages that many documents share to bring strangers together.
Documents that meet are estimated from the sketch of their union.  This gives
families of similar documents, within which the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import comb, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.components import connected_components
from venuelens.llm.blocks import block_pairs, shared_counts, smallest_linked
from venuelens.llm.words import WordTable, in_slices, lists
from venuelens.session import prepare_workers
from venuelens.sources.runtables import RunTables

MISS = 1e-6
#: Longs of the bit map that tells at a glance how much two sketches may share.
MAP = 8
_WORDS = WordTable(lambda new: np.array([xxhash.xxh3_64_intdigest(w) for w in new], np.uint64))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct hashed shingles of a text, ascending.  Words are separated
    by ASCII white space and compared without the case of A-Z.  A text of fewer
    than ``width`` words has one shingle, a text without words none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = _WORDS(words)
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashed[i : len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def bit_map(sketch: np.ndarray) -> np.ndarray:
    """``MAP`` longs with one bit set for each value of a sketch."""
    bits = np.zeros(MAP * 64, np.uint8)
    bits[(sketch >> np.uint64(7)) % np.uint64(MAP * 64)] = 1
    return np.packbits(bits).view(np.int64)


def needed_overlap(k: int, similarity: float) -> int:
    """Values that full sketches of two documents of this similarity share,
    but for one pair in a million."""
    below = 0.0
    for shared in range(k + 1):
        below += comb(k, shared) * similarity**shared * (1 - similarity) ** (k - shared)
        if below > MISS:
            return max(shared, 1)
    return k


def _sketches(docs: DataFrame, width: int, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            sets = [shingle_set(x, width) for x in batch.column("text").to_pylist()]
            low = [s[:k] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    lists(np.concatenate(low).view(np.int64), [len(s) for s in low]),
                    lists(np.concatenate([bit_map(s) for s in low]), [MAP] * len(low)),
                ],
                ["id", "n", "same", "sketch", "bits"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n long, same binary, sketch array<long>, bits array<long>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            sets = [shingle_set(x, width) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists(np.concatenate(sets).view(np.int64), [len(s) for s in sets])], ["id", "grams"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, grams array<long>")


def _overlap(held: Column, k: int, similarity: float) -> Column:
    """Retained values that a document with ``held`` of them shares with any similar one."""
    return F.least(F.ceil(held * F.lit(similarity) - 1e-9), F.lit(needed_overlap(k, similarity)))


def _inverted_lists(reps: DataFrame, k: int, similarity: float) -> DataFrame:
    """``(value, id)``: each document under the rarest values of its sketch."""
    values = reps.select("id", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").count().where("count > 1")
    known = values.join(common, "value").groupBy("id", "held").agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared"))
    # Values that only this document has count as filed, and need no list.
    room = F.greatest(F.size("shared") - _overlap(F.col("held"), k, similarity) + 1, F.lit(0)).cast("int")
    return known.select("id", F.explode(F.slice("shared", F.lit(1), room)).alias("x")).select("x.value", "id")


def _unsigned(value: Column) -> Column:
    """Order-preserving shift of an unsigned 64-bit hash kept as a long."""
    return value.bitwiseXOR(F.lit(-(2**63)))


def _likely(pairs: DataFrame, reps: DataFrame, k: int, least: float) -> DataFrame:
    """The pairs ``(a, b)`` with an estimated similarity of ``least`` or more, by
    the sketch of their union."""
    side = lambda x: reps.select(F.col("id").alias(x), F.col("sketch").alias(f"s{x}"))
    union = F.slice(F.array_sort(F.transform(F.array_union("sa", "sb"), _unsigned)), 1, k)
    both = F.transform(F.array_intersect("sa", "sb"), _unsigned)
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.where(F.size(F.array_intersect(union, both)) >= F.size(union) * F.lit(least)).select("a", "b")


def _may_share(k: int, similarity: float, one: str, other: str) -> Column:
    """Whether the bit maps of two structs ``(n, bits)`` allow as many common
    retained values as documents of this similarity have."""
    bits = lambda side, i: F.get(F.col(f"{side}.bits"), F.lit(i))
    common = sum(F.bit_count(bits(one, i).bitwiseAND(bits(other, i))) for i in range(MAP))
    # Values can fall on the same bit, so fewer bits than shared values are asked for.
    return common >= F.floor(_overlap(F.least(f"{one}.n", f"{other}.n", F.lit(k)), k, similarity) * 0.6)


def _linked(similarity: Fraction):
    """Links between the full sets of one group of documents, each to the
    smallest id that it reaches within the group."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values("id", ignore_index=True)
        shared = shared_counts(list(rows["grams"]))
        sizes = np.diag(shared)
        joint = sizes[:, None] + sizes - shared
        a, b = np.nonzero(np.triu(shared * similarity.denominator >= joint * similarity.numerator, 1))
        root = smallest_linked(a, b, len(rows))
        ids, has = rows["id"].to_numpy(), root != np.arange(len(rows))
        return pd.DataFrame({"a": ids[root[has]], "b": ids[has]})

    return run


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, similarity: float = 0.8, k: int = 32, block_rows: int = 400, block_shingles: int = 400_000
) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles have a Jaccard
    similarity of ``similarity`` or more, directly or through others.

    Returns one row per document: ``id_col``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id of its group) and ``kept`` (whether it is that
    one).  A null, empty or blank text has no shingles and is alone in its
    group.  Documents with equal sets are compared once.  Ids must be unique
    and not null; other columns are ignored, whatever their names.

    Each document is first estimated against two members of every list it is
    filed in; those that may be similar form a family.  Families are compared
    in full, in blocks of about ``block_rows`` documents and ``block_shingles``
    shingles, and only the links that hold a group together leave a block.
    Members of different families that share a list are estimated pair by pair.
    """
    spark = prepare_workers(documents.sparkSession)
    tables, exact = RunTables(spark, "near-duplicates"), Fraction(str(similarity))
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = tables.store(_sketches(docs, width, k))
    held = [F.any_value(c).alias(c) for c in ("n", "sketch", "bits")]
    classes = tables.store(described.where("n > 0").groupBy("same").agg(F.min("id").alias("id"), *held))
    reps = classes.select("id", "n", "sketch")
    filed = _inverted_lists(reps, k, similarity)

    member = F.struct("id", "n", "bits").alias("m")
    filed = tables.store(filed.join(classes.select("id", "n", "bits"), "id").select("value", member))
    centres = filed.groupBy("value").agg(F.min("m").alias("x"), F.max("m").alias("y")).where("x.id != y.id")
    near = tables.store(filed.join(centres, "value"))

    def to(c: str) -> DataFrame:
        """Members of a list with one of its two centres, where they may be similar."""
        met = near.where((F.col("m.id") != F.col(f"{c}.id")) & _may_share(k, similarity, "m", c))
        return met.select(F.least("m.id", f"{c}.id").alias("a"), F.greatest("m.id", f"{c}.id").alias("b"))

    least = similarity - 5 * sqrt(similarity * (1 - similarity) / k)  # the estimate of a link is hardly ever lower
    # Families may be wider than links: comparing inside them is cheap, pairing across them is not.
    families = tables.store(connected_components(_likely(to("x").unionByName(to("y")).distinct(), reps, k, least / 3), "a", "b"))

    placed = near.select("value", "m").join(families, F.col("m.id") == F.col("node"), "left")
    placed = tables.store(placed.select("value", "m", F.coalesce("component", "m.id").alias("family")))
    apart = placed.groupBy("value").agg(F.min("family").alias("x"), F.max("family").alias("y")).where("x != y").select("value")
    apart = tables.store(placed.join(apart, "value"))
    other = apart.select("value", F.col("m").alias("o"), F.col("family").alias("family_b"))
    fits = (F.col("m.n") >= F.col("o.n") * F.lit(similarity)) & (F.col("o.n") >= F.col("m.n") * F.lit(similarity))
    strangers = apart.join(other, (apart["value"] == other["value"]) & (F.col("family") < F.col("family_b")) & fits & _may_share(k, similarity, "m", "o"))
    strangers = tables.store(_likely(strangers.select(F.col("m.id").alias("a"), F.col("o.id").alias("b")).distinct(), reps, k, least))

    sized = families.join(classes.select("id", "n"), F.col("node") == F.col("id")).select("id", "n", F.col("component").alias("family"))
    pairs = strangers.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    wanted = tables.store(sized.select("id").unionByName(pairs.select("id")).distinct())
    # The list grows with the corpus, so it is never broadcast.
    sets = tables.store(_full_sets(docs.join(wanted.hint("merge"), "id", "left_semi"), width))
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / block_rows), F.ceil(F.sum("n") / block_shingles))
    families = tables.store(sized.groupBy("family").agg(blocks.alias("blocks"), F.count(F.lit(1)).alias("size")))
    # Small families share a block: whatever links there is a link all the same.
    shelves = F.lit(1 + (families.where("blocks = 1").agg(F.sum("size")).first()[0] or 0) // (block_rows // 2))
    shelf = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), shelves)).otherwise(-1)
    kind = docs.schema["id"].dataType.simpleString()
    member = block_pairs(sized.join(families, "family").select("id", "blocks", "family"), "id", "blocks")
    member = member.select("id", "low", "high", shelf.alias("shelf"), F.when(F.col("blocks") > 1, F.col("family")).alias("large"))
    within = member.join(sets, "id").groupBy("shelf", "large", "low", "high").applyInPandas(_linked(exact), f"a {kind}, b {kind}")
    full = lambda x: sets.select(F.col("id").alias(x), F.col("grams").alias(f"g{x}"))
    shared = F.size(F.array_intersect("ga", "gb")).cast("long")
    joint = F.size("ga") + F.size("gb") - shared
    between = strangers.join(full("a"), "a").join(full("b"), "b").where(shared * exact.denominator >= joint * exact.numerator).select("a", "b")

    found = tables.store(connected_components(within.unionByName(between), "a", "b"))
    named = tables.store(classes.select("same", "id").join(found, F.col("id") == F.col("node"), "left").select("same", F.coalesce("component", "id").alias("component")))
    tables.drop(filed, near, placed, apart, sets)
    own = F.when(F.col("n") > 0, F.col("same")).otherwise(F.encode(F.col("id").cast("string"), "utf-8"))
    out = described.select("id", "n", own.alias("same")).join(named, "same", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
