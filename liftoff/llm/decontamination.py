"""Benchmark passages in documents: SimHash retrieves items for windows of their size, shingle counts confirm them.

Fingerprints of 64 bits are cut into five blocks. Two that differ in at most 19
bits differ in at most three bits of some block, so an index of all block
values within three bits of an item's finds every fingerprint within that
radius. Windows and items with four fifths of their shingles in common are
within it with a probability of 0.9996, equal ones always.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftoff.llm.common import cut, small_side
from liftoff.llm.passages import shared_places, with_shingles

RADIUS = 19
BLOCKS = 5
#: Bits of a block; the last one has fewer.
BLOCK_BITS = 13


def fingerprint(shingles: str) -> Column:
    """SimHash: bit b is set if most of the shingles, each as often as it occurs, have bit b set."""
    size = F.size(shingles)
    bit = lambda b: F.aggregate(shingles, F.lit(0), lambda n, h: n + F.shiftrightunsigned(h, b).bitwiseAND(F.lit(1)).cast("int"))
    return F.aggregate(
        F.array(*[F.when(2 * bit(b) > size, F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0)) for b in range(64)]),
        F.lit(0).cast("bigint"),
        lambda all_bits, one: all_bits.bitwiseOR(one),
    )


def _blocks(column: str) -> Column:
    mask = F.lit((1 << BLOCK_BITS) - 1)
    return F.posexplode(F.array(*[F.shiftrightunsigned(column, b * BLOCK_BITS).bitwiseAND(mask) for b in range(BLOCKS)])).alias("block", "value")


def similarity(a: str, b: str) -> Column:
    """Shingles in common, as a share of those in either text; one that repeats counts as often as it occurs."""
    times = lambda column, x: F.size(F.filter(column, lambda y: y == x))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, item_col: str = "item_id", item_text_col: str = "text", percent: int = 80
) -> DataFrame:
    """(doc_id, item_id, similarity, place): items of which documents contain a passage.

    A passage is a window with as many shingles of five words as the item, or
    the whole document if that is shorter, and a similarity of at least
    ``percent`` per cent. Windows are tried wherever a shingle stands in line
    with its place in an item. Each document and item have one row, with the
    most similar window and the place of its first shingle (from 0). Rows that
    share an id count as one document; texts without words have no rows.
    """
    known = cut(with_shingles(items, item_col, item_text_col, "item_id").filter("shingles IS NOT NULL").withColumn("span", F.size("shingles")))
    offsets = known.select("span", F.posexplode("shingles").alias("offset", "shingle"))
    places = shared_places(with_shingles(docs, id_col, text_col, "doc_id"), offsets, "span", "offset")
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("offset"), F.size("shingles") - F.col("span")))
    windows = cut(
        places.select("doc_id", start.alias("place"), "span", "shingles")
        .select("doc_id", "place", F.slice("shingles", F.col("place") + 1, F.col("span")).alias("window"))
        .distinct()
    )
    near = F.array(*[F.lit(m) for m in range(1 << BLOCK_BITS) if m.bit_count() <= RADIUS // BLOCKS])
    prints = known.select("item_id", fingerprint("shingles").alias("item_print"))
    index = (
        prints.select("item_id", "item_print", _blocks("item_print"))
        .select("item_id", "item_print", "block", "value", F.explode(near).alias("change"))
        .select("item_id", "item_print", "block", F.col("value").bitwiseXOR(F.col("change").cast("bigint")).alias("value"))
    )
    candidates = (
        windows.select("window").distinct()
        .withColumn("print", fingerprint("window"))
        .select("window", "print", _blocks("print"))
        .join(small_side(index), ["block", "value"])
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("window", "item_id")
        .distinct()
    )
    matched = (
        candidates.join(small_side(known.select("item_id", F.col("shingles").alias("item"))), "item_id")
        .withColumn("similarity", similarity("window", "item"))
        .filter(100 * F.col("similarity") >= percent)
        .select("window", "item_id", "similarity")
    )
    return (
        windows.join(matched, "window")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("place")).alias("back"))).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("place"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that contain a passage of an item."""
    found = find_benchmark_passages(docs, items, id_col, text_col).select(F.col("doc_id").alias("_found")).distinct()
    found = small_side(cut(found))
    return docs.join(found, docs[id_col] == found["_found"], "left_anti")
