"""Near-duplicate documents: MinHash prefixes propose partners, full shingle sets confirm them.

1. Every text becomes the set of its word shingles, with a MinHash signature.
   Documents with equal sets form one class, which takes part once.
2. Several orders of the signature's values each begin with values of their
   own. Classes that share the first four values of an order form a region.
   Longer prefixes would part dense regions, but similar pairs with them;
   therefore a region with too many classes is dealt into blocks, and every two
   blocks form a region.
3. In each region the signatures estimate all similarities. A maximum
   spanning tree over them and each member's best partners are proposed.
4. Proposed pairs are compared on their full sets, and components follow from
   the confirmed links.
5. Estimates err, so false partners can crowd out true ones. Members of a region
   that may still be similar across two components meet once more with their
   full sets, all with all, and the links found there join the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.llm.common import cut, small_side, text_blocks
from liftoff.llm.components import connected_components
from liftoff.llm.shingles import U, _mixed, shingle_sets, signatures

#: MinHash values of a signature, kept as groups of four in 64 bits.
HASHES = 128
GROUPS = HASHES // 4
#: Orders of the signature. Two sets of similarity 0.8 share the first group of at least one with probability 1 - 3e-5.
TREES = 20
#: Classes in a region, beyond which it is dealt into blocks of half as many.
REGION = 2048
#: Best partners of a member that are compared besides those of the spanning tree.
PARTNERS = 6
#: Estimated similarity below the wanted one by this much is over five standard errors away.
SLACK = 0.2


def mark_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = 5, percent: int = 80
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles have at
    least ``percent`` per cent of their union in common. ``component_id`` is
    the smallest id that links reach, and ``kept`` marks the row that has it.
    Words are split at ASCII white space, A-Z in lower case. A text with fewer
    words than a shingle counts as one shingle. A NULL text or one without
    words has no shingles and no links. Rows that share an id count as linked
    as soon as one of them is; a row without an id takes part, and is kept
    only where no document with an id has its set.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marks = cut(_with_signatures(docs, words))
    classes = cut(marks.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")))
    signed = marks.select("doc_id", "groups").join(classes, F.col("doc_id") == F.col("node"), "left_semi")
    regions = cut(_regions(signed))
    pairs = cut(_candidates(regions, signed, percent))
    found = connected_components(confirmed(pairs, docs, words, percent))
    open_members = cut(_open_members(regions, signed, found, percent))
    if not open_members.isEmpty():
        links = _links_across(open_members, docs, words, percent)
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    names = classes.join(found, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component_id")
    )
    return (
        marks.drop("groups")
        .join(names, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` without the rows that a document of a smaller id stands for; see ``mark_near_duplicates``."""
    gone = mark_near_duplicates(docs, id_col, text_col, **options).filter("NOT kept").select(F.col("doc_id").alias("_gone"))
    gone = small_side(cut(gone))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def _with_signatures(docs: DataFrame, words: int) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            shingles, at = shingle_sets(batch.column(1), words)
            sizes = np.diff(at)
            sums = np.zeros((2, len(sizes)), dtype=np.uint64)
            full = sizes > 0
            if full.any():
                for k in range(2):  # sums over equal sets are equal, in any order
                    sums[k, full] = np.add.reduceat(_mixed(shingles + U(k)), at[:-1][full])
            groups = signatures(shingles, at, HASHES).view(np.int64).ravel()
            lists = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * GROUPS, groups)
            columns = [batch.column(0), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in sums), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "groups"])

    return docs.mapInArrow(run, f"doc_id {id_type}, n_shingles long, set_a long, set_b long, groups array<long>")


def _regions(signed: DataFrame) -> DataFrame:
    """(region, tree, n, doc_id): who shares a prefix with ``n - 1`` others in one of the orders.

    A prefix with more than ``REGION`` classes is dealt into blocks, and every two
    blocks make a region, so that any two of its classes still meet.
    """
    size = lambda *keys: F.count(F.lit(1)).over(Window.partitionBy(*keys))
    shared = signed.select("doc_id", F.posexplode(F.slice("groups", 1, TREES)).alias("tree", "prefix"))
    shared = shared.withColumn("region", F.xxhash64("tree", "prefix")).withColumn("blocks", F.ceil(2 * size("region") / REGION))
    own = F.pmod(F.xxhash64("doc_id", "tree"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != own)
    cells = F.transform(others, lambda other: F.xxhash64("region", F.least(own, other), F.greatest(own, other)))
    dealt = shared.select("tree", "doc_id", F.explode(F.when(F.col("blocks") > 2, cells).otherwise(F.array("region"))).alias("region"))
    return dealt.select("region", "tree", size("region").alias("n"), "doc_id").filter("n > 1")


def _floor(percent: int) -> int:
    """Equal values in the signatures of two sets, below which they aren't similar enough."""
    return int((percent / 100 - SLACK) * HASHES)


def _candidates(regions: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """(a, b), a < b: pairs of similar signatures that link up every region."""
    floor = _floor(percent)
    id_type = signed.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_regions(batches):
            a, b = _partners(_values(batch.column(2)), _cuts(batch), floor)
            yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(x)) for x in (a, b)], ["a", "b"])

    members = regions.join(signed, "doc_id").select("region", "doc_id", "groups")
    found = members.repartition("region").sortWithinPartitions("region").mapInArrow(run, f"a {id_type}, b {id_type}")
    return found.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _values(groups: pa.ListArray) -> np.ndarray:
    return groups.flatten().to_numpy().view(np.uint16).reshape(len(groups), HASHES)


def _cuts(batch: pa.RecordBatch) -> np.ndarray:
    """The first row of each region, and the end."""
    region = batch.column(0).to_numpy()
    return np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1], [True]]))


def _whole_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, sorted by region, in batches that don't part a region."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        region = batch.column(0).to_numpy()
        end = int(np.searchsorted(region, region[-1])) if len(region) else 0
        if end:
            yield batch.slice(0, end)
        rest = batch.slice(end)
    if rest is not None and len(rest):
        yield rest


def _partners(values: np.ndarray, cuts: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the proposed pairs; ``cuts`` has the first row of each region and the end."""
    sizes = np.diff(cuts)
    twos = cuts[:-1][sizes == 2]
    twos = twos[(values[twos] == values[twos + 1]).sum(1) >= floor]
    out = [(twos, twos + 1)]
    for start, n in zip(cuts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        alike = _alike(values[start : start + n])
        k = min(PARTNERS, n - 1)
        best = np.argpartition(alike, n - k, axis=1)[:, n - k :]
        i, j = np.repeat(np.arange(n), k), best.ravel()
        strong = alike[i, j] >= floor
        out += [(start + i[strong], start + j[strong])]
        if n > PARTNERS + 1:
            out += [tuple(start + x for x in _spanning_tree(alike, floor))]
    return tuple(np.concatenate([x[k] for x in out]) for k in (0, 1))


def _alike(values: np.ndarray) -> np.ndarray:
    """How many values each two signatures have in common; 0 for one with itself."""
    alike = np.zeros((len(values), len(values)), dtype=np.uint8)
    for row in np.ascontiguousarray(values.T):
        alike += row[:, None] == row
    np.fill_diagonal(alike, 0)
    return alike


def _spanning_tree(alike: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Prim's maximum spanning tree, without its links below ``floor``."""
    best, parent = alike[0].astype(np.int16), np.zeros(len(alike), dtype=np.int64)
    best[0] = -1
    pairs = []
    for _ in range(len(alike) - 1):
        new = int(best.argmax())
        if best[new] >= floor:
            pairs.append((new, parent[new]))
        closer = (alike[new] > best) & (best >= 0)
        best[closer], parent[closer] = alike[new][closer], new
        best[new] = -1
    a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    return a, b


def _open_members(regions: DataFrame, signed: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """(region, doc_id, component): members with a similar signature in another component of their region.

    Two members count in the first of the orders that they meet in. Of a region
    with few members, all similar pairs have been compared.
    """
    floor = _floor(percent)
    id_type = signed.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_regions(batches):
            values, component, tree = _values(batch.column(2)), batch.column(3).to_numpy(), batch.column(4).to_numpy()
            cuts, wanted = _cuts(batch), np.zeros(len(batch), dtype=bool)
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                own = component[start:end]
                if (own == own[0]).all():
                    continue
                across = (_alike(values[start:end]) >= floor) & (own[:, None] != own)
                for prefix in np.ascontiguousarray(values[start:end].view(np.int64)[:, : tree[start]].T):
                    across &= prefix[:, None] != prefix
                wanted[start:end] = across.any(axis=1)
            yield batch.select(["region", "doc_id", "component"]).filter(pa.array(wanted))

    members = (
        regions.filter(F.col("n") > PARTNERS + 1)
        .join(signed, "doc_id")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("region", "doc_id", "groups", F.xxhash64(F.coalesce("component", "doc_id")).alias("component"), "tree")
    )
    return members.repartition("region").sortWithinPartitions("region").mapInArrow(run, f"region long, doc_id {id_type}, component long")


def _links_across(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links that join the components of each region wherever two full sets are similar enough."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_regions(batches):
            cuts = _cuts(batch)
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                part = batch.slice(start, end - start)
                own, sets = part.column(2).to_numpy(), part.column(3)
                sizes = sets.value_lengths().to_numpy().astype(np.int64)
                common = _common(sets.flatten().to_numpy(), sizes)
                linked = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (own[:, None] != own)
                a, b = _spanning_tree(linked.astype(np.uint8), 1)
                yield pa.RecordBatch.from_arrays([part.column(1).take(pa.array(x)) for x in (a, b)], ["a", "b"])

    sets = _full_sets(docs, members.select("doc_id").distinct(), words)
    members = members.join(sets, "doc_id").select("region", "doc_id", "component", "shingles")
    return members.repartition("region").sortWithinPartitions("region").mapInArrow(run, f"a {id_type}, b {id_type}")


def _common(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles each two sets have in common; the sets follow each other in ``shingles``.

    Shingles of many sets are counted by matrix products, the others pair by pair.
    """
    n = len(sizes)
    order = np.argsort(shingles, kind="stable")
    owner, shingles = np.repeat(np.arange(n), sizes)[order], shingles[order]
    number = np.cumsum(np.concatenate([[0], shingles[1:] != shingles[:-1]]))
    holders = np.bincount(number)[number]
    common = np.zeros((n, n), dtype=np.float32)
    few = (holders > 1) & (holders <= n // 8)
    x, at = number[few], owner[few]
    for step in range(1, n // 8):
        same = np.flatnonzero(x[step:] == x[:-step])
        if not len(same):
            break
        np.add.at(common, (at[same], at[same + step]), 1)
    common += common.T
    many = (holders > 1) & (holders > n // 8)
    column, at = np.unique(number[many], return_inverse=True)[1], owner[many]
    for first in range(0, int(column.max(initial=-1)) + 1, 1024):
        rows = slice(*np.searchsorted(column, [first, first + 1024]))
        held = np.zeros((n, 1024), dtype=np.float32)
        held[at[rows], column[rows] - first] = 1
        common += held @ held.T
    return common.astype(np.int64)


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles) of the documents whose doc_id is ``wanted``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            shingles, at = shingle_sets(batch.column(1), words)
            sets = pa.ListArray.from_arrays(at.astype(np.int32), shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc_id", "shingles"])

    return docs.join(wanted, "doc_id", "left_semi").mapInArrow(run, f"doc_id {id_type}, shingles array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough; ``docs`` has doc_id and text."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = cut(_full_sets(docs, wanted, words))
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * common >= percent * union).select("a", "b")
