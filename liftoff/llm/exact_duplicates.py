"""Exact duplicates by Grace hashing: split what doesn't fit until it does, then compare whole texts.

Every input task first merges the copies it holds, so a text reaches the
shuffle once from each task however often it occurs. After the shuffle by
digest, each task fills a hash table keyed by the complete text. When the table
outgrows its memory, the rows go to unnamed temporary files of the task, one
for each value of the next digit of the digest, and each file is treated alike.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a task's table, beyond which it is split.
TABLE_BYTES = 64 << 20
#: Bytes of text in a batch that a task returns.
BATCH_BYTES = 8 << 20


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The surviving row of each distinct text: the columns of ``docs``, then its digest and the number of copies.

    The row with the largest id survives, one of them if the id repeats. Texts
    are equal when they are identical; NULL counts as empty. An id of NULL
    ranks below all others.
    """
    # Positions stand for names, so that no column of the table can clash with the two added ones.
    names = [f"c{i}" for i in range(len(docs.columns))]
    keyed = docs.toDF(*names)
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    keyed = keyed.select("*", F.sha2(F.coalesce(names[text_at], F.lit("")), 256).alias("digest"), F.lit(1).cast("long").alias("copies"))
    first = keyed.mapInArrow(_merger(id_at, text_at, split=False), keyed.schema)
    return first.repartition("digest").mapInArrow(_merger(id_at, text_at, split=True), keyed.schema)


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    ``keep_id`` is the largest id among the rows with an identical text. Rows
    that repeat both text and id are marked alike; ``drop_exact_duplicates``
    keeps one of them. See ``distinct_texts`` for NULLs.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    groups = distinct_texts(docs).toDF("keep_id", "text", "_digest", "group_size").drop("text")
    return (
        docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("_digest"))
        .join(groups, "_digest")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("_digest").alias("text_sha256"))
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each distinct text; see ``distinct_texts``."""
    return distinct_texts(docs, id_col, text_col).drop("digest", "copies").toDF(*docs.columns)


def _merger(id_at: int, text_at: int, split: bool):
    """Merges rows of equal texts; the last two columns are the digest and the number of copies.

    Without ``split``, a full table is passed on and a new one begun, which
    leaves some copies to the next step.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def packed(found: Iterable[list], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        some, size = [], 0
        for row in found:
            some.append(row)
            size += len(row[text_at] or "")
            if size > BATCH_BYTES or len(some) == 10_000:
                yield _batch(some, schema)
                some, size = [], 0
        if some:
            yield _batch(some, schema)

    def merged(records: Iterator[tuple], schema: pa.Schema, depth: int) -> Iterator[pa.RecordBatch]:
        table: dict[str, list] = {}
        size = 0
        for row in records:
            text = row[text_at] or ""
            if (old := table.get(text)) is not None:
                copies = old[-1] + row[-1]
                if row[id_at] is not None and (old[id_at] is None or row[id_at] > old[id_at]):
                    table[text] = old = [*row]
                old[-1] = copies
                continue
            table[text] = [*row]
            size += len(text) + 500
            if size > TABLE_BYTES and len(table) > 1:
                if split:
                    yield from spilled(table, records, schema, depth)
                    return
                yield from packed(table.values(), schema)
                table, size = {}, 0
        yield from packed(table.values(), schema)

    def spilled(table: dict[str, list], records: Iterator[tuple], schema: pa.Schema, depth: int) -> Iterator[pa.RecordBatch]:
        files = [tempfile.TemporaryFile() for _ in range(16)]
        outs = [pa.ipc.new_stream(f, schema) for f in files]
        waiting: list[list] = [[] for _ in files]
        sizes = [0] * 16

        def put(row: tuple | list) -> None:
            k = int(row[-2][depth], 16)
            waiting[k].append(row)
            sizes[k] += len(row[text_at] or "") + 500
            if sizes[k] > BATCH_BYTES // 8:
                outs[k].write_batch(_batch(waiting[k], schema))
                waiting[k], sizes[k] = [], 0

        for row in table.values():
            put(row)
        table.clear()
        for row in records:
            put(row)
        for k, (file, out) in enumerate(zip(files, outs, strict=True)):
            if waiting[k]:
                out.write_batch(_batch(waiting[k], schema))
                waiting[k] = []
            out.close()
            file.seek(0)
            yield from merged(rows(pa.ipc.open_stream(file)), schema, depth + 1)
            file.close()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from merged(rows(b for part in ([first], batches) for b in part), first.schema, 0)

    return run


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
