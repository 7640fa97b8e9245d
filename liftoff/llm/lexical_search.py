"""Ranked search by words: for each query, the documents with the highest sums of word scores.

Documents are ranked a block at a time. A block's lists, one for each word of a
query, are read from the highest scores down, without looking anything up (NRA).
What has been read of a document bounds its score from below; the scores that
unread lists have reached bound the rest from above. Reading ends when no
document that can still reach the best ones has an open bound. A task carries
the best scores on to its next block, so later blocks end early. The best of
all tasks are then ranked once more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.llm.common import cut, received, send, text_blocks

#: Queries that are answered in one pass over the documents.
QUERIES_AT_ONCE = 5_000
#: A-Z in lower case, other ASCII letters and digits and all further characters as they are, the rest as blanks.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.encode().translate(_TERMS).split()


@dataclass
class CorpusStatistics:
    """Documents with a term, their terms with repeats, and the documents that hold each query term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1))) for df in self.holding], dtype=np.int64)

    def scores(self, weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term that occurs ``counts`` times in a document of so many terms adds to its score."""
        norm = 75 + 25 * lengths * self.documents // max(self.terms, 1)
        return weights * (1_000_000_000 * counts // (1000 * counts + 12 * norm))


def count_query_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, term_ids, counts): the number of terms of each document, and how often it holds those of ``vocabulary``."""
    shared = send(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = received(shared)
        for batch in text_blocks(batches):
            lengths, ids, counts = [], [], []
            for text in batch.column(1).to_pylist():
                words = terms(text)
                found = Counter(filter(known.__contains__, words))
                lengths.append(len(words))
                ids.append([known[w] for w in found])
                counts.append([*found.values()])
            columns = [pa.array(lengths, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n", "term_ids", "counts"])

    return docs.mapInArrow(run, "doc_id long, n long, term_ids array<int>, counts array<int>")


def corpus_statistics(counted: DataFrame, vocabulary_size: int) -> CorpusStatistics:
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(vocabulary_size, dtype=np.int64)
    for term, df in counted.select(F.explode("term_ids").alias("t")).groupBy("t").count().toLocalIterator():
        holding[term] = df
    return CorpusStatistics(documents, total, holding)


def _open_lists(query: list[tuple[int, int]], block: tuple, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Documents and scores, highest first, of each list of the query that has any."""
    places, scores = block
    spans = ((bounds[t], bounds[t + 1], repeats) for t, repeats in query)
    return [(places[a:b], scores[a:b] * repeats) for a, b, repeats in spans if b > a]


def best_of_block(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the documents of a block that can be among the ``k`` best.

    ``least`` is a score that a document must reach. All documents that tie with
    the last place are returned.
    """
    low, seen = np.zeros(size, dtype=np.int64), np.zeros((size, len(lists)), dtype=bool)
    heads = np.array([scores[0] for _, scores in lists])
    at, step = 0, max(k, size // 64)
    while True:
        for i, (places, scores) in enumerate(lists):
            part = places[at : at + step]
            low[part] += scores[at : at + step]
            seen[part, i] = True
            heads[i] = scores[at + step] if at + step < len(scores) else 0
        at, step = at + step, step * 2
        if size > k:
            least = max(least, int(np.partition(low, size - k)[size - k]))
        able = np.flatnonzero((low + heads.sum() >= least) & (low > 0))
        rest = np.where(seen[able], 0, heads).sum(axis=1)
        able, rest = able[low[able] + rest >= least], rest[low[able] + rest >= least]
        if heads.sum() < least and not rest.any() or not heads.any():
            return able, low[able]


def search(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", text_col: str = "text", query_id: str = "item_id") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores above 0 for each query.

    Equal scores rank by rising id. Every row of ``docs`` counts by itself, a
    NULL text as empty; rows without an id count in the statistics, but aren't
    returned. Queries are rows (item_id, text): repeated rows count once, and
    the texts of an id that has several are searched together. The statistics
    cover all documents.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    queries = queries.groupBy(F.col(query_id).alias("item_id")).agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    parts = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    answers = _ranked_part(docs, queries.filter(part == 0), k)
    for i in range(1, parts):
        answers = answers.union(_ranked_part(docs, queries.filter(part == i), k))
    return answers


def _ranked_part(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    items, wanted = [], []
    for item, text in queries.collect():  # about QUERIES_AT_ONCE rows
        items.append(item)
        wanted.append([(vocabulary.setdefault(t, len(vocabulary)), repeats) for t, repeats in Counter(terms(text)).items()])
    counted = cut(count_query_terms(docs, vocabulary))
    statistics = corpus_statistics(counted, len(vocabulary))
    shared = send(docs.sparkSession, (items, wanted, statistics, statistics.weights()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, wanted, statistics, weights = received(shared)
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(items)
        for batch in batches:
            ids, n, held, counts = batch.columns
            owner = np.repeat(np.arange(len(batch)), held.value_lengths().to_numpy(zero_copy_only=False))
            held, counts = held.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            scores = statistics.scores(weights[held], counts, n.to_numpy()[owner])
            order = np.lexsort((-scores, held))
            block = owner[order], scores[order]
            bounds = np.searchsorted(held[order], np.arange(len(weights) + 1))
            ids = ids.to_numpy()
            for i, query in enumerate(wanted):
                if lists := _open_lists(query, block, bounds):
                    old_ids, old = best[i]
                    places, found = best_of_block(lists, len(batch), k, max(1, int(old[-1]) if len(old) == k else 1))
                    all_ids, found = np.concatenate([old_ids, ids[places]]), np.concatenate([old, found])
                    top = np.lexsort((all_ids, -found))[:k]
                    best[i] = all_ids[top], found[top]
        sizes = [len(found) for _, found in best]
        for begin in range(0, len(best), 1000):
            some = best[begin : begin + 1000]
            if sum(sizes[begin : begin + 1000]):
                which = np.repeat(np.arange(begin, begin + len(some)), sizes[begin : begin + 1000])
                yield pa.RecordBatch.from_arrays([pa.array(which.astype(np.int32)), *(pa.array(np.concatenate(c)) for c in zip(*some, strict=True))], ["query", "doc_id", "score"])

    found = counted.filter("doc_id IS NOT NULL").mapInArrow(run, "query int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", place).filter(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([*enumerate(items)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
