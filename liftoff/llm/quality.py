"""Grades of document quality, by ordinal regression on hashed text features.

Every grade boundary is a logistic model with the same weights and a threshold
of its own: P(grade > k) = sigmoid(score - threshold k). Thresholds ascend, so
the probabilities of all grades follow from one score, and with them the
expected grade and the chance of reaching at least a given one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.llm.common import received, send, text_blocks
from liftoff.llm.shingles import U, _mixed, word_hashes, word_ends

#: Hashed features.
BUCKETS = 1 << 18
#: Rated documents that a feature has to occur in; rarer ones would only tell the sample's documents apart.
LEAST_DOCUMENTS = 20
#: Rated documents that the model learns from, at most: those with the smallest hashes.
SAMPLE = 20_000
_STRATA = 200


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text as bucket numbers, and the offset of each text's first one.

    Features are the words without punctuation, the first four and last three bytes with it, and steps of the shares of
    repeated words, of distinct words and of words that end in no letter or
    digit, and of the length.
    """
    words, at = word_hashes(texts, bare=True)
    heads, tails, wordlike, ends_at = word_ends(texts)
    again = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
    buckets = lambda x, kind: (_mixed(x + U(kind)) % U(BUCKETS)).astype(np.int64)
    by_word, by_head, by_tail = buckets(words, 1), buckets(heads, 3), buckets(tails, 2)
    out = []
    for (a, b), (c, d) in zip(itertools.pairwise(at.tolist()), itertools.pairwise(ends_at.tolist()), strict=True):
        shares = [(again[a:b].mean(), len(np.unique(words[a:b])) / (b - a))] if b > a else []
        shares += [(1 - wordlike[c:d].mean(), np.log2(d - c) / 10)] if d > c else []
        steps = [(i << 8) + int(10 * s) for i, s in enumerate(itertools.chain(*shares))]
        own = np.unique(np.concatenate([by_word[a:b], by_head[c:d], by_tail[c:d]]))
        out.append(np.concatenate([own, buckets(np.array([len(steps) << 12, *steps], dtype=np.uint64), 4)]))
    return (np.concatenate(out) if out else np.zeros(0, np.int64)), np.concatenate([[0], np.cumsum([len(x) for x in out])]).astype(np.int64)


@dataclass
class OrdinalModel:
    """Weights by bucket and one ascending threshold between each two neighbouring grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the chance of every grade but the lowest to be reached."""
        return _sigmoid(_scores(self.weights, features, offsets)[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _scores(weights: np.ndarray, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(weights[features], dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def train_ordinal(features: list[np.ndarray], ratings: list[int], epochs: int = 12, decay: float = 1e-4, seed: int = 3) -> OrdinalModel:
    """Fits the model by AdaGrad on the likelihood of the observed grades."""
    rng = np.random.default_rng(seed)
    common = np.bincount(np.concatenate(features), minlength=BUCKETS) >= min(LEAST_DOCUMENTS, len(features) // 2)
    features = [f[common[f]] for f in features]
    grades, y = np.unique(ratings, return_inverse=True)
    shares = np.array([(y > k).mean() for k in range(len(grades) - 1)])
    weights, thresholds = np.zeros(BUCKETS), np.log((1 - shares) / shares)
    seen, seen_t = np.full(BUCKETS, 1e-3), np.full(len(thresholds), 1e-3)
    bounds = lambda t: np.concatenate([[-np.inf], t, [np.inf]])
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
            x = np.concatenate([features[r] for r in rows])
            sizes = np.array([len(features[r]) for r in rows])
            score = _scores(weights, x, np.concatenate([[0], np.cumsum(sizes)]))
            # P(grade) = F(upper - score) - F(lower - score), F the logistic function
            upper, lower = (_sigmoid(bounds(thresholds)[y[rows] + k] - score) for k in (1, 0))
            p = np.maximum(upper - lower, 1e-9)
            du, dl = upper * (1 - upper) / p, lower * (1 - lower) / p
            du, dl = np.where(y[rows] == len(grades) - 1, 0, du), np.where(y[rows] == 0, 0, dl)
            touched, where = np.unique(x, return_inverse=True)
            g = np.bincount(where, np.repeat(du - dl, sizes)) / len(rows) + decay * weights[touched]
            seen[touched] += g * g
            weights[touched] -= 0.1 * g / np.sqrt(seen[touched])
            gt = np.array([dl[y[rows] == k + 1].sum() - du[y[rows] == k].sum() for k in range(len(thresholds))]) / len(rows)
            seen_t += gt * gt
            thresholds = np.maximum.accumulate(thresholds - 0.1 * gt / np.sqrt(seen_t))
    return OrdinalModel(grades, weights.astype(np.float32), thresholds)


def rating_sample(ratings: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """About ``SAMPLE`` rows of ``ratings`` at most, by the hash of their ids: few enough to be sent to where the texts are."""
    share = min(1.0, 0.9 * SAMPLE / max(ratings.count(), 1))
    return F.broadcast(ratings.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000)))


def fit_quality_model(rated: DataFrame, text_col: str = "text", rating_col: str = "rating") -> OrdinalModel | None:
    """A model that learned from at most ``SAMPLE`` rows; None if fewer than two ratings occur.

    Texts become features on the executors; the driver gets bucket numbers.
    """
    rated = rated.filter(F.col(rating_col).isNotNull() & F.col(text_col).isNotNull())
    rated = rated.select(F.xxhash64(text_col, rating_col).alias("h"), F.col(text_col).alias("text"), F.col(rating_col).cast("int").alias("rating"))
    n = rated.count()
    share = min(1.0, 0.9 * SAMPLE / max(n, 1))  # by hash, so that ranking isn't needed
    chosen = rated.filter(F.pmod("h", F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            features, at = hashed_features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.ListArray.from_arrays(at.astype(np.int32), features.astype(np.int32))], ["h", "rating", "features"])

    rows = chosen.mapInArrow(run, "h long, rating int, features array<int>").toArrow().sort_by("h")
    ratings = rows.column("rating").to_pylist()
    if len(set(ratings)) < 2:
        return None
    return train_ordinal([x.values.to_numpy() for x in rows.column("features")], ratings)


def grade_documents(docs: DataFrame, model: OrdinalModel | None, id_col: str = "doc_id", text_col: str = "text", *, wanted: int | None = None) -> DataFrame:
    """(doc_id, expected_grade, reach_probability, kept) for every row of ``docs``.

    ``reach_probability`` is the chance of a grade of at least ``wanted``, by
    default the highest, and ``kept`` says that it is 0.5 or more. A NULL text
    counts as empty. Without a model, nothing is known against a document:
    grade NULL, probability 1.
    """
    shared = send(docs.sparkSession, model)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = received(shared)
        for batch in text_blocks(batches):
            if model is None:
                expected, tail = pa.nulls(len(batch), pa.float64()), np.ones(len(batch))
            else:
                reach = model.reach(*hashed_features(batch.column(1))).astype(np.float64)
                expected = pa.array(model.grades[0] + reach @ np.diff(model.grades))
                k = len(model.grades) - 2 if wanted is None else int(np.searchsorted(model.grades, wanted)) - 1
                tail = reach[:, min(k, reach.shape[1] - 1)] if k >= 0 else np.ones(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), expected, pa.array(tail), pa.array(tail >= 0.5)], ["doc_id", "expected_grade", "reach_probability", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, expected_grade double, reach_probability double, kept boolean")
