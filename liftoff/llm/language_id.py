"""Language of a text, by a small convolutional network over its bytes.

The network is trained here, on a bounded sample of labelled texts: filters of
several widths slide over the bytes of a fixed-length window, each keeps its
strongest response, and a softmax layer turns those into probabilities. A
filter over one-hot bytes is a sum of table rows, so inference looks up rows
for pairs of bytes and never multiplies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.llm.common import text_blocks
from liftoff.llm.shingles import _text_bytes

#: Bytes of a window. Windows follow each other and cover the whole text.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled texts of each language that the network learns from, at most.
SAMPLE = 2_000
_STRATA = 50
#: What a text without letters gets.
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """``filters[w]``: (w, 256, FILTERS) weights; the softmax layer has ``weights`` and ``bias``."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> list[tuple[np.ndarray, np.ndarray | None]]:
        """For each width, the summed rows of its first two bytes by ``first * 256 + second``, and what follows."""
        out = []
        for width, f in self.filters.items():
            pairs = lambda a, b: (a[:, None] + b[None]).reshape(-1, FILTERS)
            out.append((pairs(f[0], f[1]), None if width == 2 else f[2] if width == 3 else pairs(f[2], f[3])))
        return out

    def log_odds(self, windows: np.ndarray, tables: list) -> np.ndarray:
        """A row of scores for each row of bytes; windows are padded with zero bytes, which all filters ignore."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        strongest = []
        for width, (first, rest) in zip(self.filters, tables, strict=True):
            n = windows.shape[1] - width + 1
            x = first[pairs[:, :n]]
            if width == 3:
                x += rest[windows[:, 2:]]
            elif width == 4:
                x += rest[pairs[:, 2:]]
            strongest.append(np.maximum(x.max(axis=1), 0))
        return np.concatenate(strongest, axis=1) @ self.weights + self.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(texts: list[bytes], labels: list[str], epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Fits a network by Adam on random pieces of the texts, short ones too."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    share = len(labels) / (len(languages) * np.bincount(target))  # rare languages weigh as much as common ones
    net = ByteNetwork(
        languages,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), dtype=np.float32),
    )
    params = [*net.filters.values(), net.weights, net.bias]
    for f in net.filters.values():
        f[:, 0] = 0
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step, size = 0, 64
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // size)):
            x = np.zeros((len(rows), WINDOW), dtype=np.uint8)
            for i, r in enumerate(rows):
                n = int(min(len(texts[r]), np.exp(rng.uniform(np.log(8), np.log(WINDOW)))))
                at = rng.integers(0, len(texts[r]) - n + 1)
                x[i, :n] = np.frombuffer(texts[r], np.uint8, n, at)
            grads = _gradients(net, x, target[rows], share[target[rows]])
            step += 1
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _gradients(net: ByteNetwork, x: np.ndarray, target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    n, hidden, where = len(x), [], []
    for width, f in net.filters.items():
        length = WINDOW - width + 1
        r = f[0][x[:, :length]]
        for k in range(1, width):
            r += f[k][x[:, k : k + length]]
        at = r.argmax(axis=1)
        where.append(at)
        hidden.append(np.take_along_axis(r, at[:, None], axis=1)[:, 0])
    h = np.concatenate(hidden, axis=1)
    active = np.maximum(h, 0)
    error = _softmax(active @ net.weights + net.bias)
    error[np.arange(n), target] -= 1
    error *= weight[:, None] / n
    back = (error @ net.weights.T) * (h > 0)
    grads = []
    for i, (width, f) in enumerate(net.filters.items()):
        g = np.zeros_like(f)
        part = back[:, i * FILTERS : (i + 1) * FILTERS]
        for k in range(width):
            np.add.at(g[k], (np.take_along_axis(x, where[i] + k, axis=1), np.arange(FILTERS)), part)
        g[:, 0] = 0
        grads.append(g)
    return [*grads, active.T @ error, error.sum(axis=0)]


def fit_language_network(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """A network that learned from at most ``SAMPLE`` rows of each language; None without labelled letters.

    The texts with the smallest hashes are taken, spread over ``_STRATA`` groups
    so that no task ranks all rows of a language. Training draws pieces from all
    of each text. Repeated rows count once.
    """
    letters = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    letters = letters.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col, lang_col).alias("h"))
    place = F.row_number().over(Window.partitionBy("lang", F.pmod("h", F.lit(_STRATA))).orderBy("h"))
    chosen = letters.select("lang", "h").distinct().withColumn("place", place).filter(F.col("place") <= SAMPLE // _STRATA).select("h")
    sample = letters.join(F.broadcast(chosen), "h").groupBy("h").agg(F.first("lang").alias("lang"), F.first("text").alias("text"))
    rows = sorted((r.lang, r.text.encode()) for r in sample.select("lang", "text").toLocalIterator())
    return train_network([t for _, t in rows], [lang for lang, _ in rows]) if rows else None


def _predicted(network: ByteNetwork | None, tables: list | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    lettered = np.array([any(map(str.isalpha, t)) for t in texts.to_pylist()], dtype=bool)
    names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
    if network and lettered.any():
        p = _text_probabilities(network, tables, texts.filter(pa.array(lettered)))
        names[lettered] = np.array(network.languages, dtype=object)[p.argmax(axis=1)]
        scores[lettered] = np.clip(p.max(axis=1), 0, 1)
    return names, scores


def predict_language(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``.

    ``score`` is the mean probability of the language over the windows of the
    whole text, by their bytes. A text that is NULL or has no letter gets
    ``und`` and 0, and so does every text if there is no network.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pair_tables() if network else None
        for batch in text_blocks(batches):
            names, scores = _predicted(network, tables, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def drop_undetermined(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text", *, least_score: float = 0.0) -> DataFrame:
    """``docs`` without the rows whose language ``predict_language`` can't tell, or tells with less than ``least_score``.

    Without a network nothing can be told apart, and all rows stay.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pair_tables()
        for batch in text_blocks(batches, at):
            names, scores = _predicted(network, tables, batch.column(at))
            yield batch.filter(pa.array((names != UNDETERMINED) & (scores >= least_score)))

    return docs.mapInArrow(run, docs.schema) if network else docs


def _text_probabilities(net: ByteNetwork, tables: list, texts: pa.Array) -> np.ndarray:
    """A row for each text, none of them empty."""
    data, offsets = _text_bytes(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), counts)
    begins = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW + offsets[:-1][owner]
    sizes = np.minimum(WINDOW, offsets[1:][owner] - begins)
    data = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    place = np.arange(WINDOW)
    p = np.empty((len(owner), len(net.languages)), dtype=np.float64)
    for i in range(0, len(owner), 64):
        part = slice(i, i + 64)
        windows = np.where(place < sizes[part, None], data[begins[part, None] + place], 0).astype(np.uint8)
        p[part] = _softmax(net.log_odds(windows, tables))
    total = np.add.reduceat(p * sizes[:, None], np.cumsum(counts) - counts, axis=0)
    return total / lengths[:, None]


def identify_language(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Trains on the labelled rows of ``learn_from`` (text, lang) and predicts all ``docs`` (doc_id, text)."""
    return predict_language(docs, fit_language_network(learn_from))
