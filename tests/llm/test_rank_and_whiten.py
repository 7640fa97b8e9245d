"""Whitening, ranked search and quality rules against plain computations over small made-up rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from liftoff.llm.lexical_search import search, terms
from liftoff.llm.quality_rules import apply_quality_rules, judge_texts, measure_texts
from liftoff.llm.whitening import Spectrum, fit_whitening, identity_error, rank_one_update, usable_vectors, whiten


@pytest.mark.parametrize("kind", ["spread", "equal values", "untouched", "zero"])
def test_rank_one_update_equals_a_full_decomposition(kind):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    values = {"spread": np.sort(rng.exponential(size=12)) * 10.0 ** np.arange(-6, 6), "equal values": np.repeat([0.0, 2.0, 5.0], 4)}.get(kind, np.arange(12.0))
    vector = np.zeros(12) if kind == "zero" else basis[:, 3] * 2 if kind == "untouched" else rng.normal(size=12)
    new, vectors = rank_one_update(values, basis, vector)
    full = basis @ np.diag(values) @ basis.T + np.outer(vector, vector)
    assert np.allclose(new, np.linalg.eigvalsh(full), rtol=1e-10, atol=1e-10 * new[-1])
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    assert np.allclose(vectors @ np.diag(new) @ vectors.T, full, atol=1e-11 * new[-1])


def test_spectra_combine_to_that_of_all_vectors():
    x = np.random.default_rng(4).integers(-500, 500, size=(90, 7)) @ np.diag([1, 1, 3, 9, 0, 20, 2]) + 100_000
    whole, a, b = (Spectrum.empty(7) for _ in range(3))
    a.absorb_vectors(x[:1])
    a.absorb_vectors(x[1:30])
    b.absorb_vectors(x[30:])
    for part in (a, b):
        whole.absorb_spectrum(part.n, part.sums, part.mean, part.values, part.basis)
    centred = x - x.mean(axis=0)
    assert whole.n == 90 and (whole.sums == x.sum(axis=0)).all()
    assert np.allclose(whole.basis @ np.diag(whole.values) @ whole.basis.T, centred.T @ centred, rtol=1e-9, atol=1e-3)


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 300).astype(int) + 100_000
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(x)] + [(1000, None, None), (1001, [1, None, 1, 1, 1, 1], ""), (1002, [7], "short"), (1003, [], "")]
    table = spark.createDataFrame(rows, "id long, x array<long>, whitened_by string").repartition(5)
    kept = usable_vectors(table, "x")
    model = fit_whitening(kept, "x")
    assert model.n == 400 and model.sums == x.sum(axis=0).tolist()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, values[::-1], rtol=1e-12)
    found = whiten(kept, "x", model, 4)
    assert found.columns == ["id", "x", "whitened_by", "whitened"]
    got = {r.id: r.whitened for r in found.collect()}
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([got[i] for i in range(400)]), np.abs(want), atol=1e-9)
    assert identity_error(found, 4) < 1e-9


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    none = spark.createDataFrame([(1, None)], "id long, x array<long>")
    assert fit_whitening(usable_vectors(none, "x"), "x") is None
    same = spark.createDataFrame([(1, [3, 4]), (1, [3, 4])], "id long, x array<long>")
    assert [r.whitened for r in whiten(same, "x", fit_whitening(same, "x"), 8).collect()] == [[], []]


def ranked_plainly(docs, queries, k):
    counts = {i: Counter(terms(t or "")) for i, t in docs}
    filled = {i: c for i, c in counts.items() if c}
    n_docs, total = len(filled), sum(sum(c.values()) for c in filled.values())
    df = Counter(t for c in filled.values() for t in c)
    for item, text in queries:
        scores = defaultdict(int)
        for t in terms(text or ""):
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            for i, c in filled.items():
                if t in c:
                    m = 75 + 25 * sum(c.values()) * n_docs // total
                    scores[i] += w * (10**9 * c[t] // (1000 * c[t] + 12 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        yield from ((item, place, i, -s) for place, (s, i) in enumerate(best, 1))


def test_search_equals_scoring_every_document(spark):
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "x9", "A-b"]
    share = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=share / share.sum()))
    docs = [(i, text(rng.integers(1, 40))) for i in range(700)]
    docs += [(i + 1000, docs[i][1]) for i in range(100)]  # ties
    docs += [(5000, None), (5001, ""), (5002, "..."), (5003, text(30_000))]
    queries = [(i, text(8)) for i in range(12)] + [(20, None), (21, "absent"), (22, "w1 W1 w1"), (None, "x9")]
    table = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, score long").repartition(3)
    asked = spark.createDataFrame(queries + queries[:3], "item_id long, text string")
    found = {(r.item_id, r["rank"], r.doc_id, r.score) for r in search(table, asked, 10).collect()}
    assert found == set(ranked_plainly(docs, queries, 10))


def test_search_in_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "item_id long, text string"
    assert search(docs, spark.createDataFrame([], none)).count() == 0
    assert search(docs.limit(0), spark.createDataFrame([(1, "a")], none)).count() == 0


def counted_plainly(text):
    words = text.replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    echo = sum(a == b for a, b in zip(words, words[1:]))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines), len(lines) - len(set(lines)), len(repeated), echo


def test_measures_equal_plain_counts(spark):
    rng = np.random.default_rng(7)
    texts = ["", " \n\t", "one", "a b\na b\n\n a b", "é ü x\x1cy  #*|", "a b c d e f g h " * 3, "x " * 40, None]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "d|", "é ", "\x0b"], rng.integers(5, 400))) for _ in range(40)]
    texts += ["long words repeat in here, and others do not " * 20_000]
    docs = spark.createDataFrame([(i, t, "n_words") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r[0]: tuple(r[2:]) for r in measure_texts(docs, groups=("source",)).collect()}
    assert got == {i: counted_plainly(t or "") for i, t in enumerate(texts)}


def test_limits_follow_language_and_source(spark):
    """Words of 30 letters are usual in one source and odd in the other; both hold texts full of signs."""
    rng = np.random.default_rng(8)
    def text(length, sign=""):
        return " ".join("".join(rng.choice([*"abcdefgh"], length)) + sign for _ in range(40))
    rows = [(i, text(30 if i % 2 else 5), None, f"s{i % 2}") for i in range(600)]
    rows += [(1000, text(30), None, "s0"), (1001, text(30), None, "s1"), (1002, text(5, "$$$"), None, "s0"), (1003, "too short", None, None), (1003, None, "xx", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert [i for i, r in found.items() if not r.kept] == [1000, 1002, 1003]
    assert found[1000].odd_figures == ["word_length"] and found[1002].odd_figures[-1] == "symbol_share"
    assert found[1003].base_failed and apply_quality_rules(docs).count() == len(rows)
    assert judge_texts(measure_texts(docs.limit(0))).count() == 0
