"""Exact and near duplicates against direct comparisons of small rows."""

import hashlib
import itertools
import random
import re

import pytest

from liftoff.llm import exact_duplicates as exact
from liftoff.llm import near_duplicates
from liftoff.llm.components import connected_components
from liftoff.llm.exact_duplicates import drop_exact_duplicates
from liftoff.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates

SCHEMA = "doc_id long, text string"


def varied_texts():
    """Made-up word sequences: chains of edited copies, equal texts in other spacing, odd and empty ones."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = [None, "", " \n\t", "one", "One", "two words", "x" * 20_000, "a b c d e", "A b c\td  e", "one\u00a0word two three four"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(base))
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = rng.choice(words)
    return texts


def direct_components(texts, words):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    return [(i, len(s), r, r == i) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_match_direct_comparison(spark, words):
    texts = varied_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = sorted(map(tuple, mark_near_duplicates(docs, words=words).collect()))
    assert found == direct_components(texts, words)


def test_dense_regions_are_split_and_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION", 8)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    assert {r.component_id for r in mark_near_duplicates(docs).collect()} == {0}


def test_any_two_that_share_a_prefix_meet_in_dense_regions(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION", 32)
    common = [f"w{i}" for i in range(300)]
    texts = [" ".join([*common, *(f"own{k}x{i}" for i in range(60))]) for k in range(200)]
    signed = near_duplicates._with_signatures(spark.createDataFrame(list(enumerate(texts)), SCHEMA), 5)
    regions = {}
    for r in near_duplicates._regions(signed).collect():
        regions.setdefault(r.region, set()).add(r.doc_id)
    met = {pair for x in regions.values() for pair in itertools.combinations(sorted(x), 2)}
    groups = {r.doc_id: r.groups[: near_duplicates.TREES] for r in signed.collect()}
    alike = {(i, j) for i, j in itertools.combinations(range(200), 2) if any(x == y for x, y in zip(groups[i], groups[j], strict=True))}
    assert alike <= met and len(alike) > 10_000
    assert max(map(len, regions.values())) < 64


def test_false_partners_do_not_crowd_out_links(spark):
    """Made-up texts that are all 0.79 alike by their common words; every two neighbours by id are 0.81 alike."""
    common = [f"w{i}" for i in range(1000)]
    text = lambda k: " ".join([*common, *(f"pair{k // 2}x{i}" for i in range(13)), *(f"own{k}x{i}" for i in range(118))])
    docs = spark.createDataFrame([(k, text(k)) for k in range(600)], SCHEMA)
    assert {r.doc_id: r.component_id for r in mark_near_duplicates(docs).collect()} == {k: k - k % 2 for k in range(600)}


def test_dropping_near_duplicates_keeps_columns_and_empty_tables(spark):
    rows = [(2, "a b c d e f", "x"), (1, "a b c d e f", "y"), (3, None, None), (None, "other words than those before it", "z")]
    docs = spark.createDataFrame(rows, SCHEMA + ", component_id string")
    assert {r.component_id for r in drop_near_duplicates(docs).collect()} == {"y", None, "z"}
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 40)] + [(100 + rng.randint(0, 9), 200 + i) for i in range(30)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert all(found[i] == 0 for i in range(1, 41))
    assert all(found[b] == min(x for x, y in links if y == b) for _, b in links[40:-1])


def direct_groups(texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    return sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)


@pytest.mark.parametrize("table_bytes", [exact.TABLE_BYTES, 5_000])
def test_exact_duplicates_match_direct_grouping(spark, monkeypatch, table_bytes):
    monkeypatch.setattr(exact, "TABLE_BYTES", table_bytes)  # a small table spills several times over
    texts = varied_texts() * 3
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(4)
    assert sorted(map(tuple, exact.mark_exact_duplicates(docs).collect())) == direct_groups(texts)


def test_dropping_exact_duplicates_keeps_one_whole_row(spark):
    rows = [(1, "t", "old"), (5, "t", "new"), (5, "t", "new"), (None, "t", "none"), (2, None, "null"), (3, "", "empty")]
    docs = spark.createDataFrame(rows, SCHEMA + ", _note string")
    assert sorted(map(tuple, exact.drop_exact_duplicates(docs).collect())) == [(3, "", "empty"), (5, "t", "new")]
    assert exact.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_added_columns_clash_with_none(spark):
    rows = spark.createDataFrame([(1, "a", "x", 5), (2, "a", "y", 6), (3, None, "z", 7)], "doc_id long, text string, _digest string, _copies int")
    kept = drop_exact_duplicates(rows)
    assert kept.columns == rows.columns and {tuple(r) for r in kept.collect()} == {(2, "a", "y", 6), (3, None, "z", 7)}
