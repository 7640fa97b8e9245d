"""License notices, benchmark passages and URL rules against direct searches."""

import random
import re
from collections import Counter

from liftoff.llm.decontamination import drop_contaminated, find_benchmark_passages
from liftoff.llm.license_scan import NOTICES, PASSAGES, scan_licenses
from liftoff.llm.url_filter import judge_urls, mine_url_rules


def shingles(text, n=5):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return [tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []


def made_up_words(rng, n):
    return ["".join(rng.choice("abcdef") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def test_benchmark_passages_match_a_search_of_all_windows(spark):
    rng = random.Random(3)
    items = [" ".join(made_up_words(rng, rng.randint(3, 60))) for _ in range(30)] + ["go go go go go go go", None, ""]
    docs = [None, "", "go " * 300, items[0], items[1].upper() + "!"]
    for _ in range(150):
        passage = rng.choice(items[:30]).split()
        for _ in range(rng.randint(0, 2)):
            passage[rng.choice([0, -1, rng.randrange(len(passage))])] = "changed"
        docs.append(" ".join([*made_up_words(rng, rng.randint(0, 80)), *passage, *made_up_words(rng, rng.randint(0, 80))]))
    expected = set()
    for i, doc in enumerate(docs):
        own = shingles(doc)
        for j, item in enumerate(map(shingles, items)):
            for k in range(max(1, len(own) - len(item) + 1) if own and item else 0):
                a, b = Counter(own[k : k + len(item)]), Counter(item)
                if 100 * sum((a & b).values()) >= 80 * sum((a | b).values()):
                    expected.add((i, j))
    documents = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_benchmark_passages(documents, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) > 40
    kept = {r.doc_id for r in drop_contaminated(documents, benchmark).collect()}
    assert kept == set(range(len(docs))) - {i for i, _ in expected}
    assert find_benchmark_passages(documents, benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(documents.limit(0), benchmark).count() == 0


def test_licenses_match_a_direct_search(spark):
    rng = random.Random(6)
    docs = [None, "", "MIT License", "released under\nthe mit LICENSE", *NOTICES.values()]
    for _ in range(80):
        notice = rng.choice([*NOTICES.values()]).split()
        if rng.random() < 0.3:
            notice[rng.choice([0, -1])] = "changed"
        docs.append(" ".join([*made_up_words(rng, rng.randint(0, 90)), *notice, *made_up_words(rng, rng.randint(0, 90))]))
    expected = {
        (i, name)
        for i, doc in enumerate(docs)
        for name, notice in NOTICES.items()
        for n in [min(5, len(notice.split()))]
        if 100 * len(set(shingles(doc, n)) & set(shingles(notice, n))) >= 80 * len(set(shingles(notice, n)))
    }
    assert sum(name == "All-Rights-Reserved" for _, name in expected) > 1
    documents = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    templates = spark.createDataFrame([*NOTICES.items()], "license string, text string")
    assert {(r.doc_id, r.license) for r in scan_licenses(documents, templates).collect()} == expected
    assert scan_licenses(documents.limit(0), templates).count() == 0


def test_license_texts_and_headers_are_found_among_other_text(spark):
    gpl = (
        "/* Copyright (C) 2020 Someone. This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version. */ int main"
    )
    mit = "Tool 1.0\n\nCopyright 2021 Someone\n\n" + PASSAGES[0][1].replace(" ", "\n", 9) + ", and to permit persons to whom it is furnished to do so"
    apache = "# " + PASSAGES[1][1].replace("License.", "License.\n#") + "\n# Unless required by applicable law or agreed to in writing"
    docs = {1: gpl, 2: gpl.replace("version 3", "version 2"), 3: gpl.replace("GNU General", "GNU Lesser General"), 4: mit, 5: apache, 6: "the license of this program is free"}
    documents = spark.createDataFrame([*docs.items(), (4, mit)], "doc_id long, text string")
    templates = spark.createDataFrame([*NOTICES.items(), *PASSAGES, PASSAGES[0], ("Empty", ""), (None, None)], "license string, text string")
    found = scan_licenses(documents, templates).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "GPL-3.0"), (2, "GPL-2.0"), (3, "LGPL-3.0"), (4, "MIT"), (5, "Apache-2.0")]
    assert {r.doc_id: r.containment for r in found}[4] == 1.0


def test_rules_from_chance_labels_are_refused(spark):
    """Made up: one host in fifty is bad; the same labels, shuffled, give no rule."""
    rng = random.Random(4)
    urls = [f"http://h{i % 50}.example.com/{rng.choice('abcdef')}/{rng.choice('uvwxyz')}" for i in range(3000)]
    bad = [i % 50 == 7 or rng.random() < 0.2 for i in range(3000)]
    rules = lambda labels: [r.tokens for r in mine_url_rules(spark.createDataFrame([*zip(urls, labels)], "url string, bad boolean")).collect()]
    assert rules(bad) == [["host:h7"]]
    rng.shuffle(bad)
    assert rules(bad) == []
    assert mine_url_rules(spark.createDataFrame([], "url string, bad boolean")).count() == 0


def test_url_verdicts(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    # Made up: on casino hosts, only bonus pages are labelled bad.
    labelled = [(f"http://{h}.example.com/{p}/{i}", h == "casino" and p == "bonus") for h in ("casino", "news") for p in ("bonus", "help") for i in range(20)]
    mined = mine_url_rules(spark.createDataFrame([*labelled, (None, True), ("x", None)], "url string, bad boolean"), support=0.01)
    assert [r.tokens for r in mined.collect()] == [["host:casino", "path:bonus"]]
    urls = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", "allow"), "http://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"), "http://anet/": ("anet", "/", None, "allow"), "a://b://c/d": ("b:", "//c/d", None, "allow"),
        "https://casino.example.com/bonus/99?a=1": ("casino.example.com", "/bonus/99", None, "block"), "https://casino.example.com/help/9": ("casino.example.com", "/help/9", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *urls])], "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules, mined).collect()}
    assert found == dict(enumerate([*urls.values()] * 2))
    assert judge_urls(pages.limit(0), rules, mined.limit(0)).count() == 0


def test_url_rules_can_have_digits(spark):
    # Made-up hosts and labels.
    labelled = [(f"http://{h}.example.com/{i}?id{i % 2}=1", h == "casino777") for h in ("casino777", "news24") for i in range(20)]
    mined = mine_url_rules(spark.createDataFrame(labelled, "url string, bad boolean"), support=0.01)
    assert [r.tokens for r in mined.collect()] == [["host:casino777"]]
