"""Counts of overtaking pages against a comparison of all pairs."""

import random
from datetime import datetime, timedelta

from liftoff.operators.pages import late_pages


def test_counts_equal_all_pairs_over_many_chunks(spark):
    # Made-up landings, out of order, several at the same second.
    draw = random.Random(5)
    start = datetime(2023, 12, 31, 22, 0, 0)
    at = {page: start + timedelta(seconds=20 * draw.randrange(page // 2 + 150)) for page in draw.sample(range(700), 300)}
    log = spark.createDataFrame([(p, t, 200) for p, t in at.items()], "page_no long, landed_at timestamp_ntz, http_status int")
    wanted = {p: sum(q > p and at[q] < at[p] for q in at) for p in at}
    found = {r.page_no: r.overtaken_by for r in late_pages(log, chunk=16).collect()}
    assert found == {p: n for p, n in wanted.items() if n}


def test_no_landings(spark):
    assert late_pages(spark.createDataFrame([], "page_no long, landed_at timestamp_ntz, http_status int")).collect() == []
