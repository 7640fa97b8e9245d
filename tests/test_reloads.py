"""Loads into a warehouse that already has one, and a merge that stops half way."""

import os

import pytest
from pyspark.sql import functions as F

from liftoff.functions.convert import text_to_float, text_to_int
from liftoff.plans.load import REJECTED_RECORDS, full_load
from liftoff.plans.views import VIEWS
from liftoff.session import fresh_dir
from liftoff.sources.feed import read_feed, read_page_log
from liftoff.sources.warehouse import Warehouse


def test_reload_leaves_no_rejections_and_a_refused_one_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    feed, log = read_feed(spark, folder), read_page_log(spark, folder)
    wh = Warehouse(spark, fresh_dir(spark, "reload"))
    full_load(feed, log, wh, on_error="reject_row")
    assert wh.exists(REJECTED_RECORDS)
    full_load(feed, log, wh)
    assert not wh.exists(REJECTED_RECORDS)
    before = {v: sorted(map(str, wh.table(v).collect())) for v in [*VIEWS, "launch"]}
    broken = feed.withColumn("rocket", F.when(F.col("pos") != 0, F.col("rocket")))  # made up: records without a rocket
    with pytest.raises(ValueError):
        full_load(broken, log, wh, on_error="fail")
    assert before == {v: sorted(map(str, wh.table(v).collect())) for v in before}


def test_numbers_with_line_ends_or_out_of_range_are_not_converted(spark):
    texts = spark.createDataFrame([("5",), ("5\n",), ("1e400",), ("99999999999",)], "t string")
    found = texts.select(text_to_int(F.col("t")), text_to_float(F.col("t"))).collect()
    assert [r[0] for r in found] == [5, None, None, None]
    assert [r[1] for r in found][:3] == [5.0, None, None]
