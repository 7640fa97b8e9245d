"""Physical plans: no Python evaluation, no single-partition step over records."""

import re

import pytest
from pyspark.sql import functions as F

from liftoff.operators.flatten import stage_for_load
from liftoff.operators.keys import dense_ids
from liftoff.operators.star import dimension
from liftoff.plans import analytics as A
from liftoff.plans import jobs
from liftoff.plans.feed_plan import FeedPlan
from liftoff.schema import DIMENSIONS
from liftoff.session import fresh_dir, setting
from liftoff.sources.archive import landed_pages, latest_records, raw_page_archive
from liftoff.sources.feed import read_feed, read_page_log
from liftoff.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="simple")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def plan(spark, data_root):
    return FeedPlan(read_feed(spark, f"{data_root}/sf0.001"))


def test_staging_shuffles_once_by_page(plan, capsys):
    text = plan_text(stage_for_load(plan.flat), capsys)
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)", text)
    assert len(exchanges) == 1 and exchanges[0][0] == "hashpartitioning"
    assert exchanges[0][1].startswith("page_no")


def test_a_full_load_brings_pages_together_once(spark, data_root, plan, capsys):
    log = read_page_log(spark, f"{data_root}/sf0.001")
    first = log.agg(F.min("page_no")).first()[0]
    log = log.where(F.col("page_no") > first)  # a page that the log lacks loads, but isn't archived
    landed = landed_pages(plan.feed, log)
    assert plan_text(landed, capsys).count("Exchange") == 1
    wh = Warehouse(spark, fresh_dir(spark, "landed"))
    wh.replace("landed", landed)
    stored = wh.stored_rows("landed")
    records, expected = latest_records(stored), stage_for_load(plan.flat)
    assert "Exchange" not in plan_text(records, capsys)
    assert_same_rows(records.select(*expected.columns).collect(), expected.collect())
    archive = raw_page_archive(plan.feed, log)
    assert_same_rows(wh.table("landed").select(*archive.columns).collect(), archive.collect())


def test_landings_are_shuffled_compressed_however_their_rows_lie(spark, data_root, plan, capsys):
    log = read_page_log(spark, f"{data_root}/sf0.001")
    scattered = plan.feed.union(plan.feed).repartition(3, "pos").sortWithinPartitions("id")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        landed = landed_pages(scattered, log)
        archive = raw_page_archive(plan.feed, log)
        assert_same_rows(landed.where("not withheld").select(*archive.columns).collect(), archive.collect())
    shuffled = plan_text(landed_pages(plan.feed, log), capsys).split("Exchange")[1]
    assert "packed" in shuffled and "MapInArrow" in shuffled


def test_dimensions_limit_before_the_shuffle(plan, capsys):
    for spec in DIMENSIONS:
        text = plan_text(dimension(plan.kept, spec), capsys)
        assert "WindowGroupLimit" in text and "Partial" in text
        assert "SinglePartition" not in text


def test_dense_ids_single_partition_only_over_blocks(plan, capsys):
    lines = plan_text(dense_ids(plan.kept, "launch_id"), capsys).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "_block" in lines[i + 1]


@pytest.mark.parametrize(
    "report",
    [
        lambda s: A.successful_launches_per_year(s.launch),
        lambda s: A.leading_country_per_year(s.launch, s.location),
        lambda s: A.success_percentage_per_year(s.launch, s.status),
        lambda s: A.rocket_family_stats(s.launch, s.rocket),
        lambda s: A.busiest_spaceports(s.launch, s.location),
    ],
)
def test_reports_aggregate_before_joining(plan, capsys, report):
    text = plan_text(report(plan.star), capsys)
    assert "partial_" in text
    assert "PythonUDF" not in text and "EvalPython" not in text


@pytest.mark.parametrize(
    "name",
    [
        "flatten_launch_records",
        "launch_fact",
        "latest_launch_version",
        "net_slip_tracking",
        "launch_cadence_per_location",
        "dimension_conflicts",
        "page_accounting",
        "late_landing_report",
    ],
)
def test_no_python_evaluation(spark, data_root, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text
