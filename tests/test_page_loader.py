"""The micro-batch page loader equals a full load under any arrival order.

Batches are merged directly (the streaming source only decides their
order); each order below is harder than landings arriving in time order.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from liftoff.operators.flatten import flatten_records
from liftoff.plans.feed_plan import FeedPlan
from liftoff.plans.load import COUNTER_HISTORY, SITE_GROUP, merge_counter_history
from liftoff.schema import DIMENSIONS, LAUNCH
from liftoff.session import fresh_dir
from liftoff.sources.warehouse import Warehouse
from tests.fixtures import feed_frame, record, worked_pages


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _batches(feed, order, size):
    """Feed rows cut into batches of ``size`` landings, taken in ``order``."""
    landings = feed.select("page_no", "landed_at").distinct()
    rank = F.row_number().over(Window.orderBy(*[F.expr(o) for o in order]))
    numbered = landings.withColumn("_b", F.floor((rank - 1) / size))
    rows = feed.join(numbered, ["page_no", "landed_at"])
    count = numbered.agg(F.max("_b")).first()[0] + 1
    return [rows.where(F.col("_b") == b).drop("_b") for b in range(count)]


def _check_equals_full_load(loader, feed):
    full = FeedPlan(feed).star
    for spec in DIMENSIONS:
        same(loader.table(spec.name), full.table(spec.name))
    drop = ["launch_id", "last_updated_db"]
    launch = loader.table(LAUNCH.name)
    same(launch.drop(*drop), full.launch.drop(*drop))
    assert launch.select("launch_id").distinct().count() == launch.count()
    assert launch.where(F.col("launch_id").isNull()).count() == 0


class Stopped(Exception):
    pass


class StoppingWarehouse(Warehouse):
    """Raises instead of the write that ``writes_left`` counts down to."""

    writes_left = None

    def _count(self):
        if self.writes_left == 0:
            raise Stopped
        if self.writes_left is not None:
            self.writes_left -= 1

    def append(self, *args, **kw):
        self._count()
        super().append(*args, **kw)

    def overwrite_partitions(self, *args, **kw):
        self._count()
        super().overwrite_partitions(*args, **kw)


def _stop_before_each_write(wh, merge):
    """Runs ``merge`` again and again, each time stopped one write later, until it gets through."""
    for writes in range(100):
        wh.writes_left = writes
        try:
            merge()
        except Stopped:
            continue
        wh.writes_left = None
        return writes
    raise AssertionError("never got through")


def _small_feed(spark):
    pages = worked_pages()
    pages[2].append(record("L8", 1, "Alpha", None, 102, 4, "IND", 1, 3, "2022-01-01T00:00:00Z"))
    return feed_frame(spark, pages)


def test_partitioned_tables_get_one_file_per_block(spark):
    rows = spark.range(0, 4000, numPartitions=16).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(20)))
    wh = Warehouse(spark, fresh_dir(spark, "files"))
    wh.replace("whole", rows, partition_by=("block",))
    wh.overwrite_partitions("by_block", rows, "block", list(range(20)))
    for table in ("whole", "by_block"):
        assert len(wh.table(table).inputFiles()) == 20


def test_blocks_change_side_by_side_from_their_own_rows(spark):
    wh, mode = Warehouse(spark, fresh_dir(spark, "blocks")), "spark.sql.sources.partitionOverwriteMode"
    names, before = [f"t{i}" for i in range(6)], spark.conf.get(mode)
    spark.conf.set(mode, "static")
    try:
        rows = spark.range(100).selectExpr("id", "id % 4 AS block")
        wh.at_once(*[lambda t=t: wh.overwrite_partitions(t, rows, "block", [0, 1, 2, 3]) for t in names])
        grown = lambda t: wh.table(t).where("block = 1").selectExpr("id + 1000 AS id", "block")
        wh.at_once(*[lambda t=t: wh.overwrite_partitions(t, grown(t), "block", [1, 2]) for t in names])
        assert spark.conf.get(mode).lower() == "static"
    finally:
        spark.conf.set(mode, before)
    wanted = sorted(i + 1000 * (i % 4 == 1) for i in range(100) if i % 4 != 2)
    assert all(sorted(r.id for r in wh.table(t).collect()) == wanted for t in names)
