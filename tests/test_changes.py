"""Changes of a warehouse: all or nothing, file by file, and compact afterwards."""

import re

import pytest
from pyspark.sql import functions as F

from liftoff.operators.flatten import flatten_records
from liftoff.operators.integrity import foreign_key_check
from liftoff.plans import jobs
from liftoff.plans import load as L
from liftoff.plans.feed_plan import FeedPlan
from liftoff.plans.views import VIEWS
from liftoff.schema import DIMENSIONS, LAUNCH, TABLES
from liftoff.sources.feed import read_feed, read_page_log
from liftoff.sources.warehouse import MOST_FILES, SMALL_FILE_BYTES, Change, segments_to_merge
from liftoff.streaming.reports import THROUGHPUT, HourlyLandingsSink

from .fixtures import feed_frame, worked_pages


class Stopped(Exception):
    pass


@pytest.fixture
def stop(monkeypatch):
    """Runs a step again and again, stopping it before its first, second, ... write, until it gets through."""
    write, left = Change._write, []

    def counted(self, *args, **kw):
        if left and left.pop() == "stop":
            raise Stopped
        return write(self, *args, **kw)

    monkeypatch.setattr(Change, "_write", counted)

    def run(step, check):
        for writes in range(50):
            left[:] = ["stop", *[""] * writes]
            try:
                step()
            except Stopped:
                check()
                continue
            left.clear()
            return writes
        raise AssertionError("never got through")

    return run


def page_log(spark, feed):
    """Made up: a log in which every landing of ``feed`` succeeded."""
    log = feed.select("page_no", "landed_at").distinct()
    texts = {c: F.lit("x") for c in ("file_name", "request_url", "next")}
    return log.withColumns({**texts, "http_status": F.lit(200), "count": F.lit(9).cast("long")}).select(
        "page_no", "file_name", "request_url", "landed_at", "http_status", "count", "next"
    )


def everything(wh):
    return {t: sorted(map(str, wh.table(t).collect())) for t in [*[t.name for t in TABLES], *VIEWS, L.REJECTED_PAGES, L.ARCHIVE, L.AUDIT]}


def test_stopped_loads_leave_the_old_tables(spark, stop):
    feed = feed_frame(spark, worked_pages())
    log = page_log(spark, feed)
    wh = jobs.new_warehouse(spark)
    L.full_load(feed.where("page_no < 1"), log.where("page_no < 1"), wh)
    old = everything(wh)
    unchanged = lambda: (everything(wh) == old) or pytest.fail("a stopped load changed something")
    assert stop(lambda: L.append_load(feed.where("page_no = 1"), log.where("page_no = 1"), wh), unchanged) > 8
    old = everything(wh)
    assert stop(lambda: L.full_load(feed, log, wh), unchanged) > 8
    full = FeedPlan(feed).star
    for t in DIMENSIONS:
        assert sorted(map(str, full.table(t.name).collect())) == everything(wh)[t.name]
    with pytest.raises(Stopped):
        L.full_load(feed, log, wh, before_step=lambda step: stop_at(step, "views"))


def stop_at(step, last):
    if step == last:
        raise Stopped


def test_stopped_hourly_report_keeps_its_hours(spark, stop):
    wh = jobs.new_warehouse(spark)
    sink, hours = HourlyLandingsSink(wh), "window_start int, landings long"
    sink.merge(spark.createDataFrame([(1, 5), (2, 7)], hours), 0)
    before = lambda: {r[0]: r[1] for r in wh.table(THROUGHPUT).collect()}
    stop(lambda: sink.merge(spark.createDataFrame([(2, 8), (3, 1)], hours), 1), lambda: before() == {1: 5, 2: 7} or pytest.fail("hours lost"))
    assert before() == {1: 5, 2: 8, 3: 1}


def test_a_second_writer_is_refused(spark):
    wh = jobs.new_warehouse(spark)
    with pytest.raises(RuntimeError):
        with wh.change() as change:
            change.append("t", spark.range(3))
            wh.append("t", spark.range(5))
    assert wh.table("t").count() == 5


def test_deletion_rewrites_only_files_with_deleted_rows(spark):
    """Worked by hand: mission 10 flew on launches 1 and 4; nothing else may move."""
    feed = feed_frame(spark, worked_pages())
    wh = jobs.new_warehouse(spark)
    L.full_load(feed, page_log(spark, feed), wh)
    with wh.change() as change:  # a file for each launch
        change.replace(LAUNCH.name, change.table(LAUNCH.name).repartitionByRange(9, "launch_id"), LAUNCH)
    files = lambda t: {r[0] for r in wh.spark.table(wh.rows_name(t)).where(F.col("segment").isin([s["id"] for s in wh.contents()["tables"][t]])).select("_metadata.file_name").distinct().collect()}
    before, names = {r.launch_id: r for r in wh.table(LAUNCH.name).collect()}, files(LAUNCH.name)
    L.delete_dimension_rows(wh, spark.createDataFrame([("mission", 10), ("mission", 999)], "entity string, entity_id int"))
    after = {r.launch_id: r for r in wh.table(LAUNCH.name).collect()}
    changed = [i for i in before if before[i] != after[i]]
    assert sorted(changed) == [1, 4] and all(after[i].mission_id is None for i in changed)
    assert sorted(r.mission_id for r in wh.table("mission").collect()) == [11, 12, 13]
    hidden = {f for s in wh.contents()["tables"][LAUNCH.name] for f in s["hidden"]}
    assert len(hidden) <= 2 and names - hidden <= files(LAUNCH.name)
    with wh.change() as change:
        change.compact(LAUNCH.name, LAUNCH.key)
    assert {r.launch_id: r for r in wh.table(LAUNCH.name).collect()} == after


def test_few_deleted_keys_are_sent_to_the_rows(spark, monkeypatch, capsys):
    wh = jobs.new_warehouse(spark)
    wh.replace("mission", spark.range(5).select(F.col("id").cast("int").alias("mission_id")))
    for_all = lambda self, table, key, keys, update: update(wh.table("mission").withColumnRenamed("mission_id", key)).explain()
    monkeypatch.setattr(Change, "update_rows", for_all)
    gone = spark.createDataFrame([("mission", 1)], "entity string, entity_id int").checkpoint(eager=True)
    capsys.readouterr()
    L.delete_dimension_rows(wh, gone)
    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans and "SortMergeJoin" not in plans


def test_tables_stay_compact_and_equal_one_full_load(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    found = {r.table_name: r for r in jobs.append_compaction(spark, tables_dir).collect()}
    full = FeedPlan(read_feed(spark, tables_dir)).star
    assert {t: r.rows for t, r in found.items()} == {t: df.count() for t, df in full.tables().items()}
    assert all(r.small_files <= MOST_FILES and 1 <= r.files_per_lookup <= MOST_FILES for r in found.values())


def test_later_pages_are_loaded_from_their_archive(spark):
    feed = feed_frame(spark, worked_pages())
    log, wh = page_log(spark, feed), jobs.new_warehouse(spark)
    L.full_load(feed.where("page_no < 1"), log.where("page_no < 1"), wh)
    for _ in range(2):  # the second run finds its pages and adds nothing
        L.append_load(feed.where("page_no >= 1"), log.where("page_no >= 1"), wh)
        later = wh.stored_rows(L.ARCHIVE).where("page_no >= 1")
        assert later.where("size(positions) = records").count() == later.count() == log.where("page_no >= 1").count()


def test_refreshed_dimensions_follow_the_newest_landing_however_often_it_came(spark):
    feed = feed_frame(spark, worked_pages())
    newer = feed.withColumn("landed_at", F.expr("landed_at + INTERVAL 1 DAY")).withColumn("status", F.col("status").withField("name", F.lit("Renamed")))
    wh = jobs.new_warehouse(spark)
    L.full_load(feed, page_log(spark, feed), wh)
    tables = {t.name for t in spark.catalog.listTables(wh.database)}
    changed = L.refresh_dimensions(wh, flatten_records(feed.union(newer).union(newer)))
    keys = {r.status_id for r in wh.table("status").where("status_name = 'Renamed'").collect()}
    assert keys and sorted(r.key_value for r in changed.where("table_name = 'status'").collect()) == sorted(keys)
    assert {t.name for t in spark.catalog.listTables(wh.database)} == tables  # no copy of all landings stays


def segment(name, megabytes, low, high, files=1):
    return {"id": name, "files": files, "bytes": megabytes << 20, "low": low, "high": high, "sorted": True, "hidden": []}


def test_only_small_or_overlapping_segments_merge():
    large = [segment(f"large{i}", 1000, 100 * i, 100 * i + 99, files=8) for i in range(20)]
    assert SMALL_FILE_BYTES == 32 << 20 and segments_to_merge(large) == []
    small = [segment(f"small{i}", 1, 2000 + i, 2000 + i) for i in range(5)]
    assert segments_to_merge(large + small[:4]) == []
    assert {s["id"] for s in segments_to_merge(large + small)} == {s["id"] for s in small}
    wide = [segment("wide", 2000, 0, 5000, files=16), segment("a", 500, 0, 5000, 4), segment("b", 100, 0, 5000), segment("c", 40, 0, 5000), segment("d", 35, 0, 5000)]
    assert {s["id"] for s in segments_to_merge(wide)} == {"c", "d"}


def test_foreign_key_check_finds_rows_removed_by_hand(spark):
    star = FeedPlan(feed_frame(spark, worked_pages())).star
    dims = {t.name: star.table(t.name) for t in DIMENSIONS}
    found = lambda: {r[0]: tuple(r[1:]) for r in foreign_key_check(star.launch, dims).collect()}
    whole = {"rocket_id": (9, 0, 0, 0), "mission_id": (7, 2, 0, 0), "location_id": (9, 0, 0, 0), "pad_id": (9, 0, 0, 0), "status_id": (9, 0, 0, 0)}
    assert found() == whole
    dims["rocket"] = dims["rocket"].where("rocket_id != 3")  # launches L2 and twice L6
    dims["mission"] = dims["mission"].limit(0)
    assert found() == whole | {"rocket_id": (9, 0, 3, 1), "mission_id": (7, 2, 7, 4)}
    empty = foreign_key_check(star.launch.limit(0), dims)
    assert {tuple(r[1:]) for r in empty.collect()} == {(0, 0, 0, 0)} and empty.count() == 5


def test_foreign_key_check_shuffles_known_keys_once(spark, capsys):
    star = FeedPlan(feed_frame(spark, worked_pages())).star
    dims = {t.name: spark.createDataFrame(star.table(t.name).collect(), star.table(t.name).schema) for t in DIMENSIONS}
    capsys.readouterr()
    foreign_key_check(star.launch, dims).explain()
    by = re.findall(r"hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert any("fk_column" in columns for columns in by) and not any("known" in columns for columns in by)


def test_audit_accounts_for_every_record(spark, data_root):
    tables_dir = f"{data_root}/odd"
    feed, log = read_feed(spark, tables_dir), read_page_log(spark, tables_dir)
    one, two = jobs.new_warehouse(spark), jobs.new_warehouse(spark)
    L.full_load(feed, log, one)
    L.full_load(feed.where("page_no < 40"), log.where("page_no < 40"), two)
    L.append_load(feed.where("page_no >= 40"), log.where("page_no >= 40"), two)
    rows = sorted(map(str, one.table(L.AUDIT).collect()))
    assert rows == sorted(map(str, two.table(L.AUDIT).collect()))
    assert one.table(L.AUDIT).where("records != rejected + null_keys + inserted + ignored OR ignored < 0").isEmpty()
    sums = {r[0]: r[1] for r in one.table(L.AUDIT).groupBy("table_name").agg(F.sum("inserted")).collect()}
    assert sums == {t.name: one.table(t.name).count() for t in TABLES}
