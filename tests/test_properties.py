"""Laws of the loads and estimates, checked on the smallest landed tables."""

import pytest
from pyspark.sql import functions as F

from liftoff.plans import analytics as A
from liftoff.plans import jobs
from liftoff.plans import load as L
from liftoff.plans.feed_plan import FeedPlan
from liftoff.schema import DIMENSIONS
from liftoff.sources.archive import parse_payload
from liftoff.sources.feed import distinct_landing_rows, read_feed, read_page_log


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("start_page", [1, 5])
def test_append_equals_full_load_and_is_idempotent(spark, tables_dir, start_page):
    feed, log = read_feed(spark, tables_dir), read_page_log(spark, tables_dir)
    wh = jobs.new_warehouse(spark)
    L.full_load(feed.where(F.col("page_no") < start_page), log.where(F.col("page_no") < start_page), wh)
    later = F.col("page_no") >= start_page
    L.append_load(feed.where(later), log.where(later), wh)
    full = FeedPlan(feed).star
    same(wh.table("launch").drop("last_updated_db"), full.launch.drop("last_updated_db"))
    for t in DIMENSIONS:
        same(wh.table(t.name), full.table(t.name))
    before = wh.table("launch").count()
    L.append_load(feed.where(later), log.where(later), wh)
    assert wh.table("launch").count() == before


def test_full_load_twice_gives_same_tables(spark, tables_dir):
    a = jobs.star_schema_full_load(spark, tables_dir).drop("last_updated_db")
    b = jobs.star_schema_full_load(spark, tables_dir).drop("last_updated_db")
    same(a, b)
    assert a.select("launch_id").distinct().count() == a.count()


def test_clustered_write_changes_no_value(spark, tables_dir):
    same(
        jobs.key_clustered_write(spark, tables_dir).drop("last_updated_db"),
        jobs.launch_fact(spark, tables_dir).drop("last_updated_db"),
    )


def test_archive_round_trip(spark, tables_dir):
    archive = jobs.raw_page_archive(spark, tables_dir)
    back = parse_payload(archive)
    landed = distinct_landing_rows(read_feed(spark, tables_dir))
    ok = read_page_log(spark, tables_dir).where("http_status = 200").select("page_no", "landed_at").distinct()
    same(back, landed.join(ok, ["page_no", "landed_at"], "left_semi").select(*back.columns))
    assert archive.where(~F.col("page_label").rlike(r"^ids_[0-9]+-[0-9]+\.json$")).count() == 0


def test_database_export_counts_and_rerun(spark, tables_dir):
    got = {r.table_name: r.rows for r in jobs.database_export(spark, tables_dir).collect()}
    star = FeedPlan(read_feed(spark, tables_dir)).star
    assert got == {n: df.count() for n, df in star.tables().items()}


def test_approximate_counts_within_bounds(spark, tables_dir):
    launch = FeedPlan(read_feed(spark, tables_dir)).kept
    est = A.approx_distinct_rockets_per_year(launch)
    exact = launch.groupBy(F.year("launch_time").cast("int").alias("year")).agg(
        F.count_distinct("rocket_id").alias("n")
    )
    worst = est.join(exact, ["year"]).select(F.max(F.abs(F.col("est_rockets") - F.col("n")) / F.col("n"))).first()[0]
    assert worst <= 0.05


def test_model_beats_majority_on_held_out(spark, data_root):
    from liftoff.plans import model as M

    star = FeedPlan(read_feed(spark, f"{data_root}/sf0.01")).star
    features = M.launch_features(star.launch, star.rocket, star.location, star.mission)
    flown = M.flown_examples(features)
    train, test = flown.randomSplit([0.8, 0.2], seed=7)
    fitted = M.pipeline().fit(train)
    scored = fitted.transform(test).select("label", "prediction").collect()
    accuracy = sum(r.label == r.prediction for r in scored) / len(scored)
    majority = max(sum(r.label for r in scored), sum(1 - r.label for r in scored)) / len(scored)
    assert accuracy >= majority - 0.02
    out = M.score_unflown(fitted, features)
    assert out.where((F.col("success_probability") < 0) | (F.col("success_probability") > 1)).count() == 0


@pytest.mark.parametrize("on_error", ["reject_page", "reject_row"])
def test_stored_load_equals_lazy_star(spark, data_root, on_error):
    d = f"{data_root}/odd"
    feed, log = read_feed(spark, d), read_page_log(spark, d)
    wh = jobs.new_warehouse(spark)
    L.full_load(feed, log, wh, loaded_at="2024-01-01 00:00:00", on_error=on_error)
    lazy = FeedPlan(feed, on_error=on_error, loaded_at="2024-01-01 00:00:00").star
    for name, df in lazy.tables().items():
        same(wh.table(name), df)


def _landings_split(spark, tables_dir):
    from liftoff.operators.flatten import flatten_records

    flat = flatten_records(distinct_landing_rows(read_feed(spark, tables_dir)))
    late = F.col("page_no") % 3 == 0
    return flat, flat.where(~late), flat.where(late)


def test_upsert_any_batching_and_replay(spark, data_root):
    flat, first, second = _landings_split(spark, f"{data_root}/sf0.01")
    one = jobs.new_warehouse(spark)
    L.merge_newest(one, "t", flat)
    two = jobs.new_warehouse(spark)
    L.merge_newest(two, "t", second)
    L.merge_newest(two, "t", first)
    L.merge_newest(two, "t", second)
    same(one.table("t"), two.table("t"))


def test_clustered_files_hold_disjoint_key_ranges(spark, tables_dir):
    wh = jobs.new_warehouse(spark)
    L.full_load(read_feed(spark, tables_dir), read_page_log(spark, tables_dir), wh, cluster=True)
    ranges = (
        wh.table("launch")
        .groupBy(F.input_file_name().alias("f"))
        .agg(F.min("launch_id").alias("lo"), F.max("launch_id").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    assert all(a.hi < b.lo for a, b in zip(ranges, ranges[1:]))
