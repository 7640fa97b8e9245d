"""Runnable jobs: each takes a session and the folder holding the landed tables
(launch_feed, page_log, deletion_request as Parquet) and returns a DataFrame.

The report jobs build the star schema lazily from the feed and answer their
question in the same plan; the load jobs write tables into a warehouse in the
session's shared folder and return what they stored.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftoff.operators import changes as C
from liftoff.operators import flatten as flat_ops
from liftoff.operators import history as H
from liftoff.operators import integrity as I
from liftoff.operators import pages as P
from liftoff.operators import star as star_ops
from liftoff.plans import analytics as A
from liftoff.plans import load as L
from liftoff.plans import model as M
from liftoff.plans.feed_plan import FeedPlan
from liftoff.schema import (
    DIMENSIONS,
    FAMILY_STATS_VIEW,
    FEED,
    FLOAT,
    INT,
    LAUNCH,
    LEADING_COUNTRY_VIEW,
    TABLE_BY_NAME,
    TABLES,
    TIMESTAMP,
)
from liftoff.session import fresh_dir
from liftoff.sources import database as D
from liftoff.sources.archive import path_profile
from liftoff.sources.archive import raw_page_archive as archive_rows
from liftoff.sources.feed import distinct_landing_rows, read_feed, read_page_log, read_table
from liftoff.sources.warehouse import COMPRESSION, Warehouse


def _plan(spark: SparkSession, tables_dir: str, **kw) -> FeedPlan:
    return FeedPlan.from_tables(spark, tables_dir, **kw)


# ------------------------------------------------------- records and checks


def flatten_launch_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen landing of every page as typed flat records with violations."""
    return _plan(spark, tables_dir).flat


def page_rejection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the pages rejected as a whole, with counts and reasons, and returns them."""
    wh = new_warehouse(spark)
    wh.replace(L.REJECTED_PAGES, star_ops.rejected_pages(_plan(spark, tables_dir).flat))
    return wh.table(L.REJECTED_PAGES)


def type_coercion_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields whose non-empty text does not convert to the column type."""
    values = flat_ops.field_values(_plan(spark, tables_dir).chosen, (INT, FLOAT, TIMESTAMP))
    return values.where(
        F.col("value").isNotNull() & (F.col("value") != "") & F.col("converted").isNull()
    ).select("page_no", "pos", "column_name", "value")


def length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text fields longer than their limit once trailing spaces are removed."""
    values = flat_ops.field_values(_plan(spark, tables_dir).chosen, ("text",))
    return values.where(F.col("limit").isNotNull() & (F.col("char_length") > F.col("limit"))).select(
        "page_no", "pos", "column_name", "value", "char_length"
    )


# ------------------------------------------------------------- star schema


def launch_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of accepted pages with dense ids in arrival order."""
    return _plan(spark, tables_dir).star.launch


def new_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """An empty warehouse in a fresh folder under the session's shared folder."""
    return Warehouse(spark, fresh_dir(spark, purpose))


def _write_dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    wh = new_warehouse(spark)
    spec = TABLE_BY_NAME[name]
    wh.replace(name, star_ops.dimension(_plan(spark, tables_dir).kept, spec), spec)
    return wh.table(name)


def rocket_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the rocket table (first record per rocket id wins)."""
    return _write_dimension(spark, tables_dir, "rocket")


def mission_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the mission table (records without a mission add none)."""
    return _write_dimension(spark, tables_dir, "mission")


def location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the launch-site table with counters copied, not computed."""
    return _write_dimension(spark, tables_dir, "location")


def pad_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the pad table."""
    return _write_dimension(spark, tables_dir, "pad")


def status_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the status table."""
    return _write_dimension(spark, tables_dir, "status")


def _full_load(spark: SparkSession, tables_dir: str, **kw) -> Warehouse:
    wh = new_warehouse(spark)
    L.full_load(read_feed(spark, tables_dir), read_page_log(spark, tables_dir), wh, **kw)
    return wh


def star_schema_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the warehouse; returns the stored launch table."""
    return _full_load(spark, tables_dir).table(LAUNCH.name)


def key_clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load with every table range-partitioned and sorted by its key."""
    return _full_load(spark, tables_dir, cluster=True).table(LAUNCH.name)


def leading_country_per_year_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the stored view leading_country_per_year_vw after a full load."""
    return _full_load(spark, tables_dir).table(LEADING_COUNTRY_VIEW)


def rocket_family_stats_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the stored view rocket_family_stats_vw after a full load."""
    return _full_load(spark, tables_dir).table(FAMILY_STATS_VIEW)


def row_rejection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads with on_error='reject_row'; returns the rejected records."""
    return _full_load(spark, tables_dir, on_error="reject_row").table(L.REJECTED_RECORDS)


def raw_page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the raw archive of successful landings and returns it."""
    wh = new_warehouse(spark)
    wh.replace(L.ARCHIVE, archive_rows(read_feed(spark, tables_dir), read_page_log(spark, tables_dir)))
    return wh.table(L.ARCHIVE)


def archive_path_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the archived pages, with its types and how often it is filled, used or not."""
    return path_profile(raw_page_archive(spark, tables_dir))


def split_page(spark: SparkSession, tables_dir: str) -> int:
    """A page number in the middle of the feed, where an append test starts."""
    top = read_feed(spark, tables_dir).agg(F.max("page_no")).first()[0]
    return 0 if top is None else (int(top) + 1) // 2


def page_append_load(spark: SparkSession, tables_dir: str, start_page: int | None = None) -> DataFrame:
    """Full load of pages before ``start_page``, then an append of the rest."""
    s = split_page(spark, tables_dir) if start_page is None else start_page
    feed, log = read_feed(spark, tables_dir), read_page_log(spark, tables_dir)
    wh = new_warehouse(spark)
    L.full_load(feed.where(F.col("page_no") < s), log.where(F.col("page_no") < s), wh)
    return L.append_load(feed.where(F.col("page_no") >= s), log.where(F.col("page_no") >= s), wh)


def append_compaction(spark: SparkSession, tables_dir: str, loads: int = 10) -> DataFrame:
    """Loads the pages in so many runs and reports how compact that leaves the files of the six tables."""
    feed, log = read_feed(spark, tables_dir), read_page_log(spark, tables_dir)
    last = feed.agg(F.max("page_no")).first()[0]
    pages = 0 if last is None else last + 1
    wh, landed = new_warehouse(spark), fresh_dir(spark, "landed")
    # Parted once, as each run would otherwise read the whole feed to find its pages.
    number = sum((F.when(F.col("page_no") >= pages * i // loads, 1).otherwise(0) for i in range(1, loads)), F.lit(0))
    feed.withColumn("run", number).write.option("compression", COMPRESSION).partitionBy("run").parquet(landed)
    feed = spark.read.schema(T.StructType([*FEED.fields, T.StructField("run", T.IntegerType())])).parquet(landed)
    for i in range(loads):
        (L.append_load if i else L.full_load)(feed.where(F.col("run") == i).drop("run"), log.where(number == i), wh)
    return L.file_layout(wh)


def page_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load; returns what became of the records of each page, for every table."""
    return _full_load(spark, tables_dir).table(L.AUDIT)


# --------------------------------------------------------------- integrity


def _stored(wh: Warehouse) -> tuple[DataFrame, dict[str, DataFrame]]:
    return wh.table(LAUNCH.name), {t.name: wh.table(t.name) for t in DIMENSIONS}


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and repeated primary keys and row counts of the six loaded tables."""
    wh = _full_load(spark, tables_dir)
    return I.primary_key_report({t.name: wh.table(t.name) for t in TABLES}, {t.name: t.key for t in TABLES})


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _staged_plan(read_feed(spark, tables_dir))
    dims = {t.name: p.star.table(t.name) for t in DIMENSIONS}
    return I.foreign_key_orphans(p.star.launch, dims, read_table(spark, tables_dir, "deletion_request"))


def mission_delete_set_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes requested missions in a loaded warehouse; returns the launches changed."""
    wh = _full_load(spark, tables_dir)
    requests = read_table(spark, tables_dir, "deletion_request")
    gone = I.requested_deletions({"mission": wh.table("mission")}, requests, "mission").checkpoint(eager=True)
    affected = wh.table(LAUNCH.name).join(gone.withColumnRenamed("entity_id", "mission_id"), "mission_id", "left_semi")
    affected = affected.select("launch_id", F.col("mission_id").alias("old_mission_id")).checkpoint(eager=True)
    L.delete_dimension_rows(wh, gone)
    return affected


def restricted_delete_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    dims = {t.name: p.star.table(t.name) for t in DIMENSIONS}
    return I.restricted_delete_check(p.kept, dims, read_table(spark, tables_dir, "deletion_request"))


def deletion_request_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all deletion requests to a loaded warehouse; returns each outcome."""
    wh = _full_load(spark, tables_dir)
    launch, dims = _stored(wh)
    requests = read_table(spark, tables_dir, "deletion_request")
    report = I.deletion_outcomes(launch, dims, requests).checkpoint(eager=True)
    L.delete_dimension_rows(wh, report.where(F.col("outcome") == "deleted"))
    return report


# ----------------------------------------------------------------- reports


def _launch(plan: FeedPlan) -> DataFrame:
    """Fact rows for reports: kept records; ids are not needed by any report."""
    return plan.kept


def successful_launches_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.successful_launches_per_year(_launch(_plan(spark, tables_dir)))


def leading_country_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.leading_country_per_year(_launch(p), p.star.location)


def leading_country_per_year_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.leading_country_view_rows(_launch(p), p.star.location)


def country_launches_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.country_launches_per_year(_launch(p), p.star.location)


def country_share_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.country_share_per_year(_launch(p), p.star.location)


def country_success_rate_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.country_success_rate_per_year(_launch(p), p.star.location)


def success_percentage_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.success_percentage_per_year(_launch(p), p.star.status)


def launches_per_year_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.launches_per_year_by_status(_launch(p), p.star.status)


def launches_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.launches_per_month(_launch(_plan(spark, tables_dir)))


def failure_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.failure_rate_trend(_launch(_plan(spark, tables_dir)))


def rocket_family_reliability_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each rocket family is becoming more reliable, year over year."""
    p = _plan(spark, tables_dir)
    return A.family_reliability_trend(_launch(p), p.star.rocket)


def failure_rate_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.failure_rate_moving_average(_launch(_plan(spark, tables_dir)))


def rocket_family_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.rocket_family_stats(_launch(p), p.star.rocket)


def top_rocket_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.top_rocket_families(_launch(p), p.star.rocket)


def family_success_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.family_success_by_decade(_launch(p), p.star.rocket)


def family_first_last_launch(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.family_first_last_launch(_launch(p), p.star.rocket)


def leading_family_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.leading_family_per_year(_launch(p), p.star.rocket)


def configuration_debuts_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.configuration_debuts_per_year(_launch(p), p.star.rocket)


def approx_heavy_rocket_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.approx_heavy_rocket_families(_launch(p), p.star.rocket)


def family_success_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _staged_plan(read_feed(spark, tables_dir))
    return A.family_success_streaks(p.star.launch, p.star.rocket)


def country_lead_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.country_lead_runs(_launch(p), p.star.location)


def busiest_spaceports(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.busiest_spaceports(_launch(p), p.star.location)


def top_spaceports_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.top_spaceports_share(_launch(p), p.star.location)


def pad_usage_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.pad_usage_by_location(_launch(p), p.star.pad)


def location_counter_vs_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.location_counter_vs_observed(_launch(p), p.star.location)


def approx_distinct_missions_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.approx_distinct_missions_per_country(_launch(p), p.star.location)


def approx_distinct_rockets_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_rockets_per_year(_launch(_plan(spark, tables_dir)))


def mission_orbit_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.mission_orbit_distribution(_launch(p), p.star.mission)


def shared_mission_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _plan(spark, tables_dir)
    return A.shared_mission_launches(_launch(p), p.star.mission)


# ------------------------------------------------------ landings and history


def _every_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat records of every landing, exact repeated deliveries once."""
    return flat_ops.flatten_records(distinct_landing_rows(read_feed(spark, tables_dir)))


def latest_launch_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recently landed valid version of every upstream launch id."""
    return H.latest_versions(_every_landing(spark, tables_dir))


def upcoming_launch_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches still in the future at their latest landing, soonest first."""
    latest = H.latest_versions(_every_landing(spark, tables_dir))
    return (
        latest.where(F.col("launch_time") > F.col("landed_at"))
        .select("api_id", "launch_name", "launch_time", "status_id", "location_id", "landed_at")
        .orderBy("launch_time", "api_id")
    )


def launch_upsert_by_api_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges every landing into a table keyed by api_id, newer versions winning."""
    wh = new_warehouse(spark)
    L.merge_newest(wh, L.LAUNCH_BY_API_ID, _every_landing(spark, tables_dir))
    return wh.table(L.LAUNCH_BY_API_ID).select(*H.VERSION_COLUMNS)


def net_slip_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.net_slips(_every_landing(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.status_transitions(_every_landing(spark, tables_dir))


def location_counter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintains the validity history of each site's copied launch counter by
    merging the landings into a history table; returns the table."""
    wh = new_warehouse(spark)
    L.merge_counter_history(wh, _every_landing(spark, tables_dir))
    return wh.table(L.COUNTER_HISTORY).drop(L.SITE_GROUP)


def page_shift_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.page_shift_duplicates(_plan(spark, tables_dir).flat)


def duplicate_launch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.duplicate_launches(_plan(spark, tables_dir).kept)


def dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.dimension_conflicts(_plan(spark, tables_dir).kept, DIMENSIONS)


def launch_cadence_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.launch_cadence(_launch(_plan(spark, tables_dir)))


def approx_launch_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approx_gap_quantiles(_launch(_plan(spark, tables_dir)))


def page_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.page_accounting(read_page_log(spark, tables_dir))


def page_gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive missing or failed pages: what a re-fetch must cover."""
    return P.gap_runs(P.page_accounting(read_page_log(spark, tables_dir)))


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.late_pages(read_page_log(spark, tables_dir))


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages that the next crawl has to fetch again, with reasons and start times."""
    return P.refetch_plan(read_page_log(spark, tables_dir), _plan(spark, tables_dir).flat)


def unloaded_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed launches missing from the loaded ones, and which landing could supply them."""
    return C.unloaded_launches(flat_ops.flatten_records(read_feed(spark, tables_dir)))


def _landed_by(feed: DataFrame, time: datetime | None) -> DataFrame:
    """The rows of ``feed`` that had landed at a time, by default 14 days before the last landing."""
    if time is None:
        last = feed.agg(F.max("landed_at")).first()[0]
        time = last and last - timedelta(days=14)
    return feed.where(F.col("landed_at") <= star_ops.timestamp_literal(time))


def refresh_change_report(spark: SparkSession, tables_dir: str, earlier: datetime | None = None) -> DataFrame:
    """Launches that a full refresh adds, removes or alters against one at the time ``earlier``; see ``_landed_by``."""
    feed = read_feed(spark, tables_dir)
    return C.load_changes(FeedPlan(_landed_by(feed, earlier)).kept, FeedPlan(feed).kept)


def dimension_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load, then the dimension rows brought up to their newest landed attributes; returns the changes."""
    return L.refresh_dimensions(_full_load(spark, tables_dir), flat_ops.flatten_records(read_feed(spark, tables_dir)))


def launch_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load, then one table of launches with the attributes of all their dimensions."""
    return L.write_wide_launches(_full_load(spark, tables_dir))


def launch_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on flown launches and scores the launches not flown yet."""
    s = _staged_plan(read_feed(spark, tables_dir)).star
    features = M.launch_features(s.launch, s.rocket, s.location, s.mission).checkpoint(eager=True)
    return M.score_unflown(M.fit(features), features)


def database_export(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Full load, then export of the six tables to a relational database.

    Without a URL the target is an embedded in-memory Derby database, which
    lives inside this Spark process only.
    """
    wh = _full_load(spark, tables_dir)
    db = D.Database(spark, url or D.derby_memory_url())
    return D.export_star({t.name: wh.table(t.name) for t in TABLES}, db).checkpoint(eager=True)


def _staged_plan(feed: DataFrame) -> FeedPlan:
    """The plan over ``feed`` with its accepted records stored, as several tables are built from them."""
    plan, wh = FeedPlan(feed), new_warehouse(feed.sparkSession)
    wh.replace(L.RECORDS, plan.kept)
    plan.kept = wh.table(L.RECORDS)
    return plan


def database_append_load(
    spark: SparkSession, tables_dir: str, start_page: int | None = None, url: str | None = None
) -> DataFrame:
    """Exports the pages before ``start_page`` to a relational database, then adds the rest; returns its launch table."""
    s = split_page(spark, tables_dir) if start_page is None else start_page
    feed, db = read_feed(spark, tables_dir), D.Database(spark, url or D.derby_memory_url())
    D.export_star(_staged_plan(feed.where(F.col("page_no") < s)).star.tables(), db)
    D.append_star(FeedPlan(feed.where(F.col("page_no") >= s)).kept, db, star_ops.load_time())
    return db.read(LAUNCH.name).toDF(*LAUNCH.columns).checkpoint(eager=True)


def database_refresh_sync(
    spark: SparkSession, tables_dir: str, earlier: datetime | None = None, url: str | None = None
) -> DataFrame:
    """Exports an earlier load to a relational database, then changes the rows that differ in the newest; see ``_landed_by``."""
    feed, db = read_feed(spark, tables_dir), D.Database(spark, url or D.derby_memory_url())
    D.export_star(_staged_plan(_landed_by(feed, earlier)).star.tables(), db)
    return D.sync_star(_staged_plan(feed).star.tables(), db)
