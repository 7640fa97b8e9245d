"""Loading landed pages into the warehouse: full refresh and append.

Every load is one change of the warehouse: readers see all of its tables and
views at once, or none if it stops. Besides the six star-schema tables it writes

* ``launch_record``   every chosen record, typed, with violations and page_ok;
                      the staged input of the star schema, written once so the
                      other outputs read Parquet instead of recomputing the feed;
* ``rejected_page`` / ``rejected_record``  quarantined input with reasons;
* ``raw_page``        the raw archive of every successful landing;
* ``page_load_audit`` what became of the records of each page, for every table;
* ``foreign_key_check``  the foreign keys of the launches that the load added.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftoff.operators.changes import NEWEST, refreshed_dimension
from liftoff.operators.flatten import stage_for_load
from liftoff.operators.history import (
    counter_observations,
    counter_periods,
    newer_first_order,
    newest_versions,
    valid,
)
from liftoff.operators.integrity import foreign_key_check, load_audit, null_keys
from liftoff.operators.keys import dense_ids, first_wins, insert_if_absent
from liftoff.operators.star import load_time, rejected_pages, rejected_rows, timestamp_literal
from liftoff.plans.feed_plan import FeedPlan
from liftoff.plans.views import VIEWS
from liftoff.schema import (
    DIMENSIONS,
    FOREIGN_KEYS,
    LAUNCH,
    LAUNCH_RECORD_COLUMNS,
    SET_NULL_ON_DELETE,
    TABLES,
    WIDE_COLUMNS,
    Table,
)
from liftoff.sources.archive import landed_pages, latest_records, raw_page_archive
from liftoff.sources.warehouse import SMALL_FILE_BYTES, WITHHELD, Change, Warehouse, partition_values

RECORDS = "launch_record"
SOURCE = "launch_source"
REJECTED_PAGES = "rejected_page"
REJECTED_RECORDS = "rejected_record"
ARCHIVE = "raw_page"
AUDIT = "page_load_audit"
KEY_CHECK = "foreign_key_check"
ARCHIVED_PAGE = Table(
    ARCHIVE,
    "page_no",
    ("page_no", "landed_at", "page_label", "records", "payload"),
    {"page_no": "BIGINT", "landed_at": "TIMESTAMP_NTZ", "page_label": "STRING", "records": "BIGINT", "payload": "STRING"},
)
# What a load writes besides the star schema.
LOADED_TABLES = (RECORDS, REJECTED_PAGES, REJECTED_RECORDS, ARCHIVE, AUDIT, KEY_CHECK)
# Appends after which those tables are compacted; the star schema is after each.
MOST_SEGMENTS = 16
# Page of the record from which a dimension row comes; stored with the row.
FIRST_PAGE = "first_page_no"
# Pages per partition folder of tables that streams update.
PAGE_BLOCK = 1024
LAUNCH_BY_API_ID = "launch_by_api_id"
VERSION_BLOCK = "version_block"
COUNTER_HISTORY = "location_counter_history"
COUNTER_OBSERVATIONS = "location_counter_observation"
SITE_GROUP, SITE_GROUPS = "site_group", 64
LANDING_KEY = ["page_no", "pos", "landed_at"]
WIDE = "launch_wide"


def _kept(records: DataFrame, on_error: str) -> DataFrame:
    if on_error == "reject_page":
        return records.where("page_ok")
    if on_error == "reject_row":
        return records.where(F.size("violations") == 0)
    if on_error == "fail":
        bad = records.where(F.size("violations") > 0).select("page_no", "pos", "violations").take(5)
        if bad:
            raise ValueError(f"invalid records, first ones: {bad}")
        return records
    raise ValueError(f"unknown on_error {on_error!r}")


def _launch_rows(with_ids: DataFrame, loaded_at: str) -> DataFrame:
    return with_ids.select(
        "launch_id", *LAUNCH_RECORD_COLUMNS, timestamp_literal(loaded_at).alias("last_updated_db")
    )


def create_views(wh: Warehouse) -> None:
    for view, (sql, columns) in VIEWS.items():
        wh.create_view(view, sql, columns)


def page_block(block_size: int = PAGE_BLOCK) -> Column:
    """Partition value of a page: consecutive pages share a folder."""
    return F.floor(F.col("page_no") / block_size).cast("bigint").alias("page_block")


def full_load(
    feed: DataFrame,
    page_log: DataFrame,
    wh: Warehouse,
    loaded_at: str | None = None,
    on_error: str = "reject_page",
    cluster: bool = False,
    before_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Replaces what earlier loads wrote by all landed pages; returns the stored launch table.

    Old tables and views stay readable until the new ones are complete.
    ``before_step`` is called with the name of each table before it is written,
    and with "views".
    """
    with wh.change() as change:
        for table in (*LOADED_TABLES, *[t.name for t in TABLES]):
            change.drop(table)
        _load(feed, page_log, change, loaded_at or load_time(), on_error, cluster, before_step or (lambda step: None))
    return wh.table(LAUNCH.name)


def append_load(
    feed: DataFrame,
    page_log: DataFrame,
    wh: Warehouse,
    loaded_at: str | None = None,
    on_error: str = "reject_page",
) -> DataFrame:
    """Adds later pages to loaded tables; returns the whole launch table.

    Stored dimension rows never change: only absent keys are inserted, each
    from its first new record. Launch ids continue after the stored ones.
    Records that are stored already are left out, so the same load can run
    again. Tables are compacted as they grow.
    """
    with wh.change() as change:
        if _load(feed, page_log, change, loaded_at or load_time(), on_error, True, lambda step: None):
            long = [t for t in LOADED_TABLES if change.exists(t) and change.segments(t) > MOST_SEGMENTS]
            change.wh.at_once(*[lambda t=t: change.compact(t.name, t.key) for t in TABLES], *[lambda t=t: change.compact(t) for t in long])
    return wh.table(LAUNCH.name)


def _load(
    feed: DataFrame, page_log: DataFrame, change: Change, loaded_at: str, on_error: str, cluster: bool, before_step: Callable[[str], None]
) -> bool:
    """Writes the chosen landings of ``feed`` that ``change`` doesn't hold yet; false if there are none."""
    appending = change.exists(RECORDS)
    before_step(RECORDS)
    if appending and _holds_pages(feed, change):
        _append_landings(feed, page_log, change)
    else:
        change.append(ARCHIVE, landed_pages(feed, page_log), ARCHIVED_PAGE)
        change.append(RECORDS, latest_records(change.table(ARCHIVE, new_only=True)))
    records = change.table(RECORDS, new_only=True)
    if appending and records.isEmpty():
        return False
    kept = _kept(records, on_error)

    def write_dimension(spec: Table) -> None:
        rows = first_wins(kept.withColumn(FIRST_PAGE, F.col("page_no")), spec.key, (*spec.columns, FIRST_PAGE))
        if change.exists(spec.name):
            rows = insert_if_absent(change.table(spec.name), rows, spec.key)
        change.append(spec.name, rows, spec, cluster)

    def write_launches() -> None:
        start = 1 + (change.table(LAUNCH.name).agg(F.max(LAUNCH.key)).first()[0] or 0 if change.exists(LAUNCH.name) else 0)
        with_ids = dense_ids(kept, LAUNCH.key, start=start, rank=None if appending else "valid_rank" if on_error == "reject_row" else "page_rank")
        change.append(LAUNCH.name, _launch_rows(with_ids, loaded_at), LAUNCH, cluster)

    def write_rejections() -> None:
        change.append(REJECTED_PAGES, rejected_pages(records.where(~F.col("page_ok"))))
        if on_error == "reject_row":
            change.append(REJECTED_RECORDS, rejected_rows(records))

    writes = {LAUNCH.name: write_launches, REJECTED_PAGES: write_rejections}
    writes |= {spec.name: lambda spec=spec: write_dimension(spec) for spec in DIMENSIONS}

    def announced(step: str) -> None:
        before_step(step)
        writes[step]()

    change.wh.at_once(*[lambda step=step: announced(step) for step in writes])
    change.wh.at_once(lambda: _check_keys(change, loaded_at), lambda: _write_audit(change, records, on_error))
    before_step("views")
    create_views(change.wh)
    return True


def _holds_pages(feed: DataFrame, change: Change) -> bool:
    """Whether anything is stored between the first and the last page of ``feed``, so that its rows have to be compared."""
    low, high = feed.agg(F.min("page_no"), F.max("page_no")).first()
    return low is None or any(not change.table(t).where(F.col("page_no").between(low, high)).isEmpty() for t in (RECORDS, ARCHIVE))


def _append_landings(feed: DataFrame, page_log: DataFrame, change: Change) -> None:
    """Adds the records and raw pages of ``feed`` that aren't stored yet; a landing can come in parts."""
    # Narrow columns of the pages in question, which Parquet finds by their range.
    low, high = feed.agg(F.min("page_no"), F.max("page_no")).first()
    pages = F.col("page_no").between(low, high)
    staged = stage_for_load(FeedPlan(feed).flat).join(change.table(RECORDS).where(pages).select(*LANDING_KEY), LANDING_KEY, "left_anti")
    stored = change.table(ARCHIVE).where(pages)
    if WITHHELD in stored.columns:
        stored = stored.where(~F.coalesce(WITHHELD, F.lit(False)))
    landing = ["page_no", "landed_at"]
    raw = raw_page_archive(feed, page_log).join(stored.select(*landing), landing, "left_anti")
    change.wh.at_once(lambda: change.append(RECORDS, staged), lambda: change.append(ARCHIVE, raw))


def _check_keys(change: Change, loaded_at: str) -> None:
    """Stores the foreign-key check of the launches just added; refuses the load if a key has no row."""
    found = foreign_key_check(change.table(LAUNCH.name, new_only=True), {t.name: change.table(t.name) for t in DIMENSIONS})
    rows = found.collect()  # one row for each foreign key
    if orphans := [r.fk_column for r in rows if r.orphan_launches]:
        raise ValueError(f"launches without their dimension row, by {orphans}")
    stored = change.wh.spark.createDataFrame(rows, found.schema)
    change.append(KEY_CHECK, stored.select(timestamp_literal(loaded_at).alias("loaded_at"), "*"))


def _write_audit(change: Change, records: DataFrame, on_error: str) -> None:
    loads = F.col("page_ok") if on_error == "reject_page" else F.size("violations") == 0
    inserted = {t.name: change.table(t.name, new_only=True).select(F.col(FIRST_PAGE).alias("page_no")) for t in DIMENSIONS}
    change.append(AUDIT, load_audit(records.withColumn("loads", loads), inserted))


def file_layout(wh: Warehouse) -> DataFrame:
    """(table_name, rows, small_files, files_per_lookup) for each table of the star schema.

    ``files_per_lookup`` is the largest number of files whose range of the
    primary key contains one stored key. It is reached at a file's least key.
    """
    reports = []
    for spec in TABLES:
        rows = wh.stored_rows(spec.name).groupBy(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("bytes"))
        files = rows.agg(F.count(F.lit(1)).alias("rows"), F.min(spec.key).alias("low"), F.max(spec.key).alias("high")).checkpoint(eager=True)
        ends = F.array(F.struct(F.col("low").alias("at"), F.lit(1).alias("open")), F.struct((F.col("high") + 1).alias("at"), F.lit(-1).alias("open")))
        steps = files.select(F.inline(ends)).groupBy("at").agg(F.sum("open").alias("open"))
        depth = steps.select(F.lit(0).alias("rows"), F.lit(0).alias("small"), F.sum("open").over(Window.orderBy("at")).alias("depth"))
        sizes = files.select("rows", (F.col("bytes") < SMALL_FILE_BYTES).cast("int").alias("small"), F.lit(0).alias("depth"))
        total = lambda c, f=F.sum: F.coalesce(f(c), F.lit(0)).cast("long")
        figures = [total("rows").alias("rows"), total("small").alias("small_files"), total("depth", F.max).alias("files_per_lookup")]
        reports.append(sizes.union(depth).agg(*figures).select(F.lit(spec.name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def delete_dimension_rows(wh: Warehouse, deleted: DataFrame) -> None:
    """Deletes the dimension rows that ``deleted`` (entity, entity_id) names.

    Launches of a deleted mission lose its key. Only files that hold such rows
    are written anew, and all tables change at once.
    """
    # Stored, the keys have a known size, so that few of them are sent to the rows instead of the rows being shuffled.
    with wh.staged(deleted.select("entity", "entity_id")) as deleted, wh.change() as change:
        for column, spec in FOREIGN_KEYS.items():
            gone = deleted.where(F.col("entity") == spec.name).select(F.col("entity_id").alias(spec.key)).distinct()
            if column in SET_NULL_ON_DELETE:
                change.update_rows(LAUNCH.name, column, gone, lambda rows, c=column, g=gone: null_keys(rows, c, g))
            change.update_rows(spec.name, spec.key, gone, lambda rows, k=spec.key, g=gone: rows.join(g, k, "left_anti"))


def merge_newest(wh: Warehouse, table: str, flat_records: DataFrame) -> None:
    """Merge landed records into a table keyed by api_id.

    Invalid records are ignored. A stored row is replaced only by a newer
    version (later last_updated_api, then later landing), so merging the same
    landing twice, or landings in any order or batching, gives the same table.

    Rows are partitioned by the page block of the landing that carries their
    version (``version_block``). A merge rewrites only the blocks that gain a
    newer version and the blocks those ids leave; it reads the stored table
    only as the narrow (api_id, version order, block) projection.
    """
    incoming = newest_versions(valid(flat_records)).withColumn(
        VERSION_BLOCK, F.floor(F.col("page_no") / PAGE_BLOCK).cast("bigint")
    )
    incoming = incoming.checkpoint(eager=True)
    if not wh.exists(table):
        wh.overwrite_partitions(table, incoming, VERSION_BLOCK, partition_values(incoming, VERSION_BLOCK))
        return
    stored = wh.table(table)
    place = stored.select("api_id", newer_first_order().alias("_stored"), F.col(VERSION_BLOCK).alias("_block"))
    winners = (
        incoming.join(place, "api_id", "left")
        .where(F.col("_stored").isNull() | (newer_first_order() > F.col("_stored")))
        .checkpoint(eager=True)
    )
    touched = sorted(set(partition_values(winners, "_block")) | set(partition_values(winners, VERSION_BLOCK)))
    if not touched:
        return
    kept = stored.where(F.col(VERSION_BLOCK).isin(touched)).join(winners.select("api_id"), "api_id", "left_anti")
    wh.overwrite_partitions(table, kept.unionByName(winners.drop("_stored", "_block")), VERSION_BLOCK, touched)


def merge_counter_history(wh: Warehouse, flat_records: DataFrame) -> None:
    """Merge new landings into the history of each site's launch counter.

    Observations (one per usable record) are kept so that a late landing,
    which can split an existing period, is placed exactly; only the sites
    of the merged landings get their periods recomputed, also where their
    observations are stored already. So a merge that stopped anywhere can run
    again, and merging a landing twice changes nothing. The history is
    partitioned by groups of sites (``site_group``), and only those of the
    merged sites are rewritten.
    """
    key = ["location_id", "landed_at", "page_no", "pos"]
    group = F.pmod("location_id", F.lit(SITE_GROUPS)).alias(SITE_GROUP)
    incoming = counter_observations(flat_records).dropDuplicates(key).checkpoint(eager=True)
    unseen = incoming
    if wh.exists(COUNTER_OBSERVATIONS):
        unseen = incoming.join(wh.table(COUNTER_OBSERVATIONS).select(*key), key, "left_anti")
    wh.append(COUNTER_OBSERVATIONS, unseen)
    sites = incoming.select("location_id").distinct()
    groups = partition_values(sites.select(group), SITE_GROUP)  # SITE_GROUPS values at most
    periods = counter_periods(wh.table(COUNTER_OBSERVATIONS).join(sites, "location_id", "left_semi")).select("*", group)
    if wh.exists(COUNTER_HISTORY):
        stored = wh.table(COUNTER_HISTORY).where(F.col(SITE_GROUP).isin(groups))
        periods = stored.join(sites, "location_id", "left_anti").unionByName(periods)
    with wh.staged(periods) as periods:
        wh.overwrite_partitions(COUNTER_HISTORY, periods, SITE_GROUP, groups)


def write_wide_launches(wh: Warehouse) -> DataFrame:
    """Stores every launch with the attributes its keys point to, one folder per launch year; returns the table.

    Attributes come from the dimension tables, also where the launch's own
    record said otherwise. A launch without a mission keeps NULL there.
    """
    wide = wh.table(LAUNCH.name).withColumn("year", F.year("launch_time"))
    for spec in DIMENSIONS:
        attributes = wh.table(spec.name)
        if spec.key != "location_id":  # the launch's own site counts, not its pad's
            attributes = attributes.drop("location_id")
        wide = wide.join(attributes, spec.key, "left")
    wh.replace(WIDE, wide.select(*WIDE_COLUMNS), partition_by=("year",))
    return wh.table(WIDE).select(*WIDE_COLUMNS)


def refresh_dimensions(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Brings the stored dimension rows up to their newest landed attributes.

    ``landed`` holds the flat records of every landing; copies do no harm. No key comes or goes,
    and launches stay as they are. Returns the rows changed as (table_name,
    key_value, changed_columns, seen_at); a second run finds none.
    """
    columns = dict.fromkeys([*NEWEST, *[c for t in DIMENSIONS for c in t.columns], "violations"])
    reports, tables = [], {}
    with ExitStack() as stages:
        landed = stages.enter_context(wh.staged(valid(landed).select(*columns)))
        for spec in DIMENSIONS:
            found = refreshed_dimension(wh.table(spec.name), landed, spec).select(spec.key, "new", "changed_columns", "seen_at")
            rows = stages.enter_context(wh.staged(found))
            tables[spec.name] = rows.select(spec.key, "new.*"), spec
            changed = rows.where(F.size("changed_columns") > 0)
            reports.append(
                changed.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("key_value"), "changed_columns", "seen_at")
            )
        report = reduce(DataFrame.unionByName, reports).checkpoint(eager=True)
        wh.rewrite_all(tables)
    return report
