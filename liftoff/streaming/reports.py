"""Reports kept current while landings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.operators.flatten import flatten_records
from liftoff.operators.history import LANDING_ORDER, VERSION_COLUMNS, valid
from liftoff.plans import analytics as A
from liftoff.sources.feed import distinct_landing_rows
from liftoff.plans.load import PAGE_BLOCK, VERSION_BLOCK, page_block
from liftoff.sources.warehouse import Warehouse, partition_values

SUCCESS_PER_YEAR = "successful_launches_per_year"
BUSIEST_SPACEPORTS = "busiest_spaceports"
THROUGHPUT = "landing_throughput"
LATEST = "latest_launch_version"
LATEST_SEEN = "latest_version_landing"
SUCCESS_BY_BLOCK = "successful_launches_by_block"
SITES_BY_BLOCK = "site_launches_by_block"
BLOCK = "page_block"


def _recount(wh: Warehouse, table: str, partial: DataFrame, blocks: list[int]) -> DataFrame:
    """Per-block partial counts, recounted in the batch's page blocks only.

    The counts of a block are a function of the stored launch rows of that
    block, so re-running an interrupted batch recounts the same values; the
    report then sums the small table of block counts.
    """
    wh.overwrite_partitions(table, partial, BLOCK, blocks)
    return wh.table(table)


def refresh_successful_per_year(wh: Warehouse, blocks: list[int]) -> None:
    """After a batch: successful launches per year over the stored launch table."""
    launch = wh.table("launch").where(F.col(BLOCK).isin(blocks))
    partial = launch.where(A.successful()).groupBy(A.year_of().alias("year"), BLOCK).agg(
        F.count(F.lit(1)).alias("total_launches")
    )
    counts = _recount(wh, SUCCESS_BY_BLOCK, partial.select("year", "total_launches", BLOCK), blocks)
    per_year = counts.groupBy("year").agg(F.sum("total_launches").cast("bigint").alias("total_launches"))
    wh.replace(SUCCESS_PER_YEAR, A.years_by_count(per_year))


def refresh_busiest_spaceports(wh: Warehouse, blocks: list[int]) -> None:
    """After a batch: launches per site, names from the stored location table."""
    launch = wh.table("launch").where(F.col(BLOCK).isin(blocks))
    partial = launch.groupBy("location_id", BLOCK).agg(F.count(F.lit(1)).alias("total_launches"))
    counts = _recount(wh, SITES_BY_BLOCK, partial.select("location_id", "total_launches", BLOCK), blocks)
    per_site = counts.groupBy("location_id").agg(F.sum("total_launches").cast("bigint").alias("total_launches"))
    wh.replace(BUSIEST_SPACEPORTS, A.spaceports_by_count(per_site, wh.table("location")))


def hourly_landings(log_stream: DataFrame) -> DataFrame:
    """Streaming count of landings per clock hour, exact repeats once.

    No watermark: a late landing still counts in its hour. The de-duplication
    state holds one key per landing.
    """
    return (
        log_stream.dropDuplicates(["page_no", "landed_at"])
        .groupBy(F.window("landed_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.count_if(F.col("http_status") == 200).alias("ok_landings"),
            F.count_if(F.col("http_status") != 200).alias("error_landings"),
        )
        .select(F.col("w.start").alias("window_start"), "landings", "ok_landings", "error_landings")
    )


class HourlyLandingsSink:
    """Upserts updated hours (update output mode) into a table keyed by hour."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def merge(self, updated: DataFrame, batch_id: int) -> None:
        updated = updated.checkpoint(eager=True)  # read twice below; the stateful batch runs once
        if not self.wh.exists(THROUGHPUT):
            self.wh.replace(THROUGHPUT, updated)
            return
        kept = self.wh.table(THROUGHPUT).join(updated.select("window_start"), "window_start", "left_anti")
        self.wh.rewrite(THROUGHPUT, kept.unionByName(updated))


class LatestVersionMerger:
    """Keeps the latest landed valid version of every api_id while landings arrive.

    Landings already merged for an id are remembered, so replays and re-run
    batches neither change the version nor count a landing twice. Rows are
    partitioned by the page block of their version's landing; a batch
    rewrites the blocks its ids leave or arrive in.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        wh = self.wh
        flat = valid(flatten_records(distinct_landing_rows(rows)))
        order = F.struct(*LANDING_ORDER)
        rec = F.struct(*[c for c in VERSION_COLUMNS if c != "api_id"], "page_no", "pos")
        per_landing = flat.groupBy("api_id", "page_no", "landed_at").agg(F.max_by(rec, order).alias("v"))
        with wh.staged(per_landing.withColumn(BLOCK, page_block())) as per_landing:
            if not per_landing.isEmpty():
                self._merge_landings(per_landing)

    def _merge_landings(self, per_landing: DataFrame) -> None:
        """Merges the newest version ``v`` of each id in each landing."""
        wh, landing_key = self.wh, ["api_id", "page_no", "landed_at"]
        # The landings of each id are a set, stored first. Counts come from it,
        # so a batch that stopped anywhere and runs again changes nothing twice.
        blocks = partition_values(per_landing, BLOCK)
        seen = per_landing.select(*landing_key, BLOCK)
        if wh.exists(LATEST_SEEN):
            seen = wh.table(LATEST_SEEN).where(F.col(BLOCK).isin(blocks)).unionByName(seen).distinct()
        wh.overwrite_partitions(LATEST_SEEN, seen, BLOCK, blocks)
        ids = per_landing.select("api_id").distinct()
        counts = wh.table(LATEST_SEEN).join(ids, "api_id", "left_semi").groupBy("api_id").agg(F.count(F.lit(1)).alias("landings"))
        newest = F.max_by("v", F.struct("v.landed_at", "v.page_no", "v.pos"))
        incoming = per_landing.groupBy("api_id").agg(newest.alias("v")).select("api_id", "v.*").join(counts, "api_id")
        incoming = incoming.withColumn(VERSION_BLOCK, F.floor(F.col("page_no") / PAGE_BLOCK).cast("bigint")).checkpoint(eager=True)
        if not wh.exists(LATEST):
            wh.overwrite_partitions(LATEST, incoming, VERSION_BLOCK, partition_values(incoming, VERSION_BLOCK))
            return
        # Stored rows of the batch's ids: their blocks from a narrow
        # projection, whole rows only from those blocks.
        stored = wh.table(LATEST)
        placed = stored.select("api_id", VERSION_BLOCK).join(ids, "api_id", "left_semi")
        old_blocks = partition_values(placed, VERSION_BLOCK)
        prior = stored.where(F.col(VERSION_BLOCK).isin(old_blocks)).join(ids, "api_id", "left_semi")
        w = Window.partitionBy("api_id").orderBy(*[F.desc(c) for c in LANDING_ORDER])
        merged = (
            prior.unionByName(incoming)
            .withColumn("_total", F.max("landings").over(Window.partitionBy("api_id")))
            .withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1")
            .withColumn("landings", F.col("_total"))
            .drop("_rn", "_total")
            .checkpoint(eager=True)
        )
        touched = sorted(set(old_blocks) | set(partition_values(merged, VERSION_BLOCK)))
        kept = stored.where(F.col(VERSION_BLOCK).isin(touched)).join(ids, "api_id", "left_anti")
        wh.overwrite_partitions(LATEST, kept.unionByName(merged), VERSION_BLOCK, touched)
