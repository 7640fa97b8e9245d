"""Reading the landed feed and choosing which landing of each page counts.

The feed holds one row per record of every landing of every page. The same
page can land several times (exact repeated deliveries and later re-fetches);
rows equal in (page_no, landed_at, pos) are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftoff.schema import FEED, PAGE_LOG


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder, read lazily (pruning and pushdown apply)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploded feed with exactly the record columns the engine uses."""
    return read_table(spark, tables_dir, "launch_feed").select(*FEED.fieldNames())


def read_page_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_log").select(*PAGE_LOG.fieldNames())


def distinct_landing_rows(feed: DataFrame) -> DataFrame:
    """Every landing, exact repeated deliveries counted once.

    Copies share (page_no, landed_at, pos), so one row per such triple is kept.
    """
    w = Window.partitionBy("page_no", "landed_at", "pos").orderBy("landed_at")
    return feed.withColumn("_copy", F.row_number().over(w)).where("_copy = 1").drop("_copy")


def chosen_landing_rows(feed: DataFrame) -> DataFrame:
    """Rows of the latest landing of each page, exact copies once.

    Both steps are windows over page_no, so the feed is shuffled once, by
    page; a page holds one listing page per landing, so no task gets a hot key.
    """
    latest = Window.partitionBy("page_no")
    copies = Window.partitionBy("page_no", "pos").orderBy("landed_at")
    return (
        feed.withColumn("_latest", F.max("landed_at").over(latest))
        .where(F.col("landed_at") == F.col("_latest"))
        .drop("_latest")
        .withColumn("_copy", F.row_number().over(copies))
        .where("_copy = 1")
        .drop("_copy")
    )
