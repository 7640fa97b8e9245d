"""The shared lazy plan from landed feed rows to kept records and a star schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from liftoff.operators.flatten import flatten_records
from liftoff.operators.star import Star, build_star, kept_records, load_time
from liftoff.sources.feed import chosen_landing_rows, read_feed


class FeedPlan:
    """Chosen landings → flat validated records → kept records → star schema.

    Nothing runs until an action; the pieces are lazy DataFrames that share
    their upstream plan, so Spark reuses the page shuffle between branches of
    one query.
    """

    def __init__(
        self,
        feed: DataFrame,
        on_error: str = "reject_page",
        loaded_at: str | None = None,
    ):
        self.feed = feed
        self.on_error = on_error
        self.loaded_at = loaded_at or load_time()

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kw) -> "FeedPlan":
        return cls(read_feed(spark, tables_dir), **kw)

    @cached_property
    def chosen(self) -> DataFrame:
        return chosen_landing_rows(self.feed)

    @cached_property
    def flat(self) -> DataFrame:
        """Converted before the landing of a page is chosen, so a report shuffles only the columns it needs."""
        return chosen_landing_rows(flatten_records(self.feed))

    @cached_property
    def kept(self) -> DataFrame:
        return kept_records(self.flat, self.on_error)

    @cached_property
    def star(self) -> Star:
        return build_star(self.kept, self.loaded_at)
