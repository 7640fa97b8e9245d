"""Build the five dimensions and the launch fact from validated flat records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftoff.operators.flatten import mark_page_acceptance
from liftoff.operators.keys import dense_ids, first_wins
from liftoff.schema import DIMENSIONS, LAUNCH, LAUNCH_RECORD_COLUMNS, Table

ON_ERROR_MODES = ("reject_page", "reject_row", "fail")


class InvalidRecords(ValueError):
    """Raised by on_error='fail' when any record has a violation."""


def load_time(now: datetime | None = None) -> str:
    """Local clock rounded up to a whole second, as timestamp text."""
    now = now or datetime.now()
    if now.microsecond:
        now = now.replace(microsecond=0) + timedelta(seconds=1)
    return now.strftime("%Y-%m-%d %H:%M:%S")


def timestamp_literal(value: str | datetime) -> Column:
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def kept_records(flat: DataFrame, on_error: str = "reject_page") -> DataFrame:
    """Records that load under the error policy.

    reject_page drops every record of a page with any violation (the default,
    closest to rolling back the page); reject_row drops only invalid records;
    fail raises when anything is invalid.
    """
    if on_error == "reject_page":
        return mark_page_acceptance(flat).where("page_ok").drop("page_ok")
    if on_error == "reject_row":
        return flat.where(F.size("violations") == 0)
    if on_error == "fail":
        bad = flat.where(F.size("violations") > 0).select("page_no", "pos", "violations").take(5)
        if bad:
            raise InvalidRecords(f"invalid records, first ones: {bad}")
        return flat
    raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")


def dimension(records: DataFrame, table: Table) -> DataFrame:
    """One row per key: the first record with it in arrival order wins whole."""
    return first_wins(records, table.key, table.columns)


def dimensions(records: DataFrame) -> dict[str, DataFrame]:
    return {t.name: dimension(records, t) for t in DIMENSIONS}


def launch_rows(
    records: DataFrame, loaded_at: str | datetime, start: Column | int = 1
) -> DataFrame:
    """Fact rows: one per kept record, ids dense from ``start`` in arrival order."""
    with_ids = dense_ids(records.select("page_no", "pos", *LAUNCH_RECORD_COLUMNS), "launch_id", start=start)
    return with_ids.select(
        "launch_id", *LAUNCH_RECORD_COLUMNS, timestamp_literal(loaded_at).alias("last_updated_db")
    )


@dataclass
class Star:
    """The six tables of one load, as DataFrames."""

    rocket: DataFrame
    mission: DataFrame
    location: DataFrame
    pad: DataFrame
    status: DataFrame
    launch: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {t.name: self.table(t.name) for t in DIMENSIONS + (LAUNCH,)}


def build_star(records: DataFrame, loaded_at: str | datetime, start: Column | int = 1) -> Star:
    """Star schema over kept records (page_no, pos and the flat columns)."""
    dims = dimensions(records)
    return Star(launch=launch_rows(records, loaded_at, start), **dims)


def rejected_pages(flat: DataFrame) -> DataFrame:
    """Pages with at least one invalid record, with counts and the union of reasons.

    ``flat`` holds the chosen landing of each page; a page's group is bounded
    by the page size, so collecting its codes is cheap.
    """
    bad = F.size("violations") > 0
    return (
        flat.groupBy("page_no")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count_distinct("pos").alias("records"),
            F.count_if(bad).alias("bad_records"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(bad, F.col("violations")))))).alias(
                "reasons"
            ),
        )
        .where("bad_records > 0")
    )


def rejected_rows(flat: DataFrame) -> DataFrame:
    """One row per invalid record."""
    return flat.where(F.size("violations") > 0).select("page_no", "pos", "api_id", "violations")
