"""Small arithmetic and labelling expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftoff.schema import PAGE_SIZE


def truncated_percentage(part: Column, whole: Column) -> Column:
    """floor(part * 100 / whole) for non-negative counts; NULL when whole is 0.

    Whole-number division keeps the reference behaviour where 2 of 3 is 66.
    Exact while part * 100 stays below 2**53.
    """
    return F.when(
        whole != 0, F.floor(part.cast("double") * 100 / whole.cast("double")).cast("bigint")
    )


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as DOUBLE; NULL when whole is 0 or NULL."""
    return part.cast("double") / F.nullif(whole.cast("double"), F.lit(0.0))


def page_label(page_no: Column, page_size: int = PAGE_SIZE) -> Column:
    """File label ids_<first>-<last>.json of a page; it always claims a full page."""
    first = page_no * page_size + 1
    last = (page_no + 1) * page_size
    return F.format_string("ids_%d-%d.json", first, last)


def label_page_no(label: Column, page_size: int = PAGE_SIZE) -> Column:
    """Page number parsed back from an ids_<first>-<last>.json label."""
    first = F.regexp_extract(label, r"ids_([0-9]+)-[0-9]+", 1).try_cast("bigint")
    return F.floor((first - 1) / page_size).cast("bigint")


def is_in(c: Column, values) -> Column:
    """c IN (values); NULL never passes."""
    return F.coalesce(c.isin(*values), F.lit(False))
