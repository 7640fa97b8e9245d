"""Flatten nested launch records into typed rows with validation results.

One output row per input record. Every leaf of the record is text: '' is
NULL, ids and counters become INT, coordinates FLOAT and times timestamps
without zone. Each record carries a sorted, distinct list of violations:

* ``bad_value:<column>``  non-empty text that does not convert;
* ``null_key:<column>``   a required key (rocket, pad, location, status) is NULL;
* ``too_long:<column>``   text over its length limit once trailing spaces go.

Text within its limit but padded beyond it with spaces is cut to the limit.
The whole step is one projection of built-in expressions (no Python per row).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftoff.functions.convert import (
    empty_to_null,
    fit_length,
    rtrimmed_length,
    text_to_float,
    text_to_int,
    text_to_timestamp,
)
from liftoff.schema import FIELDS, FLOAT, INT, REQUIRED_KEYS, TEXT, TIMESTAMP, Field

_CONVERTERS = {INT: text_to_int, FLOAT: text_to_float, TIMESTAMP: text_to_timestamp}

# Columns that identify a landed record; kept in front of the flat fields.
LANDING_COLUMNS = ("page_no", "pos", "landed_at")
FLAT_COLUMNS = LANDING_COLUMNS + tuple(f.name for f in FIELDS) + ("violations",)


def _raw(f: Field, record: Column | None = None) -> Column:
    """The text of a field of ``record``, or of the row."""
    return empty_to_null(F.col(f.path) if record is None else reduce(Column.getField, f.path.split("."), record))


def _convert(f: Field, raw: Column) -> Column:
    if f.kind == TEXT:
        return fit_length(raw, f.limit) if f.limit else raw
    return _CONVERTERS[f.kind](raw)


def _value(f: Field) -> Column:
    return _convert(f, _raw(f))


def _raw_name(f: Field) -> str:
    return f"_raw_{f.name}"


def _checks(f: Field, raw: Column, value: Column) -> list[Column]:
    """Violation codes a field can raise, each NULL when it does not apply."""
    out = []
    if f.kind == TEXT and f.limit:
        out.append(F.when(rtrimmed_length(raw) > f.limit, F.lit(f"too_long:{f.name}")))
    if f.kind != TEXT:
        out.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"bad_value:{f.name}")))
    if f.name in REQUIRED_KEYS:
        out.append(F.when(value.isNull(), F.lit(f"null_key:{f.name}")))
    return out


def violation_list(fields=FIELDS, column: Callable[[str], Column] = F.col) -> Column:
    """Sorted, distinct violation codes of one record; empty when clean.

    Reads the raw (``_raw_<name>``) and converted (``<name>``) columns.
    """
    codes = F.array(*[c for f in fields for c in _checks(f, column(_raw_name(f)), column(f.name))])
    return F.array_sort(F.array_distinct(F.filter(codes, lambda x: x.isNotNull())))


def flatten_records(rows: DataFrame) -> DataFrame:
    """Typed flat record plus violations for each feed row.

    ``rows`` has page_no, pos, landed_at and the nested record columns. The
    raw text and its conversion are projected once; the violation list reads
    those columns, so each field's pattern match and cast run once per row.
    """
    typed = rows.select(
        *LANDING_COLUMNS,
        *[_raw(f).alias(_raw_name(f)) for f in FIELDS if f.kind != TEXT or f.limit],
        *[_value(f).alias(f.name) for f in FIELDS],
    )
    checked = [f for f in FIELDS if f.kind != TEXT or f.limit]
    return typed.select(
        *LANDING_COLUMNS,
        *[f.name for f in FIELDS],
        violation_list(checked).alias("violations"),
    )


def flatten_page(results: Column) -> Column:
    """All records of one page as :func:`flatten_records` makes them from rows, without the landing columns."""
    checked = [f for f in FIELDS if f.kind != TEXT or f.limit]
    # Step by step, as expressions inside a transform are computed anew wherever they are used.
    raw = F.transform(results, lambda r: F.struct(*[_raw(f, r).alias(_raw_name(f)) for f in FIELDS]))
    typed = F.transform(
        raw, lambda r: F.struct(*[r[_raw_name(f)].alias(_raw_name(f)) for f in checked], *[_convert(f, r[_raw_name(f)]).alias(f.name) for f in FIELDS])
    )
    return F.transform(
        typed, lambda t: F.struct(*[t[f.name].alias(f.name) for f in FIELDS], violation_list(checked, t.getField).alias("violations"))
    )


def field_values(rows: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """One row per (record, field) of the given kinds: raw text and converted value.

    Used by the violation reports; ``value`` is the text exactly as delivered.
    """
    fields = [f for f in FIELDS if f.kind in kinds]
    pairs = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f.path).alias("value"),
                _value(f).cast("string").alias("converted"),
                (rtrimmed_length(F.col(f.path)) if f.kind == TEXT else F.lit(None).cast("int")).alias(
                    "char_length"
                ),
                F.lit(f.limit).cast("int").alias("limit"),
            )
            for f in fields
        ]
    )
    return rows.select(*LANDING_COLUMNS, F.inline(pairs))


def mark_page_acceptance(flat: DataFrame) -> DataFrame:
    """Adds ``page_ok``: true when no record of the page has a violation.

    A window over page_no; when ``flat`` is already partitioned by page (as the
    chosen-landing step leaves it) no further shuffle is needed.
    """
    bad = F.max(F.size("violations") > 0).over(Window.partitionBy("page_no"))
    return flat.withColumn("page_ok", ~bad)


def stage_for_load(flat: DataFrame) -> DataFrame:
    """Adds page_ok and each record's rank among the kept records of its page.

    ``page_rank`` numbers all records of the page by position (what
    reject_page keeps); ``valid_rank`` numbers only valid records (what
    reject_row keeps). All windows share the page partitioning of ``flat``,
    so launch ids later need only per-page offsets, not another shuffle.
    """
    by_pos = Window.partitionBy("page_no").orderBy("pos")
    valid = (F.size("violations") == 0).cast("int")
    return mark_page_acceptance(flat).withColumns(
        {
            "page_rank": F.row_number().over(by_pos),
            "valid_rank": F.sum(valid).over(by_pos.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
