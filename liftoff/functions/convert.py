"""Column expressions that turn delivered text into typed values.

Upstream leaves arrive as text. Each converter returns NULL for text that does
not have the accepted shape, so callers can tell "absent" (NULL input) from
"bad" (non-NULL input, NULL output). All of them are built-in expressions and
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: decimal digits with an optional sign, nothing else.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal number text with an optional exponent; no NaN, Infinity or blanks.
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# ISO-8601 date-time with optional fraction and an optional zone suffix.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def empty_to_null(c: Column) -> Column:
    """'' becomes NULL; every other text, blanks included, is kept exactly."""
    return F.nullif(c, F.lit(""))


def text_to_int(c: Column) -> Column:
    """INT from integer text; NULL when the text is not an integer in range."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def text_to_float(c: Column) -> Column:
    """32-bit FLOAT from decimal text; NULL otherwise, also where the number is too large for one."""
    value = c.try_cast("float")
    return F.when(c.rlike(FLOAT_PATTERN) & (F.abs(value) < float("inf")), value)


def text_to_timestamp(c: Column) -> Column:
    """Timestamp without zone from ISO text.

    A zone suffix (Z or +-hh:mm) is dropped, not applied, so the wall-clock
    time is kept whatever the session time zone is.
    """
    local = F.regexp_replace(c, _ZONE_SUFFIX, "")
    return F.when(c.rlike(TIMESTAMP_PATTERN), local.try_cast("timestamp_ntz"))


def rtrimmed_length(c: Column) -> Column:
    """Length in characters once trailing spaces are removed."""
    return F.char_length(F.rtrim(c))


def fit_length(c: Column, limit: int) -> Column:
    """Cut only trailing spaces beyond limit; longer text is left as is."""
    return F.when(
        (F.char_length(c) > limit) & (rtrimmed_length(c) <= limit), F.substring(c, 1, limit)
    ).otherwise(c)
