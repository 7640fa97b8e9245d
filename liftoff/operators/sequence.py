"""Ordered operations per key that stay parallel when one key is hot.

A plain ``lag`` over ``Window.partitionBy(key)`` sends all rows of a key to
one task; a launch site holding a large share of all records would then be
sorted by a single task. Here each key's rows are cut into buckets (for
example days), ordered within (key, bucket), and the last value of each
bucket is carried to the first row of the next non-empty bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_bucket(ts: str) -> Column:
    """Bucket of a timestamp column: whole days since the epoch."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str = "prev",
) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row of the same key in ``order``.

    ``order`` must be a total order within a key. Sorting happens per
    (key, bucket); the carry between buckets is a window over one row per
    (key, bucket).
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    w = Window.partitionBy(key, b).orderBy(*order)
    rows = rows.withColumn("_lag", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    ends = rows.groupBy(key, b).agg(F.max_by(value, F.struct(*order)).alias("_carry"))
    carry = (
        ends.withColumn(b, F.lead(b).over(Window.partitionBy(key).orderBy(b)))
        .where(F.col(b).isNotNull())
    )
    return (
        rows.join(carry, [key, b], "left")
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
        .drop(b, "_lag", "_first", "_carry")
    )


def with_running_count(
    df: DataFrame, key: str, order: Sequence[str], counted: Column, bucket: Column, out: str
) -> DataFrame:
    """Adds ``out``: how many rows of the same key are ``counted``, up to and including this one in ``order``.

    Rows are only sorted within their bucket; what earlier buckets hold comes
    from one row for each of them. NULL is a key like any other.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket).withColumn("_one", counted.cast("int"))
    so_far = F.sum("_one").over(Window.partitionBy(key, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    before = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(F.col(key).alias("_key"), F.col(b).alias("_at")).agg(F.sum("_one").alias("_sum"))
    sums = sums.select("_key", "_at", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    joined = rows.withColumn("_so_far", so_far).join(sums, F.col(key).eqNullSafe(F.col("_key")) & (F.col(b) == F.col("_at")))
    return joined.withColumn(out, F.col("_so_far") + F.col("_before")).drop(b, "_one", "_so_far", "_before", "_key", "_at")


def lower_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, the smallest v with at least half of the values <= v.

    Values are first counted per (key, value), so the ordered pass runs over
    distinct values only.
    """
    counted = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_c").over(Window.partitionBy(key))
    return (
        counted.withColumn("_cum", F.sum("_c").over(w))
        .withColumn("_n", total)
        .where(F.col("_cum") * 2 >= F.col("_n"))
        .groupBy(key)
        .agg(F.min(value).alias("median"))
    )
