"""Key operators: first-wins de-duplication, insert-if-absent and dense ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftoff.schema import ARRIVAL


def first_wins(
    df: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = ARRIVAL, last: bool = False
) -> DataFrame:
    """One row per non-NULL key: all columns of its first (or ``last``) record by ``order``.

    The whole row of the first record survives, NULLs included; values are
    never merged across records. Planned as a row_number limit, which Spark
    applies partially before the shuffle, so a hot key (one site holding a
    large share of records) sends one row per map task, not all its records.
    """
    w = Window.partitionBy(key).orderBy(*[F.desc(c) if last else F.asc(c) for c in order])
    return (
        df.where(F.col(key).isNotNull())
        .select(*dict.fromkeys([key, *columns, *order]))
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(key, *[c for c in columns if c != key])
    )


def insert_if_absent(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet stored (stored rows never change)."""
    return incoming.join(stored.select(key), key, "left_anti")


def dense_ids(
    df: DataFrame,
    id_col: str,
    group: str = "page_no",
    order: str | list[str] = "pos",
    start: Column | int = 1,
    block_size: int = 4096,
    rank: str | None = None,
) -> DataFrame:
    """Number rows start, start+1, ... in (group, order) order with no gaps.

    A global row_number would move every row into one task. Instead only
    counts travel: rows per group, then groups per block of ``block_size``
    consecutive group values. The running sum over blocks sees one row per
    block; the running sum over groups is partitioned by block; each row then
    adds its rank inside its group. ``group`` must be a non-negative integer.
    With ``rank`` (a column already holding 1..n inside each group) no window
    over the rows is needed at all.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_block", F.floor(F.col(group) / block_size))
    before = Window.unboundedPreceding
    blocks = (
        counts.groupBy("_block")
        .agg(F.sum("_n").alias("_block_n"))
        .withColumn(
            "_block_base",
            F.coalesce(
                F.sum("_block_n").over(Window.orderBy("_block").rowsBetween(before, -1)), F.lit(0)
            ),
        )
        .select("_block", "_block_base")
    )
    bases = (
        counts.withColumn(
            "_group_base",
            F.coalesce(
                F.sum("_n").over(Window.partitionBy("_block").orderBy(group).rowsBetween(before, -1)),
                F.lit(0),
            ),
        )
        .join(blocks, "_block")
        .select(group, (F.col("_block_base") + F.col("_group_base")).alias("_base"))
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    within = F.col(rank) if rank else F.row_number().over(Window.partitionBy(group).orderBy(order))
    return (
        df.join(bases, group)
        .withColumn(id_col, (start_col + F.col("_base") + within - 1).cast("bigint"))
        .drop("_base")
    )
