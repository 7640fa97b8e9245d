"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.session import shared_dir

#: Bytes of text that a task works on at once.
BLOCK_BYTES = 4 << 20
#: Rows up to which a lookup table is sent to every executor.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """The same rows, stored once in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df``, marked for a broadcast join if it has few enough rows.

    ``df`` should be stored or cheap: it is counted unless ``rows`` is known.
    A larger table stays unmarked, and Spark shuffles both sides.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= BROADCAST_ROWS else df


def send(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcasts an object with its class, for ``received``."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def received(shared: Broadcast) -> Any:
    """The object that ``send`` broadcast. A worker unpacks it once, and later tasks find what it has cached."""
    if not hasattr(shared, "unpacked"):
        shared.unpacked = cloudpickle.loads(shared.value)
    return shared.unpacked


def text_blocks(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches with at most ``BLOCK_BYTES`` in a text column.

    A longer text makes a slice of its own. NULL texts become empty ones.
    """
    for batch in batches:
        start, size = 0, 0
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > BLOCK_BYTES:
                yield _filled(batch.slice(start, i - start), column)
                start, size = i, 0
            size += n
        if start < len(lengths):
            yield _filled(batch.slice(start), column)


def _filled(batch: pa.RecordBatch, column: int) -> pa.RecordBatch:
    return batch.set_column(column, batch.schema.names[column], batch.column(column).fill_null(""))
