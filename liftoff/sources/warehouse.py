"""A catalog database of Parquet tables and views at one location.

A table's rows lie in segments: partitions of a Parquet table ``<name>__rows``,
each written once. One small view, ``warehouse_contents``, lists the segments
that count, and every table is a view that reads just those. Replacing that one
view is therefore the only step that readers notice: a change of many tables
(:meth:`Warehouse.change`) shows up whole or, if it stops anywhere, not at all.
One writer at a time is assumed; a second one is refused when it comes to switch.

Tables that streams update block by block (:meth:`Warehouse.overwrite_partitions`)
are ordinary partitioned tables.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from copy import deepcopy

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftoff.schema import Table

CONTENTS = "warehouse_contents"
SEGMENT = "segment"
#: A stored column that hides the rows where it is true from readers.
WITHHELD = "withheld"
#: Seconds for which readers can finish with segments that no longer count.
KEEP_SECONDS = 3600
#: Smaller files count as small. Merged tables get files of about ``FILE_BYTES``.
SMALL_FILE_BYTES, FILE_BYTES = 32 << 20, 128 << 20
#: Small files that a table may have, and files in which one key may have to be looked up.
MOST_FILES = 4
#: A deletion that touches more files rewrites the table.
MOST_HIDDEN = 1_000
WRITES_AT_ONCE = 4
#: Codec of all files; texts take about half of what Spark's default leaves.
COMPRESSION = "zstd"


def partition_values(df: DataFrame, column: str) -> list[int]:
    """Distinct non-NULL values of a partition column of a small frame (one batch's blocks)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


@contextmanager
def _by_partition(spark: SparkSession) -> Iterator[None]:
    """Overwriting a table replaces only the partitions that get rows; writes side by side need this around them all."""
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(mode, before)


def _quoted(values: list[str]) -> str:
    return f"CAST(array({', '.join(repr(v) for v in values)}) AS ARRAY<STRING>)"


class Warehouse:
    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database or "liftoff_" + hashlib.sha1(self.location.encode()).hexdigest()[:12]
        self._written_here: set[tuple[str, str]] = set()
        self._outdated: list[tuple[float, str, str]] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")
        if not spark.catalog.tableExists(self.name(CONTENTS)):
            self._point_to({"version": 0, "tables": {}})

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def rows_name(self, table: str) -> str:
        return self.name(f"{table}__rows")

    def exists(self, table: str) -> bool:
        if self.spark.catalog.tableExists(self.rows_name(table)):
            return table in self.contents()["tables"]
        return self.spark.catalog.tableExists(self.name(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def stored_rows(self, table: str) -> DataFrame:
        """All stored columns of a table, and through ``_metadata`` the files that hold its rows."""
        return Change(self).table(table)

    # ------------------------------------------------------------ writes

    def contents(self) -> dict:
        """The segments of each table, as the catalog has them now."""
        return json.loads(self.table(CONTENTS).first().state)

    def _point_to(self, state: dict) -> None:
        """The switch: one catalog operation that makes ``state`` what readers see."""
        tables = state["tables"]
        segments = [f"'{t}', {_quoted([s['id'] for s in found])}" for t, found in tables.items()]
        segments = f"map({', '.join(segments)})" if segments else "CAST(map() AS MAP<STRING, ARRAY<STRING>>)"
        hidden = _quoted([f for found in tables.values() for s in found for f in s["hidden"]])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(CONTENTS)} AS "
            f"SELECT {segments} AS segments, {hidden} AS hidden_files, '{json.dumps(state)}' AS state"
        )

    @contextmanager
    def change(self) -> Iterator[Change]:
        """A change of any number of tables that readers see at once when the block ends.

        If the block raises, nothing has changed, and what it wrote is removed.
        """
        change = Change(self)
        try:
            yield change
            before = self.contents()
            if before["version"] != change.version:
                raise RuntimeError(f"another writer changed {self.database} in the meantime")
        except BaseException:
            self._drop_segments(change.written)
            raise
        self._point_to({"version": change.version + 1, "tables": change.tables})
        self._written_here |= set(change.written)
        now = {(t, s["id"]) for t, found in change.tables.items() for s in found}
        gone = {(t, s["id"]) for t, found in before["tables"].items() for s in found} - now
        self._outdated += [(time.monotonic(), *x) for x in sorted(gone & self._written_here)]
        due = [x for x in self._outdated if x[0] < time.monotonic() - KEEP_SECONDS]
        self._drop_segments([(t, s) for _, t, s in due])
        self._outdated = self._outdated[len(due) :]
        for table in {t for t, _ in change.written}:
            self._written(table)

    def _drop_segments(self, segments: list[tuple[str, str]]) -> None:
        """Removes segments that this object wrote itself."""
        for table, segment in segments:
            self.spark.sql(f"ALTER TABLE {self.rows_name(table)} DROP IF EXISTS PARTITION ({SEGMENT} = '{segment}')")

    def replace(self, table: str, df: DataFrame, spec: Table | None = None, cluster: bool = False, partition_by: tuple[str, ...] = ()) -> None:
        """Gives ``table`` the rows of ``df``, which may read the table itself; see :meth:`Change.replace`."""
        with self.change() as change:
            change.replace(table, df, spec, cluster, partition_by)

    def append(self, table: str, df: DataFrame, spec: Table | None = None, cluster: bool = False) -> None:
        """Adds rows to ``table``; columns bind by name."""
        with self.change() as change:
            change.append(table, df, spec, cluster)

    def rewrite(self, table: str, df: DataFrame, spec: Table | None = None) -> None:
        """The same as :meth:`replace`, for rows computed from the table's own."""
        self.replace(table, df, spec)

    def rewrite_all(self, tables: dict[str, tuple[DataFrame, Table | None]]) -> None:
        """Replaces several tables, whose new rows may read any of them, in one change."""
        with self.change() as change:
            for name, (df, spec) in tables.items():
                change.replace(name, df, spec)

    def _written(self, table: str) -> None:
        """Drop this session's cached file listing of a table just written.

        A DataFrame of another session (a streaming micro-batch runs in a
        clone of the session) refreshes only that session's listing when it
        writes; reads through this warehouse must still see the new files.
        """
        self.spark.catalog.refreshTable(self.name(table))

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """The rows of ``df``, computed once and stored compressed until the block ends."""
        name = self.name(f"staged_{uuid.uuid4().hex[:12]}")
        try:
            df.write.format("parquet").option("compression", COMPRESSION).saveAsTable(name)
            yield self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def overwrite_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        touched: list[int],
        spec: Table | None = None,
    ) -> None:
        """Replace the rows of the ``touched`` partitions with ``df``; others stay.

        ``df`` is the complete new content of those partitions and may read
        the table itself, as Spark exchanges the folders when all rows are
        written. Its partition column is read once more, so stage what is
        costly to compute. A touched partition that ``df`` leaves without rows
        is dropped. The cost follows the touched partitions, not the size of the table.
        """
        if not self.exists(table):
            self._create_partitioned(table, df, partition_by, spec)
        present = partition_values(df, partition_by)  # at most len(touched)
        with _by_partition(df.sparkSession):
            df.select(*self.table(table).columns).hint("rebalance", partition_by).write.insertInto(self.name(table), overwrite=True)
        for value in sorted(set(touched) - set(present)):
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({partition_by} = {int(value)})")
        self._written(table)

    def at_once(self, *writes: Callable[[], None]) -> None:
        """Runs writes of different tables side by side, as none alone keeps a cluster busy."""
        with _by_partition(self.spark), ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
            for done in [pool.submit(inheritable_thread_target(self.spark)(w)) for w in writes]:
                done.result()

    def _create_partitioned(self, table: str, df: DataFrame, partition_by: str, spec: Table | None) -> None:
        """Empty table partitioned by one column: the spec's typed columns first."""
        declared = [f"{c} {spec.sql_types[c]}" for c in spec.columns] if spec else []
        named = set(spec.columns) if spec else set()
        extra = [f for f in df.schema if f.name not in named and f.name != partition_by]
        declared += [f"{f.name} {f.dataType.simpleString()}" for f in extra]
        declared.append(f"{partition_by} {df.schema[partition_by].dataType.simpleString()}")
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({', '.join(declared)}) USING parquet OPTIONS (compression '{COMPRESSION}') PARTITIONED BY ({partition_by})"
        )

    # ------------------------------------------------------------- views

    def create_view(self, view: str, select_sql: str, columns: tuple[str, ...]) -> None:
        """CREATE OR REPLACE VIEW with a positional column list."""
        cols = ", ".join(columns)
        body = select_sql.format(db=self.database)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} ({cols}) AS {body}")

    def drop_table(self, table: str) -> None:
        """Leaves ``table`` without rows; ``exists`` is false until it is written again."""
        with self.change() as change:
            change.drop(table)

    def drop_view(self, view: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name(view)}")

    def max_value(self, table: str, column: str, default: int = 0) -> int:
        """Largest value of a column (one number, aggregated on the executors)."""
        if not self.exists(table):
            return default
        got = self.table(table).agg(F.max(column)).first()[0]
        return default if got is None else int(got)


class Change:
    """Tables that are being written; :meth:`Warehouse.change` begins and ends it."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        state = wh.contents()
        self.version: int = state["version"]
        self.tables: dict[str, list[dict]] = deepcopy(state["tables"])
        self.written: list[tuple[str, str]] = []

    def exists(self, table: str) -> bool:
        return table in self.tables

    def segments(self, table: str) -> int:
        return len(self.tables[table])

    def table(self, table: str, new_only: bool = False) -> DataFrame:
        """All stored columns of ``table`` as this change leaves it, or only the rows that it added."""
        new = {s for t, s in self.written if t == table}
        found = [s for s in self.tables[table] if not new_only or s["id"] in new]
        rows = self.wh.spark.table(self.wh.rows_name(table)).where(F.col(SEGMENT).isin([s["id"] for s in found]))
        hidden = [f for s in found for f in s["hidden"]]
        return (rows.where(~F.col("_metadata.file_name").isin(hidden)) if hidden else rows).drop(SEGMENT)

    def drop(self, table: str) -> None:
        self.tables.pop(table, None)

    def replace(self, table: str, df: DataFrame, spec: Table | None = None, cluster: bool = False, partition_by: tuple[str, ...] = ()) -> None:
        """Gives ``table`` the rows of ``df``.

        With ``cluster`` the rows are range-partitioned and sorted by the
        spec's key, so each file covers a narrow key range and Parquet
        min/max statistics let lookups by key skip most files. With
        ``partition_by`` the rows of a partition are brought together first, so
        each gets one file, or a few if it is large. Columns beyond those of
        ``spec`` are stored, but readers don't see them.
        """
        self.tables[table] = [self._write(table, df, spec, cluster, partition_by)]

    def append(self, table: str, df: DataFrame, spec: Table | None = None, cluster: bool = False) -> None:
        """Adds the rows of ``df`` to ``table``, which begins with them if it doesn't exist."""
        segment = self._write(table, df, spec, cluster)
        self.tables.setdefault(table, []).append(segment)

    def _write(self, table: str, df: DataFrame, spec: Table | None, cluster: bool, partition_by: tuple[str, ...] = ()) -> dict:
        name, catalog = self.wh.rows_name(table), self.wh.spark.catalog
        if not catalog.tableExists(name):
            self._create(table, df, spec, partition_by)
        stored = [c.name for c in catalog.listColumns(name) if c.name != SEGMENT]
        inner = [c.name for c in catalog.listColumns(name) if c.isPartition and c.name != SEGMENT]
        unknown = set(df.columns) - set(stored)
        if spec and unknown:  # bookkeeping columns that an earlier version didn't store
            added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in unknown)
            self.wh.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added})")
            self._show(table, list(spec.columns))
            return self._write(table, df, spec, cluster, partition_by)
        if unknown:
            raise ValueError(f"{table} has no columns {sorted(unknown)}")
        df = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in stored])
        if cluster and spec:
            df = df.repartitionByRange(spec.key).sortWithinPartitions(spec.key)
        elif inner:
            df = df.hint("rebalance", *inner)
        segment = uuid.uuid4().hex[:12]
        self.written.append((table, segment))
        place = ", ".join([f"{SEGMENT} = '{segment}'", *inner])
        df.sparkSession.sql(f"INSERT INTO {name} PARTITION ({place}) SELECT * FROM {{rows}}", rows=df)
        return {"id": segment, "hidden": [], "sorted": cluster}

    def _create(self, table: str, df: DataFrame, spec: Table | None, partition_by: tuple[str, ...]) -> None:
        types = {f.name: f.dataType.simpleString() for f in df.schema} | (spec.sql_types if spec else {})
        types[SEGMENT] = "STRING"
        columns = list(dict.fromkeys([*(spec.columns if spec else ()), *df.columns]))
        order = [*[c for c in columns if c not in partition_by], SEGMENT, *partition_by]
        declared = ", ".join(f"`{c}` {types[c]}" for c in order)
        partitions = ", ".join([SEGMENT, *partition_by])
        self.wh.spark.sql(
            f"CREATE TABLE {self.wh.rows_name(table)} ({declared}) USING parquet OPTIONS (compression '{COMPRESSION}') PARTITIONED BY ({partitions})"
        )
        self._show(table, list(spec.columns if spec else df.columns))

    def _show(self, table: str, columns: list[str], hiding: bool = False) -> None:
        """The view through which readers see a table. Only tables that lost single files ask for file names."""
        contents = self.wh.name(CONTENTS)
        visible = f"array_contains(try_element_at((SELECT segments FROM {contents}), '{table}'), {SEGMENT})"
        if hiding:
            visible += f" AND NOT array_contains((SELECT hidden_files FROM {contents}), _metadata.file_name)"
        if WITHHELD in self.wh.spark.table(self.wh.rows_name(table)).columns:
            visible += f" AND {WITHHELD} IS NOT TRUE"
        listed = ", ".join(f"`{c}`" for c in columns)
        self.wh.spark.sql(f"CREATE OR REPLACE VIEW {self.wh.name(table)} AS SELECT {listed} FROM {self.wh.rows_name(table)} WHERE {visible}")

    # ------------------------------------------------- single rows and files

    def update_rows(self, table: str, key: str, keys: DataFrame, update: Callable[[DataFrame], DataFrame]) -> None:
        """Applies ``update`` to the files that hold rows whose ``key`` is in ``keys``; all other files stay.

        ``update`` gets all rows of those files and returns what is left of them.
        """
        files = self.table(table).select(key, F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_path").alias("path"))
        touched = files.join(keys.select(key), key, "left_semi").select("file", "path").distinct().limit(MOST_HIDDEN + 1).collect()
        if not touched:
            return
        if len(touched) > MOST_HIDDEN:
            self.replace(table, update(self.table(table)))
            return
        names = [r.file for r in touched]
        rows = self.table(table).where(F.col("_metadata.file_name").isin(names))
        self.append(table, update(rows))
        for segment in self.tables[table]:
            if hidden := [r.file for r in touched if f"{SEGMENT}={segment['id']}/" in r.path]:
                segment["hidden"] += hidden
                segment.pop("files", None)  # measured again when it matters
        self._show(table, self.wh.table(table).columns, hiding=True)

    def compact(self, table: str, key: str | None = None) -> None:
        """Merges segments so that few small files remain, and few files whose ranges of ``key`` overlap.

        Large segments with a key range of their own stay as they are. Of the
        others the smallest are merged, together with all that are no larger
        than what is being merged, so that a row is rewritten seldom.
        """
        self._measure(table, key)
        self.tables[table] = [s for s in self.tables[table] if s["files"]] or self.tables[table][:1]
        merged = segments_to_merge(self.tables[table])
        if not merged:
            return
        kept = [s for s in self.tables[table] if s not in merged]
        self.tables[table] = merged
        files = max(1, sum(s["bytes"] for s in merged) // FILE_BYTES)
        rows = self.table(table)
        rows = rows.repartitionByRange(files, key).sortWithinPartitions(key) if key else rows.repartition(files)
        self.tables[table] = [*kept, self._write(table, rows, None, False) | {"sorted": key is not None}]

    def _measure(self, table: str, key: str | None) -> None:
        """Adds number and bytes of files and the range of ``key`` to the segments that lack them."""
        new = [s for s in self.tables[table] if "files" not in s]
        if not new:
            return
        bounds = [F.min(key), F.max(key)] if key else [F.lit(None), F.lit(None)]
        rows = self.wh.spark.table(self.wh.rows_name(table)).where(F.col(SEGMENT).isin([s["id"] for s in new]))
        files = rows.groupBy(SEGMENT, F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("size")).agg(*[b.alias(n) for b, n in zip(bounds, ("low", "high"))])
        hidden = [f for s in new for f in s["hidden"]]
        files = files.where(~F.col("file").isin(hidden)) if hidden else files
        found = {r[0]: r[1:] for r in files.groupBy(SEGMENT).agg(F.count("file"), F.sum("size"), F.min("low"), F.max("high")).collect()}
        for s in new:
            s["files"], s["bytes"], s["low"], s["high"] = found.get(s["id"], (0, 0, None, None))


def segments_to_merge(segments: list[dict]) -> list[dict]:
    """The measured segments that have to be merged to keep to ``MOST_FILES``; none if all is well."""

    def overlaps(s: dict) -> bool:
        return s["low"] is not None and any(s is not t and t["low"] is not None and s["low"] <= t["high"] and t["low"] <= s["high"] for t in segments)

    def small(s: dict) -> bool:
        return s["bytes"] < SMALL_FILE_BYTES * s["files"]

    def files(some: list[dict]) -> int:
        """The small files, or those in which one key may lie, whichever are more."""
        depth = sum(1 if s["sorted"] else s["files"] for s in some if s["low"] is not None)
        return max(depth, sum(s["files"] for s in some if small(s)))

    crowd = [s for s in segments if s["files"] and (small(s) or overlaps(s) or not s["sorted"] and s["low"] is not None)]
    if files(crowd) <= MOST_FILES:
        return []
    rest, merged = sorted(crowd, key=lambda s: s["bytes"]), []
    while rest and (files(rest) + 1 > MOST_FILES or rest[0]["bytes"] <= sum(s["bytes"] for s in merged)):
        merged.append(rest.pop(0))
    return merged
