"""Key checks and delete actions that a relational schema would enforce.

Parquet tables carry no constraints, so the checks are DataFrame operators:
primary keys (non-NULL, unique), foreign-key orphans, ON DELETE SET NULL for
missions and restricted deletes for the other dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.schema import FOREIGN_KEYS, SET_NULL_ON_DELETE

# Request entity name -> launch column referring to that dimension.
ENTITY_COLUMN = {spec.name: col for col, spec in FOREIGN_KEYS.items()}
RESTRICTED = tuple(e for e, c in ENTITY_COLUMN.items() if c not in SET_NULL_ON_DELETE)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_report(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Per table: row count, rows with a NULL key and key values occurring twice or more.

    One aggregate per table over its key counts (map-side combined).
    """
    frames = []
    for name, df in tables.items():
        key = keys[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("null_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("c") > 1)).alias("duplicate_keys"),
            ).select(F.lit(name).alias("table_name"), "row_count", "null_keys", "duplicate_keys")
        )
    return _union(frames)


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Deletion requests with the entity trimmed and lower-cased."""
    return requests.select(
        "request_id",
        F.lower(F.trim("entity")).alias("entity"),
        F.col("entity_id").cast("int").alias("entity_id"),
        "requested_at",
    )


def _existing(requests: DataFrame, dims: dict[str, DataFrame], entities) -> DataFrame:
    """Requests (entity, entity_id, ...) whose id exists in its dimension."""
    frames = []
    for e in entities:
        key = FOREIGN_KEYS[ENTITY_COLUMN[e]].key
        keys = dims[e].select(F.col(key).alias("entity_id"))
        frames.append(requests.where(F.col("entity") == e).join(keys, "entity_id", "left_semi"))
    return _union(frames)


def _references(launch: DataFrame, entity: str) -> DataFrame:
    """Launch counts per referenced id of one dimension, pre-aggregated."""
    col = ENTITY_COLUMN[entity]
    return (
        launch.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("entity_id"))
        .agg(F.count(F.lit(1)).alias("refs"))
        .withColumn("entity", F.lit(entity))
    )


def foreign_key_orphans(launch: DataFrame, dims: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Launch keys left dangling if every requested dimension row were removed unchecked."""
    removed = _existing(normalized_requests(requests), dims, ENTITY_COLUMN).select("entity", "entity_id").distinct()
    frames = []
    for entity, col in ENTITY_COLUMN.items():
        gone = removed.where(F.col("entity") == entity).select(F.col("entity_id").alias("fk_value"))
        frames.append(
            launch.where(F.col(col).isNotNull())
            .select("launch_id", F.lit(col).alias("fk_column"), F.col(col).alias("fk_value"))
            .join(gone, "fk_value", "left_semi")
        )
    return _union(frames).select("launch_id", "fk_column", "fk_value")


def requested_deletions(dims: dict[str, DataFrame], requests: DataFrame, entity: str) -> DataFrame:
    """(entity, entity_id) of the existing rows of one dimension whose deletion is requested."""
    return _existing(normalized_requests(requests), dims, [entity]).select("entity", "entity_id").distinct()


def null_keys(launch: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """Launch table with ``column`` set to NULL where its value is in ``gone``."""
    marked = gone.select(F.col(gone.columns[0]).alias(column), F.lit(True).alias("_gone"))
    cols = [F.when(F.col("_gone"), F.lit(None).cast("int")).otherwise(F.col(column)).alias(column) if c == column else F.col(c) for c in launch.columns]
    return launch.join(marked, column, "left").select(*cols)


def restricted_delete_check(launch: DataFrame, dims: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Requests on rocket, location, pad or status that launches still reference."""
    reqs = _existing(normalized_requests(requests), dims, RESTRICTED)
    refs = _union([_references(launch, e) for e in RESTRICTED])
    return reqs.join(refs, ["entity", "entity_id"]).select(
        "request_id", "entity", "entity_id", F.col("refs").alias("blocking_launches")
    )


def deletion_outcomes(launch: DataFrame, dims: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """What becomes of each request when they are applied in (requested_at, request_id) order.

    Only a mission deletion changes launches (their key becomes NULL), so
    references to the other dimensions never change and each request's
    outcome follows from its place among requests for the same row: the
    first one acts, later ones find the row deleted (or still refused).
    """
    reqs = normalized_requests(requests)
    known = F.col("entity").isin(*ENTITY_COLUMN)
    exists = _existing(reqs.where(known), dims, ENTITY_COLUMN).select(
        "request_id", F.lit(True).alias("_exists")
    )
    refs = _union([_references(launch, e) for e in ENTITY_COLUMN])
    nth = F.row_number().over(Window.partitionBy("entity", "entity_id").orderBy("requested_at", "request_id"))
    staged = (
        reqs.join(exists, "request_id", "left")
        .join(refs, ["entity", "entity_id"], "left")
        .withColumn("_nth", nth)
        .withColumn("refs", F.coalesce("refs", F.lit(0)).cast("bigint"))
    )
    is_mission = F.col("entity").isin(*[e for e, c in ENTITY_COLUMN.items() if c in SET_NULL_ON_DELETE])
    outcome = (
        F.when(~known, "unknown_entity")
        .when(F.col("_exists").isNull(), "not_found")
        .when(is_mission, F.when(F.col("_nth") == 1, "deleted").otherwise("not_found"))
        .when(F.col("refs") > 0, "refused")
        .when(F.col("_nth") == 1, "deleted")
        .otherwise("not_found")
    )
    return staged.select(
        "request_id",
        "entity",
        "entity_id",
        outcome.alias("outcome"),
        F.when(outcome.isin("deleted", "refused"), F.col("refs")).otherwise(F.lit(0)).cast("bigint").alias(
            "referencing_launches"
        ),
    )


def foreign_key_check(launch: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(fk_column, filled_keys, null_keys, orphan_launches, orphan_keys) for each foreign key of ``launch``.

    Launches become (column, key) pairs, counted before they are shuffled; one
    join then finds the dimension rows of all five keys. Each column has its
    row, also when there are no launches.
    """
    pairs = [F.struct(F.lit(c).alias("fk_column"), F.col(c).alias("key")) for c in FOREIGN_KEYS]
    counts = launch.select(F.inline(F.array(*pairs))).groupBy("fk_column", "key").agg(F.count(F.lit(1)).alias("n"))
    known = _union([dims[t.name].select(F.lit(c).alias("fk_column"), F.col(t.key).alias("key")) for c, t in FOREIGN_KEYS.items()])
    known = known.distinct().withColumn("known", F.lit(True))  # marked afterwards, so the join finds the keys where they are
    columns = launch.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in FOREIGN_KEYS])).alias("fk_column"), F.lit(None).cast("int").alias("key"), F.lit(0).cast("long").alias("n"))
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    return (
        counts.join(known, ["fk_column", "key"], "left")
        .unionByName(columns.withColumn("known", F.lit(None).cast("boolean")))
        .groupBy("fk_column")
        .agg(
            total(F.col("key").isNotNull()).alias("filled_keys"),
            total(F.col("key").isNull()).alias("null_keys"),
            total(orphan).alias("orphan_launches"),
            F.count_if(orphan).alias("orphan_keys"),
        )
    )


def load_audit(records: DataFrame, inserted: dict[str, DataFrame]) -> DataFrame:
    """(page_no, table_name, records, rejected, null_keys, inserted, ignored): what became of the records of each page.

    ``records`` has a column ``loads``, false where a record was rejected.
    ``inserted`` has the page number of the record behind each new dimension row.
    """
    keys = {t.name: c for c, t in FOREIGN_KEYS.items()}
    pages = records.groupBy("page_no").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("loads")).alias("rejected"),
        *[F.count_if(F.col("loads") & F.col(c).isNull()).alias(t) for t, c in keys.items()],
    )
    tables = [F.struct(F.lit(t).alias("table_name"), F.col(t).alias("null_keys")) for t in keys]
    tables.append(F.struct(F.lit("launch").alias("table_name"), F.lit(0).cast("long").alias("null_keys")))
    audit = pages.select("page_no", "records", "rejected", F.inline(F.array(*tables)))
    new = _union([df.select("page_no", F.lit(t).alias("table_name")) for t, df in inserted.items()])
    new = new.groupBy("page_no", "table_name").agg(F.count(F.lit(1)).alias("new"))
    left = F.col("records") - F.col("rejected") - F.col("null_keys")
    rows = F.when(F.col("table_name") == "launch", left).otherwise(F.coalesce("new", F.lit(0)))
    return audit.join(new, ["page_no", "table_name"], "left").select(
        "page_no", "table_name", "records", "rejected", "null_keys", rows.alias("inserted"), (left - rows).alias("ignored")
    )
