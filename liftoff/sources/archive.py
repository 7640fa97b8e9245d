"""Raw page archive: each successful landing kept as one JSON envelope."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftoff.functions.metrics import page_label
from liftoff.operators.flatten import flatten_page
from liftoff.schema import FIELD_BY_NAME, RECORD, RECORD_FIELDS, TABLES

_RESULTS = T.ArrayType(RECORD)


def raw_page_archive(feed: DataFrame, page_log: DataFrame) -> DataFrame:
    """(page_no, landed_at, page_label, records, payload) per status-200 landing.

    The payload is the page envelope {count, next, results}, results ordered by
    position with null fields kept. A landing's records are grouped into one
    row; a group holds one listing page, so its size is bounded by the page.
    """
    ok = (
        page_log.where(F.col("http_status") == 200)
        .select("page_no", "landed_at", "count", "next")
        .dropDuplicates(["page_no", "landed_at"])
    )
    # Copies of a row are identical, so array_distinct removes repeated
    # deliveries inside the group: one shuffle, by landing.
    grouped = (
        feed.groupBy("page_no", "landed_at")
        .agg(F.array_sort(F.array_distinct(F.collect_list(F.struct("pos", *RECORD_FIELDS)))).alias("_recs"))
        .withColumn("records", F.size("_recs"))
    )
    results = F.coalesce(
        F.transform("_recs", lambda r: r.dropFields("pos")), F.from_json(F.lit("[]"), _RESULTS)
    )
    envelope = F.struct(F.col("count"), F.col("next"), results.alias("results"))
    return ok.join(grouped, ["page_no", "landed_at"], "left").select(
        "page_no",
        "landed_at",
        page_label(F.col("page_no")).alias("page_label"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("payload"),
    )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the records of a landing that lie in the same batch, with their JSON texts compressed together."""
    for batch in batches:
        landings = pa.Table.from_batches([batch]).group_by(["page_no", "landed_at"], use_threads=False)
        found = landings.aggregate([("pos", "list"), ("text", "list")]).combine_chunks()
        codec = pa.Codec("zstd", compression_level=3)
        texts = ["\n".join(t.as_py()).encode() for t in found["text_list"]]
        columns = [found["page_no"], found["landed_at"], found["pos_list"], [len(t) for t in texts], [codec.compress(t, asbytes=True) for t in texts]]
        yield from pa.table(columns, ["page_no", "landed_at", "positions", "bytes", "packed"]).to_batches()


def _unpacked(parts: list) -> list[str]:
    """The texts of all ``parts`` of one landing, in their order; JSON texts hold no line breaks."""
    return [t for p in parts for t in pa.decompress(p.packed, p.bytes, "zstd", asbytes=True).decode().split("\n")]


def landed_pages(feed: DataFrame, page_log: DataFrame) -> DataFrame:
    """The rows of :func:`raw_page_archive` with all that is needed to load from them, grouped in one shuffle by page.

    ``positions`` holds the position of each result, and ``is_latest`` tells the
    last landing of a page that has records. Landings that the log doesn't
    know as successful are ``withheld`` from the archive, but load all the same.
    Records of a landing repeat much of each other, so they are shuffled as
    compressed JSON texts, together as far as they lie together in the feed.
    """
    record = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    records = feed.select("page_no", "landed_at", "pos", record.alias("text")).mapInArrow(
        _packed, "page_no bigint, landed_at timestamp_ntz, positions array<int>, bytes bigint, packed binary"
    )
    logged = page_log.where(F.col("http_status") == 200).select("page_no", "landed_at", F.struct("count", "next").alias("head"))
    part = F.when(F.col("packed").isNotNull(), F.struct("positions", "bytes", "packed"))
    landings = (
        records.unionByName(logged, allowMissingColumns=True)
        .repartition("page_no")
        .groupBy("page_no", "landed_at")
        .agg(F.collect_list(part).alias("parts"), F.max("head").alias("head"))
    )
    filled = F.when(F.size("parts") > 0, F.col("landed_at"))
    texts = F.udf(_unpacked, "array<string>", useArrow=False)("parts")
    results = F.arrays_zip(F.flatten("parts.positions"), texts).cast("array<struct<pos: int, text: string>>")
    head = F.to_json("head", {"ignoreNullFields": "false"})
    latest = F.coalesce(filled == F.max(filled).over(Window.partitionBy("page_no")), F.lit(False))
    return landings.withColumn("is_latest", latest).withColumn("r", F.array_sort(F.array_distinct(results))).select(
        "page_no",
        "landed_at",
        page_label(F.col("page_no")).alias("page_label"),
        F.size("r").cast("bigint").alias("records"),
        F.concat(F.coalesce(F.rtrim(head, F.lit("}")), F.lit('{"count":null,"next":null')), F.lit(',"results":['), F.array_join("r.text", ","), F.lit("]}")).alias("payload"),
        F.col("r.pos").alias("positions"),
        "is_latest",
        F.col("head").isNull().alias("withheld"),
    )


def latest_records(landed: DataFrame) -> DataFrame:
    """Flat records of the last landing of each page of :func:`landed_pages`, with ``page_ok`` and their ranks, see ``stage_for_load``.

    A page is one row here, so it is judged as a whole without bringing its records together again.
    """
    parsed = F.from_json("payload", T.StructType([T.StructField("results", _RESULTS)])).results
    pages = landed.where("is_latest").select("page_no", "landed_at", "positions", flatten_page(parsed).alias("flat"))
    judged = pages.withColumn("valid", F.transform("flat", lambda r: F.size(r.violations) == 0))
    rank = F.transform("valid", lambda _, i: F.size(F.filter(F.slice("valid", 1, i + 1), lambda ok: ok)))
    rows = judged.select(
        "page_no",
        "landed_at",
        F.forall("valid", lambda ok: ok).alias("page_ok"),
        F.posexplode(F.arrays_zip("positions", "flat", rank.alias("valid_rank"))).alias("_i", "r"),
    )
    return rows.select(
        "page_no", F.col("r.positions").alias("pos"), "landed_at", "r.flat.*", "page_ok", (F.col("_i") + 1).alias("page_rank"), F.col("r.valid_rank").cast("bigint").alias("valid_rank")
    )


def parse_payload(archive: DataFrame) -> DataFrame:
    """Feed rows back from archived envelopes (one row per record)."""
    parsed = archive.select(
        "page_no", "landed_at", F.from_json("payload", T.StructType([T.StructField("results", _RESULTS)])).alias("p")
    )
    return parsed.select("page_no", "landed_at", F.posexplode("p.results").alias("pos", "r")).select(
        "page_no", F.col("pos").cast("int").alias("pos"), "landed_at", "r.*"
    )


_JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): None}
_FIELD_COUNTS = "array<struct<path string, json_type string, n bigint, empty bigint>>"


def _named_once(pairs: list[tuple[str, object]]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a name occurs twice in one object")
    return found


def _constant(name: str) -> None:
    if name != "NaN":
        raise ValueError(f"{name} isn't JSON")


def _count_fields(payload: str | None) -> list[tuple]:
    """(path, json_type, n, empty) for the fields of one payload, a bare NaN counting as null; none if it isn't JSON."""
    try:
        root = json.loads(payload or "", object_pairs_hook=_named_once, parse_constant=_constant)
    except (ValueError, RecursionError):
        return []
    counts: Counter = Counter()
    rest = [("", root)]
    while rest:
        path, value = rest.pop()
        if isinstance(value, dict):
            below = [(f"{path}.{k}" if path else k, v) for k, v in value.items()]
        else:
            below = [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
        counts.update((p, _JSON_TYPES.get(type(v), "number"), v == "") for p, v in below)
        rest += [x for x in below if isinstance(x[1], (dict, list))]
    return [(path, kind, n, n if empty else 0) for (path, kind, empty), n in counts.items()]


def path_profile(archive: DataFrame) -> DataFrame:
    """(path, occurrences, filled, json_types, in_schema) for every field of the payloads, whatever they hold.

    Names along a path are joined by dots, and ``[]`` stands for the elements
    of an array. A field is filled unless it is null or an empty string.
    ``in_schema`` tells whether a column of the star schema comes from it.
    Each payload is parsed once and gives one count for each of its paths. One
    that isn't JSON adds nothing.
    """
    counts = archive.select(F.inline(F.udf(_count_fields, _FIELD_COUNTS)("payload")))
    sources = [f"results[].{FIELD_BY_NAME[c].path}" for t in TABLES for c in t.columns if c in FIELD_BY_NAME]
    filled = F.sum(F.when(F.col("json_type").isNotNull(), F.col("n") - F.col("empty")).otherwise(0))
    return (
        counts.groupBy("path", "json_type")
        .agg(F.sum("n").alias("n"), F.sum("empty").alias("empty"))
        .groupBy("path")
        .agg(F.sum("n").alias("occurrences"), filled.alias("filled"), F.array_sort(F.collect_set("json_type")).alias("json_types"))
        .withColumn("in_schema", F.col("path").isin(sources))
    )
