"""Reports over the landing log: page accounting and late landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftoff.operators.keys import dense_ids
from liftoff.schema import PAGE_SIZE, REQUEST_PAUSE


def landings(page_log: DataFrame) -> DataFrame:
    """One row per landing (rows equal in page_no and landed_at are copies)."""
    return page_log.dropDuplicates(["page_no", "landed_at"])


def listing_size(page_log: DataFrame) -> int | None:
    """``count`` of the earliest successful response (one number)."""
    row = (
        page_log.where(F.col("http_status") == 200)
        .agg(F.min_by("count", F.struct("landed_at", "page_no")).alias("n"))
        .first()
    )
    return None if row is None else row["n"]


def page_accounting(page_log: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Expected, loaded, failed and missing pages.

    Expected pages come from the first listing size; they are generated with
    ``spark.range`` so that a large listing is spread over many tasks.
    """
    spark = page_log.sparkSession
    size = listing_size(page_log)
    expected = 0 if not size else -(-int(size) // page_size)
    wanted = spark.range(0, expected).select(F.col("id").alias("page_no"))
    stats = (
        landings(page_log)
        .groupBy("page_no")
        .agg(
            F.count_if(F.col("http_status") == 200).alias("ok_landings"),
            F.count_if(F.col("http_status") != 200).alias("error_landings"),
        )
    )
    ok = F.coalesce("ok_landings", F.lit(0)).cast("bigint")
    err = F.coalesce("error_landings", F.lit(0)).cast("bigint")
    return wanted.join(stats, "page_no", "full").select(
        "page_no",
        (F.col("page_no") < expected).alias("is_expected"),
        ok.alias("ok_landings"),
        err.alias("error_landings"),
        F.when(ok > 0, "loaded").when(err > 0, "failed").otherwise("missing").alias("state"),
    )


def late_pages(page_log: DataFrame, chunk: int = 4096) -> DataFrame:
    """Pages first landed after a later page had already landed.

    ``overtaken_by`` counts the later pages with an earlier first landing. A
    page number is greater than another if, at the highest bit in which they
    differ, it has the 1. So at each bit, pages that agree in all higher bits
    form a group, and every page with a 0 counts the 1s that landed before it:
    a running sum. Each page takes part once per bit, and no pages are paired.
    The sums run over ``chunk`` landings at a time, on top of the totals of the
    chunks before.
    """
    first_ok = (
        page_log.where(F.col("http_status") == 200)
        .groupBy("page_no")
        .agg(F.min("landed_at").alias("first_ok_at"))
    )
    top = first_ok.agg(F.max("page_no")).first()[0] or 0
    at = F.col("first_ok_at")
    minute = F.datediff(at, F.lit("1970-01-01").cast("date")).cast("bigint") * 1440 + F.hour(at) * 60 + F.minute(at)
    # Pages that landed at the same time rank by number, so none counts as earlier than a lower one.
    ranked = dense_ids(first_ok.withColumn("_minute", minute), "_rank", "_minute", ["first_ok_at", "page_no"])
    bits = F.sequence(F.lit(0), F.lit(max(int(top).bit_length() - 1, 0)))
    group, part = ["_bit", "_higher"], F.floor(F.col("_rank") / chunk)
    placed = ranked.select("*", F.explode(bits).alias("_bit"), part.alias("_chunk")).withColumns(
        {"_higher": F.expr("shiftright(page_no, _bit + 1)"), "_one": F.expr("shiftright(page_no, _bit) & 1")}
    )
    before = (Window.unboundedPreceding, -1)
    earlier = F.sum("_n").over(Window.partitionBy(*group).orderBy("_chunk").rowsBetween(*before))
    totals = placed.groupBy(*group, "_chunk").agg(F.sum("_one").alias("_n")).withColumn("_earlier", earlier)
    inside = F.sum("_one").over(Window.partitionBy(*group, "_chunk").orderBy("_rank").rowsBetween(*before))
    return (
        placed.withColumn("_inside", inside)
        .where("_one = 0")
        .join(totals.drop("_n"), [*group, "_chunk"])
        .groupBy("page_no", "first_ok_at")
        .agg(F.sum(F.coalesce("_inside", F.lit(0)) + F.coalesce("_earlier", F.lit(0))).alias("overtaken_by"))
        .where("overtaken_by > 0")
    )


def refetch_plan(
    page_log: DataFrame, flat: DataFrame, page_size: int = PAGE_SIZE, pause_seconds: int = REQUEST_PAUSE
) -> DataFrame:
    """Pages of the listing that the next crawl has to fetch, why, and when each request starts.

    ``flat`` holds the records of each page's chosen landing. A page is fetched
    again if it never landed (``not_landed``), if one of its records is invalid
    (``rejected``), or if one of its launches was due after the page landed and
    is past by now (``outdated``): its stored status is older than its flight.
    "Now" is the last landing in the log, and the listing is as long as its
    latest response says. Without such a response there is nothing to plan.
    """
    ok = F.col("http_status") == 200
    told = F.when(ok & F.col("count").isNotNull(), F.struct("landed_at", "page_no", "count"))
    now, latest = page_log.agg(F.max("landed_at"), F.max(told)).first() or (None, None)
    pages = 0 if latest is None else -(-int(latest["count"]) // page_size)
    listed = page_log.sparkSession.range(0, pages).select(F.col("id").alias("page_no"))
    due = (F.col("launch_time") > F.col("landed_at")) & (F.col("launch_time") <= F.lit(now).cast("timestamp_ntz"))
    held = flat.groupBy("page_no").agg(
        F.max(F.size("violations") > 0).alias("_rejected"), F.max(F.coalesce(due, F.lit(False))).alias("_outdated")
    )
    landed = page_log.where(ok).select("page_no", F.lit(True).alias("_landed")).distinct()
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_landed").isNull(), "not_landed"),
            F.when(F.col("_outdated"), "outdated"),
            F.when(F.col("_rejected"), "rejected"),
        )
    )
    wanted = (
        listed.join(landed, "page_no", "left")
        .join(held, "page_no", "left")
        .select("page_no", reasons.alias("reasons"), F.lit(1).alias("_one"))
        .where(F.size("reasons") > 0)
    )
    return dense_ids(wanted, "request_no", rank="_one").select(
        "page_no", "reasons", "request_no", (pause_seconds * (F.col("request_no") - 1)).alias("start_seconds")
    )


def gap_runs(accounting: DataFrame) -> DataFrame:
    """Runs of consecutive pages that are not loaded, to plan re-fetches.

    ``accounting`` is the result of :func:`page_accounting`. Within a run,
    page number minus the page's rank among not-loaded pages is constant, so
    a group by that difference yields the runs. The rank comes from per-block
    page counts (``dense_ids``), never from one window over all pages.
    """
    bad = accounting.where(F.col("state") != "loaded").withColumn("_one", F.lit(1))
    ranked = dense_ids(bad, "_rank", rank="_one")
    return (
        ranked.groupBy((F.col("page_no") - F.col("_rank")).alias("_run"))
        .agg(
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("state") == "missing").alias("missing_pages"),
            F.count_if(F.col("state") == "failed").alias("failed_pages"),
        )
        .drop("_run")
        .orderBy("first_page")
    )
