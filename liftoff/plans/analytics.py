"""Analytic questions over the star schema.

Every function takes the launch fact (all columns it needs; launch_id is not
required) and the dimensions it joins, and returns a DataFrame. Launches that
occur twice in the feed count twice.

Plan shape: the fact is aggregated by the dimension key first (partial
aggregation before the shuffle), and only then joined with the dimension. The
join therefore sees one row per key instead of one per launch, which both
shrinks it and removes the skew of a hot key such as a busy launch site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftoff.functions.metrics import is_in, ratio, truncated_percentage
from liftoff.operators.sequence import day_bucket, with_running_count
from liftoff.schema import FAILED_STATUSES, FLOWN_STATUSES, SUCCESS_STATUSES


def year_of(c: str = "launch_time") -> Column:
    return F.year(c).cast("int")


def flown() -> Column:
    return is_in(F.col("status_id"), FLOWN_STATUSES)


def successful() -> Column:
    return is_in(F.col("status_id"), SUCCESS_STATUSES)


def failed() -> Column:
    return is_in(F.col("status_id"), FAILED_STATUSES)


def _asc(c: str) -> Column:
    return F.asc_nulls_last(c)


def _desc(c: str) -> Column:
    return F.desc_nulls_last(c)


# ---------------------------------------------------------------- per year


def successful_launches_per_year(launch: DataFrame) -> DataFrame:
    """Successful launches per year, most first (the column name is historical)."""
    return years_by_count(
        launch.where(successful()).groupBy(year_of().alias("year")).agg(F.count(F.lit(1)).alias("total_launches"))
    )


def years_by_count(year_counts: DataFrame) -> DataFrame:
    """Per-year counts (year, total_launches), most first."""
    return year_counts.select("year", "total_launches").orderBy(_desc("total_launches"), _asc("year"))


def country_launches_per_year(launch: DataFrame, location: DataFrame) -> DataFrame:
    """Flown launches per (year, site country), ranked within the year (ties share)."""
    per_site = (
        launch.where(flown())
        .groupBy(year_of().alias("year"), "location_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_country = (
        per_site.join(location.select("location_id", "country_code"), "location_id")
        .groupBy("year", "country_code")
        .agg(F.sum("n").cast("bigint").alias("country_launches"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("country_launches"))
    return per_country.withColumn("rank", F.rank().over(w).cast("int")).orderBy(
        _asc("year"), F.asc("rank"), _asc("country_code")
    )


def leading_country_per_year(launch: DataFrame, location: DataFrame) -> DataFrame:
    """The site country with the most flown launches of each year, ties kept."""
    return (
        country_launches_per_year(launch, location)
        .where("rank = 1")
        .select("year", "country_code", "country_launches")
        .orderBy(_asc("year"), _asc("country_code"))
    )


def leading_country_view_rows(launch: DataFrame, location: DataFrame) -> DataFrame:
    """Rows of the stored leading-country view: the count sits under total_launches."""
    return leading_country_per_year(launch, location).select(
        "year",
        F.col("country_launches").alias("total_launches"),
        F.col("country_code").alias("leading_country"),
    )


def country_lead_runs(launch: DataFrame, location: DataFrame) -> DataFrame:
    """Successive years in which a country led, alone or tied: (country_code, first_year, last_year, years, tied_years).

    In a run, year and the country's place among its years grow alike, so their
    difference names the run.
    """
    led = leading_country_per_year(launch, location).where(F.col("year").isNotNull())
    place = F.row_number().over(Window.partitionBy("country_code").orderBy("year"))
    leaders = F.count(F.lit(1)).over(Window.partitionBy("year"))
    runs = led.select("country_code", "year", leaders.alias("leaders"), (F.col("year") - place).alias("run"))
    return (
        runs.groupBy("country_code", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count(F.lit(1)).alias("years"),
            F.count_if(F.col("leaders") > 1).alias("tied_years"),
        )
        .drop("run")
    )


def family_success_streaks(launch: DataFrame, rocket: DataFrame) -> DataFrame:
    """Longest and current run of successes of each rocket family; ``launch`` needs its ids.

    The failures before a success number its streak, so streaks are plain
    groups, however long.
    """
    flights = launch.where(flown() & F.col("launch_time").isNotNull()).select("launch_id", "rocket_id", "launch_time", successful().alias("won"))
    flights = flights.join(rocket.select("rocket_id", "rocket_family"), "rocket_id")
    order = ["launch_time", "launch_id"]
    told = with_running_count(flights, "rocket_family", order, ~F.col("won"), day_bucket("launch_time"), "lost")
    streaks = told.groupBy("rocket_family", "lost").agg(
        F.count_if("won").alias("n"),
        F.min(F.when(F.col("won"), F.col("launch_time"))).alias("start"),
        F.max(F.when(F.col("won"), F.col("launch_time"))).alias("end"),
    )
    longest = F.max_by(F.struct("n", "start", "end"), F.struct("n", (-F.col("lost")).alias("earlier")))
    found = streaks.groupBy("rocket_family").agg(longest.alias("best"), F.max_by("n", "lost").alias("current_streak"))
    return found.select(
        "rocket_family",
        F.col("best.n").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
        F.col("best.end").alias("streak_end"),
        "current_streak",
    )


def country_share_per_year(launch: DataFrame, location: DataFrame) -> DataFrame:
    counts = country_launches_per_year(launch, location).drop("rank")
    year_total = F.sum("country_launches").over(Window.partitionBy("year"))
    return counts.withColumn("share", ratio(F.col("country_launches"), year_total)).orderBy(
        _asc("year"), _asc("country_code")
    )


def country_success_rate_per_year(launch: DataFrame, location: DataFrame) -> DataFrame:
    per_site = (
        launch.where(flown())
        .groupBy(year_of().alias("year"), "location_id")
        .agg(F.count(F.lit(1)).alias("f"), F.count_if(successful()).alias("s"))
    )
    return (
        per_site.join(location.select("location_id", "country_code"), "location_id")
        .groupBy("year", "country_code")
        .agg(F.sum("f").cast("bigint").alias("flown"), F.sum("s").cast("bigint").alias("successful"))
        .withColumn("success_rate", truncated_percentage(F.col("successful"), F.col("flown")))
        .orderBy(_asc("year"), _asc("country_code"))
    )


def success_percentage_per_year(launch: DataFrame, status: DataFrame) -> DataFrame:
    """floor(100 * successful / all launches with a known status) per year."""
    per_status = launch.groupBy(year_of().alias("year"), "status_id").agg(F.count(F.lit(1)).alias("n"))
    known = per_status.join(status.select("status_id"), "status_id", "left_semi")
    return (
        known.groupBy("year")
        .agg(
            F.sum(F.when(successful(), F.col("n"))).alias("s"),
            F.sum("n").alias("all"),
        )
        .select("year", truncated_percentage(F.coalesce("s", F.lit(0)), F.col("all")).alias("success_percentage"))
        .orderBy(_asc("year"))
    )


def launches_per_year_by_status(launch: DataFrame, status: DataFrame) -> DataFrame:
    per_status = launch.groupBy(year_of().alias("year"), "status_id").agg(
        F.count(F.lit(1)).alias("launches")
    )
    return (
        per_status.join(status.select("status_id", "status_name"), "status_id", "left")
        .select("year", "status_id", "status_name", "launches")
        .orderBy(_asc("year"), _asc("status_id"))
    )


def launches_per_month(launch: DataFrame) -> DataFrame:
    return (
        launch.where(F.col("launch_time").isNotNull())
        .groupBy(year_of().alias("year"), F.month("launch_time").cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("launches"),
            F.count_if(flown()).alias("flown"),
            F.count_if(successful()).alias("successful"),
        )
        .orderBy("year", "month")
    )


def failure_rate_trend(launch: DataFrame) -> DataFrame:
    """Least-squares line through the yearly success percentage (years weighted equally)."""
    yearly = (
        launch.where(F.col("launch_time").isNotNull())
        .groupBy(year_of().alias("year"))
        .agg((F.count_if(successful()) * 100.0 / F.count(F.lit(1))).alias("p"))
    )
    x = F.col("year").cast("double")
    return yearly.agg(
        F.regr_slope("p", x).alias("slope"),
        F.regr_intercept("p", x).alias("intercept"),
        F.count(F.lit(1)).alias("years"),
    ).select(
        F.when(F.col("years") >= 2, F.col("slope")).alias("slope"),
        F.when(F.col("years") >= 2, F.col("intercept")).alias("intercept"),
        "years",
    )


def family_reliability_trend(launch: DataFrame, rocket: DataFrame) -> DataFrame:
    """Least-squares line through each rocket family's yearly success percentage.

    For every family and year with flown launches, p = 100 * successful /
    flown (not truncated); p = intercept + slope * year is fitted with every
    year weighted equally. slope and intercept are NULL below two years. The
    fact is first reduced to one row per (rocket, year), so the join and the
    family groups see counts, not launches, even for a dominant family.
    """
    per_rocket = (
        launch.where(flown() & F.col("launch_time").isNotNull())
        .groupBy("rocket_id", year_of().alias("year"))
        .agg(F.count_if(successful()).alias("ok"), F.count(F.lit(1)).alias("n"))
    )
    yearly = (
        per_rocket.join(rocket.select("rocket_id", "rocket_family"), "rocket_id")
        .groupBy("rocket_family", "year")
        .agg(F.sum("ok").alias("ok"), F.sum("n").alias("n"))
    )
    p = F.col("ok") * 100.0 / F.col("n")
    x = F.col("year").cast("double")
    fit = yearly.groupBy("rocket_family").agg(
        F.regr_slope(p, x).alias("slope"),
        F.regr_intercept(p, x).alias("intercept"),
        F.count(F.lit(1)).alias("years"),
        F.sum("n").cast("bigint").alias("flown_launches"),
    )
    return fit.select(
        "rocket_family",
        F.when(F.col("years") >= 2, F.col("slope")).alias("slope"),
        F.when(F.col("years") >= 2, F.col("intercept")).alias("intercept"),
        "years",
        "flown_launches",
    ).orderBy(_asc("rocket_family"))


def failure_rate_moving_average(launch: DataFrame, span: int = 5) -> DataFrame:
    """Failures among flown launches over the trailing ``span`` years, empty years included."""
    yearly = (
        launch.where(F.col("launch_time").isNotNull())
        .groupBy(year_of().alias("year"))
        .agg(F.count_if(flown()).alias("flown"), F.count_if(failed()).alias("failed"))
    )
    # One row per year; a calendar of at most a few hundred years.
    years = yearly.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("year")
    )
    filled = years.join(yearly, "year", "left").select(
        "year", F.coalesce("flown", F.lit(0)).alias("flown"), F.coalesce("failed", F.lit(0)).alias("failed")
    )
    w = Window.orderBy("year").rangeBetween(-(span - 1), 0)
    return filled.withColumn(
        "failure_rate_5y", ratio(F.sum("failed").over(w), F.sum("flown").over(w))
    ).orderBy("year")


def launches_per_decade_and_family(launch: DataFrame, rocket: DataFrame) -> DataFrame:
    per_rocket = (
        launch.where(flown())
        .groupBy("rocket_id", (year_of() - year_of() % 10).alias("decade"))
        .agg(F.count(F.lit(1)).alias("f"), F.count_if(successful()).alias("s"))
    )
    return (
        per_rocket.join(rocket.select("rocket_id", "rocket_family"), "rocket_id")
        .groupBy("rocket_family", "decade")
        .agg(F.sum("f").cast("bigint").alias("flown"), F.sum("s").cast("bigint").alias("successful"))
        .withColumn("success_rate", truncated_percentage(F.col("successful"), F.col("flown")))
        .select("rocket_family", F.col("decade").cast("int"), "flown", "successful", "success_rate")
        .orderBy(_asc("rocket_family"), _asc("decade"))
    )


family_success_by_decade = launches_per_decade_and_family


# ------------------------------------------------------------ per family


def _family_counts(launch: DataFrame, rocket: DataFrame) -> DataFrame:
    per_rocket = launch.groupBy("rocket_id").agg(
        F.count_if(flown()).alias("t"),
        F.count_if(successful()).alias("s"),
        F.count_if(failed()).alias("f"),
    )
    return (
        per_rocket.join(rocket.select("rocket_id", "rocket_family"), "rocket_id")
        .groupBy("rocket_family")
        .agg(
            F.sum("t").cast("bigint").alias("total_launches"),
            F.sum("s").cast("bigint").alias("successful_launches"),
            F.sum("f").cast("bigint").alias("failed_launches"),
        )
        .withColumn(
            "success_rate", truncated_percentage(F.col("successful_launches"), F.col("total_launches"))
        )
    )


def rocket_family_stats(launch: DataFrame, rocket: DataFrame) -> DataFrame:
    """Flown, successful and failed launches and truncated success rate per family."""
    return _family_counts(launch, rocket).orderBy(_desc("total_launches"), _asc("rocket_family"))


def top_rocket_families(launch: DataFrame, rocket: DataFrame, k: int = 3) -> DataFrame:
    """The k families with most flown launches; the ranking runs over one row per family."""
    w = Window.orderBy(_desc("total_launches"), _asc("rocket_family"))
    return (
        _family_counts(launch, rocket)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "rocket_family", "total_launches", "successful_launches", "failed_launches", "success_rate")
        .orderBy("rank")
    )


def family_first_last_launch(launch: DataFrame, rocket: DataFrame) -> DataFrame:
    per_rocket = (
        launch.where(flown())
        .groupBy("rocket_id")
        .agg(F.min("launch_time").alias("lo"), F.max("launch_time").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    return (
        per_rocket.join(rocket.select("rocket_id", "rocket_family"), "rocket_id")
        .groupBy("rocket_family")
        .agg(
            F.min("lo").alias("first_launch"),
            F.max("hi").alias("last_launch"),
            F.sum("n").cast("bigint").alias("flown"),
        )
        .orderBy(_asc("rocket_family"))
    )


def leading_family_per_year(launch: DataFrame, rocket: DataFrame) -> DataFrame:
    per_rocket = (
        launch.where(flown()).groupBy(year_of().alias("year"), "rocket_id").agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        per_rocket.join(rocket.select("rocket_id", "rocket_family"), "rocket_id")
        .groupBy("year", "rocket_family")
        .agg(F.sum("n").cast("bigint").alias("family_launches"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("family_launches"))
    return (
        counts.withColumn("_rank", F.rank().over(w))
        .where("_rank = 1")
        .drop("_rank")
        .orderBy(_asc("year"), _asc("rocket_family"))
    )


def configuration_debuts_per_year(launch: DataFrame, rocket: DataFrame) -> DataFrame:
    first_by_rocket = (
        launch.where(flown() & F.col("launch_time").isNotNull())
        .groupBy("rocket_id")
        .agg(F.min("launch_time").alias("t"))
    )
    debut = (
        first_by_rocket.join(rocket.select("rocket_id", "rocket_config_id"), "rocket_id")
        .where(F.col("rocket_config_id").isNotNull())
        .groupBy("rocket_config_id")
        .agg(F.min("t").alias("debut"))
    )
    return (
        debut.groupBy(year_of("debut").alias("year"))
        .agg(F.count(F.lit(1)).alias("debuts"))
        .orderBy("year")
    )


def approx_heavy_rocket_families(launch: DataFrame, rocket: DataFrame, support: float = 0.01) -> DataFrame:
    """Families carrying at least ``support`` of flown launches.

    Counts are map-side combined per rocket and then per family, so they are
    exact at the cost of one small aggregate; exact counts meet any error bound.
    """
    counts = _family_counts(launch, rocket).select("rocket_family", "total_launches")
    total = F.sum("total_launches").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .where(F.col("total_launches") >= F.col("_n") * support)
        .select("rocket_family", F.col("total_launches").cast("double").alias("est_flown"))
        .orderBy(_desc("est_flown"), _asc("rocket_family"))
    )


# ---------------------------------------------------------------- per site


def _site_counts(launch: DataFrame) -> DataFrame:
    return launch.groupBy("location_id").agg(F.count(F.lit(1)).alias("total_launches"))


def busiest_spaceports(launch: DataFrame, location: DataFrame) -> DataFrame:
    """Launches of every status per site, busiest first."""
    return spaceports_by_count(_site_counts(launch), location)


def spaceports_by_count(site_counts: DataFrame, location: DataFrame) -> DataFrame:
    """Per-site counts (location_id, total_launches) with site names, busiest first."""
    return (
        site_counts.join(location.select("location_id", "location_name"), "location_id")
        .select("location_id", "location_name", "total_launches")
        .orderBy(F.desc("total_launches"), F.asc("location_id"))
    )


def top_spaceports_share(launch: DataFrame, location: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest sites with their share and running share of all launches."""
    sites = _site_counts(launch)
    # One row per site (sites grow slowly), so these global windows are small.
    total = F.sum("total_launches").over(Window.partitionBy())
    order = Window.orderBy(F.desc("total_launches"), F.asc("location_id"))
    ranked = (
        sites.withColumn("_all", total)
        .join(location.select("location_id", "location_name"), "location_id")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .withColumn("share", ratio(F.col("total_launches"), F.col("_all")))
    )
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return ranked.select(
        "rank",
        "location_id",
        "location_name",
        "total_launches",
        "share",
        F.sum("share").over(running).alias("cumulative_share"),
    ).orderBy("rank")


def pad_usage_by_location(launch: DataFrame, pad: DataFrame) -> DataFrame:
    per_pad = launch.groupBy("pad_id").agg(F.count(F.lit(1)).alias("launches"))
    per_site = launch.groupBy("location_id").agg(F.count(F.lit(1)).alias("_site"))
    return (
        per_pad.join(pad.select("pad_id", "location_id", "pad_name"), "pad_id")
        .join(per_site, "location_id", "left")
        .select(
            "pad_id",
            "location_id",
            "pad_name",
            "launches",
            ratio(F.col("launches"), F.col("_site")).alias("share"),
        )
        .orderBy("pad_id")
    )


def location_counter_vs_observed(launch: DataFrame, location: DataFrame) -> DataFrame:
    return (
        location.select("location_id", F.col("total_launch_count").alias("copied_count"))
        .join(_site_counts(launch), "location_id", "left")
        .select(
            "location_id",
            "copied_count",
            F.coalesce("total_launches", F.lit(0)).cast("bigint").alias("observed_launches"),
        )
        .withColumn("difference", (F.col("copied_count") - F.col("observed_launches")).cast("bigint"))
        .orderBy("location_id")
    )


def approx_distinct_missions_per_country(
    launch: DataFrame, location: DataFrame, lg_config_k: int = 16
) -> DataFrame:
    """Distinct missions per site country from mergeable HLL sketches.

    Sketches are built per site before the join and unioned per country, so
    no mission id is shuffled more than once per map task.
    """
    per_site = launch.groupBy("location_id").agg(F.hll_sketch_agg("mission_id", lg_config_k).alias("sk"))
    return (
        per_site.join(location.select("location_id", "country_code"), "location_id")
        .groupBy("country_code")
        .agg(F.hll_union_agg("sk", True).alias("sk"))
        .select("country_code", F.hll_sketch_estimate("sk").cast("double").alias("est_missions"))
        .orderBy(_asc("country_code"))
    )


def approx_distinct_rockets_per_year(launch: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        launch.groupBy(year_of().alias("year"))
        .agg(F.approx_count_distinct("rocket_id", rsd).cast("double").alias("est_rockets"))
        .orderBy(_asc("year"))
    )


# ------------------------------------------------------------ per mission


def mission_orbit_distribution(launch: DataFrame, mission: DataFrame) -> DataFrame:
    per_mission = (
        launch.where(F.col("mission_id").isNotNull())
        .groupBy("mission_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(successful()).alias("s"))
    )
    return (
        per_mission.join(mission.select("mission_id", "orbit_name", "type"), "mission_id")
        .groupBy("orbit_name", "type")
        .agg(F.sum("n").cast("bigint").alias("launches"), F.sum("s").cast("bigint").alias("successful"))
        .orderBy(_asc("orbit_name"), _asc("type"))
    )


def shared_mission_launches(launch: DataFrame, mission: DataFrame) -> DataFrame:
    per_mission = (
        launch.where(F.col("mission_id").isNotNull())
        .groupBy("mission_id")
        .agg(
            F.count(F.lit(1)).alias("launches"),
            F.min("launch_time").alias("first_launch"),
            F.max("launch_time").alias("last_launch"),
        )
        .where("launches >= 2")
    )
    return (
        per_mission.join(mission.select("mission_id", "mission_name"), "mission_id")
        .select("mission_id", "mission_name", "launches", "first_launch", "last_launch")
        .orderBy("mission_id")
    )
