"""The nine hand-worked records: tables, first-wins and the five reports in order."""

from datetime import datetime

import pytest

from liftoff.plans import analytics as A
from liftoff.plans.feed_plan import FeedPlan

from .fixtures import feed_frame, record, worked_pages


@pytest.fixture(scope="module")
def star(spark):
    return FeedPlan(feed_frame(spark, worked_pages()), loaded_at="2024-02-02 00:00:00").star


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_table_sizes_and_first_wins(star):
    counts = {n: df.count() for n, df in star.tables().items()}
    assert counts == {"rocket": 7, "mission": 4, "location": 3, "pad": 4, "status": 4, "launch": 9}
    rocket = {r.rocket_id: r for r in star.rocket.collect()}
    assert rocket[3].rocket_family == "Beta"
    assert rocket[5].rocket_family is None
    mission = {r.mission_id: r for r in star.mission.collect()}
    assert mission[10].mission_name == "First"
    assert mission[11].orbit_name is None and mission[11].mission_description is None
    location = {r.location_id: r for r in star.location.collect()}
    assert location[1].total_launch_count == 5
    launch = star.launch.orderBy("launch_id").collect()
    assert [r.launch_id for r in launch] == list(range(1, 10))
    assert [r.launch_name for r in launch].count("L6") == 2
    assert launch[0].last_updated_db == datetime(2024, 2, 2)


def test_reports_in_order(star):
    launch = star.launch
    assert rows(A.successful_launches_per_year(launch)) == [(2020, 2), (2021, 2), (1957, 1), (None, 1)]
    assert rows(A.leading_country_per_year(launch, star.location)) == [
        (1957, "KAZ", 1),
        (2020, "CHN", 2),
        (2020, "USA", 2),
        (2021, "CHN", 2),
        (None, "USA", 1),
    ]
    assert rows(A.success_percentage_per_year(launch, star.status)) == [
        (1957, 100),
        (2020, 50),
        (2021, 66),
        (None, 100),
    ]
    assert rows(A.rocket_family_stats(launch, star.rocket)) == [
        ("Beta", 4, 3, 1, 75),
        ("Alpha", 3, 2, 1, 66),
        (None, 1, 1, 0, 100),
        ("Gamma", 0, 0, 0, None),
    ]
    assert rows(A.busiest_spaceports(launch, star.location)) == [(1, "Site 1", 4), (2, "Site 2", 4), (3, "Site 3", 1)]
    assert rows(A.leading_country_view_rows(launch, star.location))[0] == (1957, 1, "KAZ")


def test_top_k_and_shares(star):
    top = rows(A.top_spaceports_share(star.launch, star.location, k=2))
    assert [r[0] for r in top] == [1, 2]
    assert top[-1][5] == pytest.approx(8 / 9)
    fams = rows(A.top_rocket_families(star.launch, star.rocket, k=3))
    assert [r[1] for r in fams] == ["Beta", "Alpha", None]


def _variant(spark, change, on_error="reject_page"):
    pages = worked_pages()
    change(pages)
    return FeedPlan(feed_frame(spark, pages), on_error=on_error, loaded_at="2024-02-02 00:00:00")


def test_two_country_codes_reject_the_page(spark):
    def change(p):
        p[1][1] = record("L5", 6, "Gamma", None, 100, 1, "USA,FRA", 7, 1, "2021-03-01T00:00:00Z")

    plan = _variant(spark, change)
    assert plan.star.launch.count() == 5
    row_plan = _variant(spark, change, on_error="reject_row")
    ids = sorted(r.launch_id for r in row_plan.star.launch.collect())
    assert ids == list(range(1, 9))


def test_trailing_spaces_are_cut_to_the_limit(spark):
    def change(p):
        p[0][0] = record("L0", 1, "Alpha", (10, "First", "Low", "Text"), 100, 1, "ABCDE   ", 5, 3, "2020-01-10T00:00:00Z")

    plan = _variant(spark, change)
    assert plan.star.launch.count() == 9
    assert plan.star.location.where("location_id = 1").first().country_code == "ABCDE"


def test_null_rocket_rejects_the_page(spark):
    def change(p):
        p[1][0] = record("L4", 5, "", (12, "Old", "Low", "Text"), 300, 3, "KAZ", 1, 3, "1957-10-04T19:28:34Z", rocket=False)

    flat = _variant(spark, change).flat
    bad = flat.where("size(violations) > 0").first()
    assert bad.violations == ["null_key:rocket_id"]


def test_bad_and_empty_coordinates(spark):
    def north(p):
        p[1][0] = record("L4", 5, "", (12, "Old", "Low", "Text"), 300, 3, "KAZ", 1, 3, "1957-10-04T19:28:34Z", latitude="north")

    def empty(p):
        p[1][0] = record("L4", 5, "", (12, "Old", "Low", "Text"), 300, 3, "KAZ", 1, 3, "1957-10-04T19:28:34Z", latitude="")

    assert _variant(spark, north).flat.where("size(violations) > 0").first().violations == ["bad_value:latitude"]
    plan = _variant(spark, empty)
    assert plan.flat.where("size(violations) > 0").count() == 0
    assert plan.star.pad.where("pad_id = 300").first().latitude is None


def test_blank_family_and_zone_suffix_kept(spark):
    def change(p):
        p[1][0] = record("L4", 5, " ", (12, "Old", "Low", "Text"), 300, 3, "KAZ", 1, 3, "1957-10-04T19:28:34Z")
        p[0][3] = record("L3", 4, "Alpha", (10, "Second", "Low", "Text"), 200, 2, "CHN", 2, 7, "2020-12-31T23:30:00-05:00")

    plan = _variant(spark, change)
    assert plan.star.rocket.where("rocket_id = 5").first().rocket_family == " "
    assert plan.star.launch.where("launch_name = 'L3'").first().launch_time == datetime(2020, 12, 31, 23, 30)


def test_gap_runs_by_hand(spark):
    """Pages 0-9 expected (listing of 950): runs are 2-4, 7 and 9-11."""
    from datetime import datetime

    from liftoff.operators.pages import gap_runs, page_accounting
    from liftoff.schema import PAGE_LOG

    t = datetime(2026, 1, 1)
    # Made-up landings: page, HTTP status; pages 2, 4 and 9 never landed.
    landed = [(0, 200), (1, 200), (3, 500), (5, 200), (6, 200), (6, 500), (7, 429), (8, 200), (10, 500), (11, 503)]
    rows = [(p, f"ids_{p}.json", f"https://example.test/?page={p}", t, s, 950, None) for p, s in landed]
    runs = gap_runs(page_accounting(spark.createDataFrame(rows, PAGE_LOG)))
    assert [tuple(r) for r in runs.collect()] == [(2, 4, 3, 2, 1), (7, 7, 1, 0, 1), (9, 11, 3, 1, 2)]
