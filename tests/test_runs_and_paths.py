"""Runs of successes and leads, and the fields of archived pages, on small made-up rows."""

from datetime import datetime

from liftoff.plans import analytics as A
from liftoff.sources.archive import path_profile


def test_streaks_by_hand(spark):
    day = lambda d: datetime(2020, 1, d)
    flights = [(1, 1, 3), (1, 2, 3), (2, 2, 4), (1, 3, 3), (1, 3, 3), (1, 9, 1), (2, 8, 3), (3, 1, 7), (3, 2, 4), (4, 5, 3)]
    launch = spark.createDataFrame([(i, r, day(d), s) for i, (r, d, s) in enumerate(flights)], "launch_id long, rocket_id int, launch_time timestamp_ntz, status_id int")
    rocket = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None)], "rocket_id int, rocket_family string")
    got = {r[0]: tuple(r[1:]) for r in A.family_success_streaks(launch, rocket).collect()}
    assert got == {"A": (3, day(3), day(8), 3), "B": (0, None, None, 0), None: (1, day(5), day(5), 1)}


def test_lead_runs_end_with_a_gap_and_count_ties(spark):
    flights = [(2001, 1), (2002, 1), (2002, 2), (2003, 2), (2005, 2)]
    launch = spark.createDataFrame([(datetime(y, 5, 1), site, 3) for y, site in flights], "launch_time timestamp_ntz, location_id int, status_id int")
    location = spark.createDataFrame([(1, "X"), (2, None)], "location_id int, country_code string")
    got = {tuple(r) for r in A.country_lead_runs(launch, location).collect()}
    assert got == {("X", 2001, 2002, 2, 1), (None, 2002, 2003, 2, 1), (None, 2005, 2005, 1, 0)}


def test_paths_of_unknown_payloads(spark):
    payloads = [
        '{"count": 2, "results": [{"pad": {"latitude": "1"}, "tags": [1, "a", []]}, {"pad": null, "new.field": true}]}',
        '{"count": null, "results": [{"pad": {"latitude": NaN}}, {"pad": {"latitude": ""}}]}',
        "not JSON",
        None,
    ]
    got = {r[0]: tuple(r[1:]) for r in path_profile(spark.createDataFrame([(p,) for p in payloads], "payload string")).collect()}
    assert got == {
        "count": (2, 1, ["number"], False),
        "results": (2, 2, ["array"], False),
        "results[]": (4, 4, ["object"], False),
        "results[].pad": (4, 3, ["object"], False),
        "results[].pad.latitude": (3, 1, ["string"], True),
        "results[].tags": (1, 1, ["array"], False),
        "results[].tags[]": (3, 3, ["array", "number", "string"], False),
        "results[].new.field": (1, 1, ["boolean"], False),
    }
    assert path_profile(spark.createDataFrame([], "payload string")).count() == 0


def test_paths_are_counted_in_one_pass(spark, capsys):
    archive = spark.createDataFrame([('{"a": {"b": {"c": [1]}}}',)], "payload string")
    capsys.readouterr()
    path_profile(archive).explain(mode="simple")
    assert capsys.readouterr().out.count("Scan ") == 1
