"""Appending to and refreshing a star schema in a relational database (embedded, in memory)."""

import pytest

from liftoff.plans import jobs
from liftoff.schema import LAUNCH, TABLES
from liftoff.sources.feed import read_feed

from .conftest import assert_same_rows


class Stopped(Exception):
    pass


def stop_between_steps(db, run, stride=1):
    for steps in range(0, 100, stride):
        db.left = steps
        try:
            run()
        except Stopped:
            continue
        db.left = None
        return steps
    raise AssertionError("never got through")


def stored(db):
    dropped = {LAUNCH.name: ["last_updated_db"]}
    return {t.name: db.read(t.name).toDF(*t.columns).drop(*dropped.get(t.name, [])).collect() for t in TABLES}


def assert_holds(db, star):
    for name, rows in stored(db).items():
        want = star.table(name).drop("last_updated_db") if name == LAUNCH.name else star.table(name)
        assert_same_rows(rows, want.collect())


@pytest.mark.parametrize("start_page", [0, 4])
def test_append_equals_one_load_of_all_pages(spark, data_root, start_page):
    tables_dir = f"{data_root}/sf0.001"
    got = jobs.database_append_load(spark, tables_dir, start_page).drop("last_updated_db")
    assert_same_rows(got.collect(), jobs.launch_fact(spark, tables_dir).drop("last_updated_db").collect())
