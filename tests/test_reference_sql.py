"""Each job with a reference SQL statement returns the same rows as DuckDB."""

import duckdb
import pytest

from liftoff.plans import jobs
from liftoff.plans.reference_sql import reference_names, reference_sql

from .conftest import assert_same_rows

TABLES = ("launch_feed", "page_log", "deletion_request")


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference(spark, data_root, name, scale):
    if name.startswith("streaming_"):
        pytest.skip("streaming queries are compared in the streaming tests")
    tables_dir = f"{data_root}/{scale}"
    job = getattr(jobs, name)
    actual = job(spark, tables_dir)
    expected = duck_rows(tables_dir, reference_sql(name))
    assert_same_rows(actual.collect(), expected)
