import math
import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from liftoff.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        v = float(v)
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if isinstance(v, (datetime, date)):
        return v.isoformat(sep=" ")
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def norm_rows(rows):
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=_key)


def spark_rows(df):
    return norm_rows(df.collect())


def assert_same_rows(actual, expected):
    a, e = norm_rows(actual), norm_rows(expected)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(
            f"rows differ: {len(a)} actual vs {len(e)} expected\nmissing: {missing}\nextra: {extra}"
        )
