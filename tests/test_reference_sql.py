"""Every job with reference SQL returns exactly the rows the SQL states.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their own names; doubles are compared after rounding to six places.
"""

from __future__ import annotations

import duckdb
import pytest

from quarry import jobs, reference_sql
from tests.frames import assert_same_rows

TABLES = (
    "post_lines", "vote_lines", "link_lines", "badge_lines", "tag_lines",
    "search_queries", "documents", "benchmark",
)
NAMES = sorted(reference_sql.all_queries())


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(tables):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, con, name):
    expected = con.execute(reference_sql.all_queries()[name]).df()
    actual = getattr(jobs, name)(spark, tables).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, list(expected.columns))
