"""Each read-side report equals its plain-SQL statement run by DuckDB on the same files."""

import pytest

from ironledger import jobs, reference_sql

from .compare import data_root, duckdb_rows, same_rows

PARAMS = {"as_of": jobs.DEFAULT_AS_OF, "period": jobs.DEFAULT_PERIOD}
REPORTS = reference_sql.available()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, scale):
    root = data_root(scale)
    rows = getattr(jobs, name)(spark, root).collect()
    expected = duckdb_rows(root, reference_sql.statement(name, **PARAMS))
    ok, message = same_rows(rows, expected)
    assert ok, message
