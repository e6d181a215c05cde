"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from daybook.plans import jobs
from daybook.plans.reference_sql import REFERENCE_SQL
from tests.conftest import data_dir
from tests.compare import diff, duckdb_rows, normalize, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    columns, expected = duckdb_rows(folder, REFERENCE_SQL[name])
    got_columns, actual = spark_rows(getattr(jobs, name)(spark, folder))
    assert got_columns == columns
    want, have = normalize(expected), normalize(actual)
    assert want == have, diff(want, have)
