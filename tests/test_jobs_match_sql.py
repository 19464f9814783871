"""Every job that has reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from peerscore import jobs, reference_sql
from tests import compare

SF = "sf0.01"


@pytest.fixture(scope="module")
def con(data_root):
    return compare.duck(f"{data_root}/{SF}")


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
def test_job_matches_sql(spark, data_root, con, name):
    df = getattr(jobs, name)(spark, f"{data_root}/{SF}")
    s_cols, s_rows = compare.spark_rows(df)
    d_cols, d_rows = compare.duck_rows(con, reference_sql.BY_JOB[name])
    assert s_cols == d_cols
    assert compare.same(s_rows, d_rows), compare.diff(s_rows, d_rows)
