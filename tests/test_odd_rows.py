"""The jobs agree with their reference SQL on tables with nulls, repeats and spelling variants."""

from __future__ import annotations

import os

import pytest

from peerscore import jobs, reference_sql
from tests import compare

JOBS = sorted(reference_sql.BY_JOB)


@pytest.fixture(scope="module")
def odd(data_root):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    con = compare.duck(odd)
    s_cols, s_rows = compare.spark_rows(getattr(jobs, name)(spark, odd))
    d_cols, d_rows = compare.duck_rows(con, reference_sql.BY_JOB[name])
    assert s_cols == d_cols
    assert compare.same(s_rows, d_rows), compare.diff(s_rows, d_rows)
