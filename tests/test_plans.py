"""Plan checks: no Python evaluation anywhere, filters and column pruning reach the scan."""

from __future__ import annotations

import inspect

import pytest

from peerscore import jobs
from peerscore.operators import enrich
from peerscore.sources.tables import RawTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

JOB_NAMES = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in JOB_NAMES if n not in ("payment_stream_ingest", "daily_turnover_stream")])
def test_no_python_evaluation_in_job_plans(spark, data_root, tmp_path, name):
    spark.conf.set("peerscore.output.dir", str(tmp_path / "out"))
    try:
        plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("peerscore.output.dir")
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_lookback_bound_and_pruning_reach_the_payments_scan(spark, data_root):
    t = RawTables.load(spark, f"{data_root}/sf0.001")
    anchor = enrich.anchor_value(t.payments)
    activity = enrich.daily_pair_activity(t.payments, t.users, t.merchants, anchor)
    plan = _plan(activity)
    scan = next(line for line in plan.split("\n") if "payments.parquet" in line)
    assert "GreaterThanOrEqual(tx_timestamp" in scan
    read_schema = scan.split("ReadSchema:")[1]
    for unused in ("device_id", "channel", "injected_scenario", "tx_id"):
        assert unused not in read_schema


def test_payments_carry_only_what_the_profiles_use(spark, data_root):
    t = RawTables.load(spark, f"{data_root}/sf0.001")
    activity = enrich.daily_pair_activity(t.payments, t.users, t.merchants, enrich.anchor_value(t.payments))
    assert "merchant_size" not in _plan(activity)
