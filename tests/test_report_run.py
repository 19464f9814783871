"""The full run writes every output once, with the same rows as the single jobs."""

from __future__ import annotations

from peerscore import jobs
from peerscore.plans import outputs


def test_report_run_counts_match_the_single_jobs(spark, data_root, tmp_path):
    spark.conf.set("peerscore.output.dir", str(tmp_path / "out"))
    try:
        data = f"{data_root}/sf0.001"
        report = {r.output: r.rows for r in jobs.risk_report_run(spark, data).collect()}
        assert list(report) == list(outputs.REPORT_OUTPUTS)
        for name in outputs.REPORT_OUTPUTS:
            assert report[name] == getattr(jobs, name)(spark, data).count(), name
        again = {r.output: r.rows for r in jobs.risk_report_run(spark, data).collect()}
        assert again == report
    finally:
        spark.conf.unset("peerscore.output.dir")
