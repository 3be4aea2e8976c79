"""The dashboard joins orders with their payments and buyers once, and its reports stay the same."""

from __future__ import annotations
from marketlens.operators.revenue import monthly_revenue_trend
from marketlens.plans import reports
from tests.compare import spark_rows
from tests.fixtures import marketplace


def test_exported_tables_hold_what_each_report_returns(spark, tmp_path):
    t = marketplace(spark)
    reports.export_reports(t, str(tmp_path), "1")
    for report in reports.DASHBOARD:
        stored = reports.read_report(spark, str(tmp_path), report.section, report.name)
        built = report.build(t)
        assert stored.dtypes == built.dtypes, report.name
        assert sorted(map(str, spark_rows(stored))) == sorted(map(str, spark_rows(built))), report.name
