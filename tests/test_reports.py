"""Reports over rows made up for the test."""

from __future__ import annotations

from tracelake.plans import reports
from tracelake.plans.estate import Estate


def test_code_report_searches_each_text_once(spark, monkeypatch):
    e = Estate(spark, "no folder is read")
    e.procedure_code = spark.createDataFrame([(1, "sp_1", "select a\nfrom b"), (2, "sp_2", "drop table #c")],
                                             "object_id bigint, object_name string, body string")
    monkeypatch.setattr(reports, "Estate", lambda spark, base: e)
    report = reports.code_report(spark, "no folder is read")
    assert {(r.key, r.value) for r in report.collect() if r.section == "risks"} == {
        ("dynamic_sql", 0.0), ("destructive", 1.0), ("temp_tables", 1.0), ("loops", 0.0)}
    # the metrics are stored by now, so the report itself no longer counts in the texts
    assert "regexp_count" not in report._jdf.queryExecution().analyzed().toString()
