"""Plan properties the jobs rely on at scale."""

from __future__ import annotations

from table_folders import data_dir

from commitscope.operators import ingest as I
from commitscope.plans import report as RP
from commitscope.sources import tables


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_the_log_once(spark):
    df = RP.metrics_report(tables.commit_log(spark, data_dir("sf0.001")))
    plan = executed_plan(df)
    # Four line sets, one computed count table: the other three reuse its exchange.
    assert "isFinalPlan=true" in plan
    assert plan.count("ReusedExchange") >= 3


def test_earliest_cutoff_reaches_the_history_scan(spark):
    lines = tables.request_lines(spark, data_dir("sf0.001"))
    history = tables.commit_history(spark, data_dir("sf0.001"))
    plan = I.recent_commits(lines, history)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(author_date," in plan
    assert "IsNotNull(author_login)" in plan
