"""Writers are idempotent per batch, and merges do not depend on batch boundaries."""

from __future__ import annotations

import tempfile
from collections import Counter

import brute_force
import pytest
from table_folders import data_dir

from commitscope import schemas
from commitscope.operators import ingest as I
from commitscope.plans import history as H
from commitscope.plans import jobs as J
from commitscope.plans import report as RP
from commitscope.sources import batches, sinks, tables


def test_metric_logs_rewrite_replaces(spark, small_tables):
    root = tempfile.mkdtemp(prefix="logs-")
    report = RP.metrics_report(tables.commit_log(spark, small_tables)).collect()
    df = spark.createDataFrame(report, schemas.REPORT)
    sinks.write_metric_logs(df, root, 0)
    sinks.write_metric_logs(df, root, 0)
    sinks.write_metric_logs(df.limit(1), root, 1)
    back = sinks.read_metric_logs(spark, root)
    assert back.where("batch_id = 0").count() == len(report)
    assert back.where("batch_id = 1").count() == 1
    assert {tuple(r) for r in back.where("batch_id = 0").select("metric", "key", "value").collect()} == {
        tuple(r) for r in report
    }


def test_metrics_job_rerun_and_file_lines(spark, small_tables):
    out = J.MetricsOutput(tempfile.mkdtemp(prefix="report-"))
    log = tables.commit_log(spark, small_tables)
    first = {tuple(r) for r in J.run_metrics(spark, log, out).collect()}
    again = {tuple(r) for r in J.run_metrics(spark, log, out).collect()}
    assert first == again
    lines = Counter(r.value for r in sinks.read_metrics_file(spark, out.metrics_file).collect())
    assert lines == Counter(v for _, _, v in first)
    assert sinks.read_metric_logs(spark, out.logs).count() == len(first)


def test_commit_log_append_and_retry(spark, small_tables):
    log_dir = tempfile.mkdtemp(prefix="commit-log-") + "/log"
    records = I.encode_commits(I.normalize_commits(tables.commit_history(spark, small_tables)))
    halves = records.randomSplit([0.5, 0.5], seed=7)
    a = sinks.append_commit_log(spark, halves[0], log_dir, 0, order=["key", "value"]).collect()
    b = sinks.append_commit_log(spark, halves[1], log_dir, 1, order=["key", "value"]).collect()
    b_again = sinks.append_commit_log(spark, halves[1], log_dir, 1, order=["key", "value"]).collect()
    stored = sinks.read_commit_log(spark, log_dir).collect()
    assert len(stored) == records.count() == len(a) + len(b)
    assert sorted((r.key, r.value) for r in stored) == sorted((r.key, r.value) for r in records.collect())
    assert len({r.seq for r in stored}) == len(stored)
    assert max(r.seq for r in a) < min(r.seq for r in b)
    assert sorted(tuple(r) for r in b) == sorted(tuple(r) for r in b_again)


@pytest.mark.parametrize("n_batches", [1, 3, 7])
def test_merges_ignore_batch_boundaries(spark, n_batches):
    log = tables.commit_log(spark, data_dir("sf0.001"))
    rows = [tuple(r) for r in log.collect()]
    root = tempfile.mkdtemp(prefix="merge-")
    keyed = H.merge_batches(spark, H.seq_batches(spark, log, n_batches), f"{root}/keys", H.merge_new_keys,
                            schemas.ENVELOPE)
    assert sorted(tuple(r) for r in keyed.collect()) == sorted(brute_force.dedup_by_key(rows))
    updates = spark.createDataFrame(brute_force.running_updates(rows), "seq long, metric string, key string, value string")
    latest = H.merge_batches(spark, H.seq_batches(spark, updates, n_batches), f"{root}/latest", H.upsert_latest,
                             schemas.REPORT, ["metric", "key"])
    assert {tuple(r) for r in latest.collect()} == brute_force.metrics_report(rows)


def test_a_table_of_changes_reads_no_old_batches(spark):
    """Batch N reads the last whole version and what came after it, nothing before."""
    root = tempfile.mkdtemp(prefix="changes-")
    batches.write_changes(spark.range(3).selectExpr("id k", "id v"), root, 0, ["k"])
    for i in range(1, batches.WHOLE_EVERY + 2):
        batches.write_changes(spark.createDataFrame([(1, 10 * i), (100 + i, i)], "k long, v long"), root, i, ["k"])
    table = batches.read_table(spark, root, batches.WHOLE_EVERY + 2, "k long, v long", ["k"])
    last = batches.WHOLE_EVERY + 1
    assert {tuple(r) for r in table.collect()} == {(0, 0), (1, 10 * last), (2, 2)} | {(100 + i, i) for i in range(1, last + 1)}
    assert {f.split("batch_id=")[1].split("/")[0] for f in table.inputFiles()} == {str(batches.WHOLE_EVERY), str(last)}
    assert batches.read_batches(spark, root, "k long, v long", only=[last]).count() == 2
