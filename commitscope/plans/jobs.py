"""Whole batch jobs that read inputs, compute and write their outputs.

Each job writes to folders it is given and is idempotent per batch id, so a
rerun or a retried stage leaves one copy of every output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.functions.intervals import DEFAULT_AS_OF
from commitscope.functions.times import DEFAULT_ZONE
from commitscope.operators import accounts as A
from commitscope.operators import ingest as I
from commitscope.operators import records as RC
from commitscope.plans import report as RP
from commitscope.sources import batches, sinks


@dataclass(frozen=True)
class MetricsOutput:
    """Where the metrics job writes: one log per metric and the text folder."""

    root: str

    @property
    def logs(self) -> str:
        return f"{self.root}/metric_logs"

    @property
    def metrics_file(self) -> str:
        return f"{self.root}/metrics"


def write_quarantine(df: DataFrame, root: str, batch_id: int = 0) -> DataFrame:
    """Write rejected rows as batch ``batch_id`` of a quarantine table (a
    rerun of the batch replaces what readers see) and return the stored rows."""
    path = batches.write_batch(df, root, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_metrics(spark: SparkSession, log: DataFrame, out: MetricsOutput, batch_id: int = 0, k: int = 5) -> DataFrame:
    """Compute the four metrics over ``log`` and publish them.

    Writes each metric's lines to its own log (batch ``batch_id``), then the
    values, one per line, to the metrics folder.  Undecodable and null records
    are skipped as the metric definitions say; they never stop the job.
    Returns the published lines (metric, key, value).
    """
    sinks.write_metric_logs(RP.metrics_report(log, k), out.logs, batch_id)
    published = sinks.read_metric_logs(spark, out.logs, batch_id)
    sinks.write_metrics_file(published, out.metrics_file, batch_id)
    return published.select("metric", "key", "value")


def run_ingest(
    spark: SparkSession,
    lines: DataFrame,
    history: DataFrame,
    root: str,
    batch_id: int = 0,
    as_of=DEFAULT_AS_OF,
    zone: str = DEFAULT_ZONE,
    fail_fast: bool = False,
) -> DataFrame:
    """Turn request lines into commit-log records and append them to the log.

    Writes ``root/quarantine`` (lines that do not decode), ``root/rejects``
    (requests with an invalid interval, with the reason) and appends the
    records to ``root/commit_log`` as batch ``batch_id``, in order of request
    seq, then author date, sha and repository.  The stored records keep the
    request's seq as ``request_seq``.  With ``fail_fast`` an invalid interval
    stops the job.  Returns (seq, key, value) with the request's seq.
    """
    write_quarantine(A.drop_malformed_accounts(lines), f"{root}/quarantine", batch_id)
    write_quarantine(A.invalid_intervals(lines, as_of, fail_fast), f"{root}/rejects", batch_id)
    records = I.ingest_records(lines, history, as_of, zone, keep_order_columns=True)
    records = records.withColumnRenamed("seq", "request_seq")
    order = ["request_seq", "author_date", "sha", "repo_full_name"]
    stored = sinks.append_commit_log(spark, records, f"{root}/commit_log", batch_id, order, keep=["request_seq"])
    return stored.select(F.col("request_seq").alias("seq"), "key", "value")


def malformed_records(log: DataFrame, path: str) -> DataFrame:
    """Quarantine the records the metrics cannot read, with the reason."""
    return write_quarantine(RC.malformed_commit_records(log), path)
