"""Writers of the commit log, the metric logs and the metrics folder.

Every writer is idempotent per batch: a batch is written as a new attempt
of a folder named by its batch id and readers see only the newest committed
attempt (``sources.batches``), so writing the same batch again (a retried
job, a replayed micro-batch, a rerun) replaces its earlier copy instead of
adding a second one, and nothing is deleted.  A write returns only after
Spark has committed all of its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope import schemas
from commitscope.sources import batches, tables

POSITION = "next long"


# ---------------------------------------------------------------- commit log


def read_commit_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All records of a commit-log folder as (seq, key, value)."""
    return batches.read_batches(spark, log_dir, schemas.ENVELOPE).select("seq", "key", "value")


def read_commit_log_with(spark: SparkSession, log_dir: str, schema) -> DataFrame:
    """All records of a commit-log folder with extra stored columns."""
    return batches.read_batches(spark, log_dir, schema)


def next_position(spark: SparkSession, log_dir: str, batch_id: int) -> int:
    """The first log position after the batches below ``batch_id``.  Each batch stores it
    for the next one; only after a gap in the batch ids are all earlier batches listed."""
    stored = batches.read_batches(spark, f"{log_dir}_positions", POSITION, only=[batch_id - 1]).first()
    if stored:
        return stored.next
    for _, path in sorted(((b, p) for b, p in batches.batch_paths(spark, log_dir).items() if b < batch_id), reverse=True):
        top = spark.read.schema(schemas.ENVELOPE).parquet(path).agg(F.max("seq")).first()[0]
        if top is not None:
            return top + 1
    return 0


def store_position(spark: SparkSession, stored: DataFrame, log_dir: str, batch_id: int, base: int) -> None:
    """Keep the position after a batch, whose first one is ``base``, for the next batch."""
    top = stored.agg(F.max("seq")).first()[0]
    following = spark.range(1).coalesce(1).select(F.lit(base if top is None else top + 1).cast("long").alias("next"))
    batches.write_batch(following, f"{log_dir}_positions", batch_id)


def append_log(spark: SparkSession, rows: DataFrame, log_dir: str, batch_id: int, order, columns) -> DataFrame:
    """Append these ``columns`` of ``rows`` as batch ``batch_id`` of a log and return them as stored.

    Each row gets a log position ``seq``: unique, and rising in write order (``order``
    columns, when given) and after every row of the earlier batches.  Writing the batch
    again replaces what readers see.
    """
    base = next_position(spark, log_dir, batch_id)
    stored = spark.read.parquet(batches.write_batch(tables.in_order(rows, order, base).select("seq", *columns), log_dir, batch_id))
    store_position(spark, stored, log_dir, batch_id, base)
    return stored


def append_commit_log(spark: SparkSession, records: DataFrame, log_dir: str, batch_id: int, order=(), keep=()) -> DataFrame:
    """Append ``records`` (key, value) to a commit log (see ``append_log``).

    ``keep`` names extra columns stored alongside; readers with the envelope schema do
    not see them.
    """
    return append_log(spark, records, log_dir, batch_id, order, ["key", "value", *keep])


# ------------------------------------------------------------- metric logs


def write_metric_logs(report: DataFrame, logs_dir: str, batch_id: int) -> None:
    """Write each (metric, key, value) row to that metric's own log.

    Layout ``logs_dir/batch_id=<id>/attempt=.../metric=<log name>/``; writing
    a batch again replaces what readers see.
    """
    batches.write_batch(report.select("metric", "key", "value"), logs_dir, batch_id, partition_by=["metric"])


def read_metric_logs(spark: SparkSession, logs_dir: str, batch_id: int | None = None) -> DataFrame:
    """Every line of every metric log as (metric, key, value, batch_id), or those of one batch."""
    only = None if batch_id is None else [batch_id]
    return batches.read_batches(
        spark, logs_dir, schemas.REPORT, with_batch_id=True, partition_columns=True, only=only
    ).select("metric", "key", "value", "batch_id")


# ---------------------------------------------------------- metrics folder


def write_metrics_file(values: DataFrame, metrics_dir: str, batch_id: int) -> None:
    """Write metric values as plain text lines, no keys, into the metrics folder."""
    batches.write_batch(values.select("value"), metrics_dir, batch_id, fmt="text")


def read_metrics_file(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """All lines of the metrics folder, one row per line: value."""
    return batches.read_batches(spark, metrics_dir, "value string", fmt="text")
