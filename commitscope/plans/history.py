"""Per-record metric updates and the keyed tables they are merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.functions import lines as L
from commitscope.operators import running as R
from commitscope.operators.metrics import dedup_by_key
from commitscope.sources import batches as batch_folders


def metric_update_history(log: DataFrame, k: int = 5) -> DataFrame:
    """Every update the record-driven metrics emit, as (seq, metric, key, value).

    One record causes at most one row per metric; the last row of each
    (metric, key) is that metric's current line in the report.  The four
    metrics share one decode and one shuffle of the log
    (``running.identity_firsts``).
    """
    runs = R.running_from_firsts(R.identity_firsts(log), R.seq_buckets(log), k)
    commits = runs["commits"].select(
        "seq", F.lit(L.TOTAL_COMMITS_LOG).alias("metric"), F.lit(L.TOTAL_COMMITS_KEY).alias("key"),
        L.count_line(L.TOTAL_COMMITS_LABEL, F.col("total_commits")).alias("value"),
    )
    committers = runs["committers"].select(
        "seq", F.lit(L.TOTAL_COMMITTERS_LOG).alias("metric"), F.lit(L.TOTAL_COMMITTERS_KEY).alias("key"),
        L.count_line(L.TOTAL_COMMITTERS_LABEL, F.col("total_committers")).alias("value"),
    )
    languages = runs["languages"].select(
        "seq", F.lit(L.LANGUAGES_LOG).alias("metric"), F.col("language").alias("key"),
        L.count_line(F.col("language"), F.col("commits")).alias("value"),
    )
    leaders = runs["leaders"].select(
        "seq", F.lit(L.TOP_COMMITTERS_LOG).alias("metric"), F.lit(L.TOP_COMMITTERS_KEY).alias("key"),
        F.col("line").alias("value"),
    )
    return commits.unionByName(committers).unionByName(languages).unionByName(leaders)


def merge_new_keys(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows (seq, key, value) that a batch adds to a table: its first record of
    each key that the table doesn't hold yet.

    Null keys and null values are never stored.
    """
    return dedup_by_key(batch).join(table.select("key"), "key", "left_anti").select("seq", "key", "value")


def upsert_latest(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows (metric, key, value) that a batch sets in a table: the last value (highest
    seq) of each metric and key in it, whether or not the table holds one."""
    latest = batch.groupBy("metric", "key").agg(F.max(F.struct("seq", "value")).alias("l"))
    return latest.select("metric", "key", F.col("l.value").alias("value"))


def seq_batches(spark: SparkSession, df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` consecutive seq ranges (in seq order)."""
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return [df]
    width = (hi - lo) // n_batches + 1
    return [df.where((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width)) for i in range(n_batches)]


def merge_batches(spark: SparkSession, batches, table_dir: str, merge, schema, keys=()) -> DataFrame:
    """Fold ``batches`` into a table; ``merge(table, batch)`` gives the rows to write.

    Batch ``i`` writes these rows alone, under its number, and a row replaces earlier
    ones with the same ``keys``.  It reads only what the batches before it wrote,
    so a replay yields the same rows.
    """
    done = 0
    for batch in batches:
        table = batch_folders.read_table(spark, table_dir, done, schema, keys)
        batch_folders.write_changes(merge(table, batch), table_dir, done, keys)
        done += 1
    return batch_folders.read_table(spark, table_dir, done, schema, keys)
