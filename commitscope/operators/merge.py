"""One order for a log that is kept in several partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.session import new_work_dir


def _in_chunks(rows: DataFrame, *order: str) -> DataFrame:
    """The rows sorted over all of Spark's partitions, each with its ``chunk`` and its ``place`` there.

    Stored, so that both stay as they are however often they are read.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "log-in-order")
    chunk = F.spark_partition_id()
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"chunk": chunk, "place": F.monotonically_increasing_id() - F.shiftleft(chunk.cast("long"), 33)}
    ).write.parquet(path)
    return spark.read.parquet(path)


def with_times(log: DataFrame) -> DataFrame:
    """The records with ``time``: the latest ``logged_at`` of their partition up to their own offset.

    So a slow clock never moves a record ahead of an earlier one.  The latest time
    carries over from chunk to chunk of the sorted log, so no step gathers a partition
    in one task.
    """
    chunks = _in_chunks(log, "log_partition", "log_offset").drop("place")
    earlier = Window.partitionBy("log_partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.groupBy("log_partition", "chunk").agg(F.max("logged_at").alias("latest")).select(
        "log_partition", "chunk", F.max("latest").over(earlier).alias("carried")
    )
    so_far = Window.partitionBy("log_partition", "chunk").orderBy("log_offset").rowsBetween(Window.unboundedPreceding, 0)
    timed = chunks.join(carried, ["log_partition", "chunk"]).withColumn("time", F.greatest("carried", F.max("logged_at").over(so_far)))
    return timed.drop("chunk", "carried")


def numbered(timed: DataFrame, base: int = 0) -> DataFrame:
    """The records with ``seq``, which counts from ``base`` without gaps by time, partition and offset."""
    merged = _in_chunks(timed, "time", "log_partition", "log_offset")
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each chunk, however long the log is.
    bases = merged.groupBy("chunk").agg(F.count("*").alias("n")).select("chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return merged.join(bases, "chunk").withColumn("seq", F.lit(base) + F.col("base") + F.col("place")).drop("chunk", "place", "base")


def merge_log_partitions(log: DataFrame) -> DataFrame:
    """(seq, log_partition, log_offset, key, value) of a partitioned log, ``seq`` counting from 0 without gaps.

    Records are ordered by time (see ``with_times``), then partition and offset.  Rows
    that repeat a partition and offset are one record.
    """
    once = log.select("log_partition", "log_offset", "logged_at", "key", "value").dropDuplicates(["log_partition", "log_offset"])
    return numbered(with_times(once)).select("seq", "log_partition", "log_offset", "key", "value")
