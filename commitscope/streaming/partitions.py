"""A commit log in several partitions, merged into one log while it grows.

Records are ordered by time over all partitions.  A record can take its place once
every partition has got past its time: that is the low-water mark.  Until then it
waits, so a partition that lags behind delays the merged log, but changes no place
in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitscope import schemas
from commitscope.functions.intervals import local_time_literal
from commitscope.operators.merge import numbered, with_times
from commitscope.sources import batches, sinks
from commitscope.streaming import state

PROGRESS = "log_partition int, log_offset long, logged_at timestamp_ntz"
WAITING = f"{PROGRESS}, key string, value string, time timestamp_ntz"


def _release(spark: SparkSession, ready: DataFrame, root: str, batch_id: int) -> None:
    """Append records to the merged log, after all that are there."""
    log = merged_log(root)
    base = sinks.next_position(spark, log, batch_id)
    stored = state.write_version(numbered(ready, base).select("seq", "key", "value"), log, batch_id)
    sinks.store_position(spark, stored, log, batch_id, base)


def start_merge(spark: SparkSession, stream: DataFrame, root: str, partitions: int, available_now: bool = True) -> StreamingQuery:
    """Merge a stream of log records (see ``schemas.COMMIT_PARTITIONS``) into the log ``merged_log(root)``.

    Within each of the ``partitions`` records must arrive in the order of their offsets;
    one that is read again is left out.  Places in the log are those that
    ``merge_log_partitions`` gives all records together.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = [batch_id - 1]
        reached = batches.read_batches(spark, f"{root}/progress", PROGRESS, only=earlier)
        last = F.broadcast(reached.select("log_partition", F.col("log_offset").alias("last")))

        def is_new(rows: DataFrame) -> DataFrame:
            return rows.join(last, "log_partition", "left").where("last is null or log_offset > last").drop("last")

        arrived = is_new(batch.select("log_partition", "log_offset", "logged_at", "key", "value").dropDuplicates(["log_partition", "log_offset"]))
        # Each partition's last record stands for the times before this batch.
        before = reached.withColumns({name: F.lit(None).cast("string") for name in ("key", "value")})
        timed = state.write_version(is_new(with_times(arrived.unionByName(before))).select(*(c.split()[0] for c in WAITING.split(", "))), f"{root}/arrived", batch_id)
        progress = reached.unionByName(timed.select("log_partition", "log_offset", F.col("time").alias("logged_at")))
        progress = state.write_version(progress.groupBy("log_partition").agg(F.max("log_offset").alias("log_offset"), F.max("logged_at").alias("logged_at")), f"{root}/progress", batch_id)

        known = progress.agg(F.count("*").alias("n"), F.min("logged_at").alias("mark")).first()
        ready = F.col("time") < local_time_literal(known.mark) if known.n == partitions else F.lit(False)
        judged = batches.read_batches(spark, f"{root}/waiting", WAITING, only=earlier).unionByName(timed).withColumn("ready", ready)
        state.write_version(judged.where("not ready").drop("ready"), f"{root}/waiting", batch_id)
        _release(spark, judged.where("ready").drop("ready"), root, batch_id)

    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").queryName("merge-" + root.rsplit("/", 1)[-1]).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def end_merge(spark: SparkSession, root: str) -> None:
    """Release the records that still wait, once no partition will get any more."""
    last = batches.next_batch_id(spark, f"{root}/waiting") - 1
    _release(spark, batches.read_batches(spark, f"{root}/waiting", WAITING, only=[last]), root, last + 1)


def merged_log(root: str) -> str:
    """The folder of the merged log, in batches."""
    return f"{root}/log"


def stream_merged_log(spark: SparkSession, root: str) -> DataFrame:
    """The merged log as a stream of (seq, key, value), whose ``seq`` rises from batch to batch."""
    return spark.readStream.schema(schemas.ENVELOPE).parquet(f"{merged_log(root)}/{batches.BATCH}*/{batches.ATTEMPT}*")
