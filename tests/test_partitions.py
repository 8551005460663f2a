"""A partitioned log merged while it grows gives every record the place it has in the whole log."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from table_folders import data_dir

from commitscope import schemas
from commitscope.operators.merge import merge_log_partitions
from commitscope.sources import sinks
from commitscope.streaming import partitions as P


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_while_it_grows(spark, folder):
    log = spark.read.parquet(f"{data_dir(folder)}/commit_partitions.parquet").select(*schemas.COMMIT_PARTITIONS.names)
    root = tempfile.mkdtemp(prefix="merge-stream-")
    middle = log.agg(F.percentile_approx("log_offset", 0.5)).first()[0]
    first = F.when(F.col("log_partition") == 0, F.lit(True)).when(F.col("log_partition") == 1, F.col("log_offset") <= middle).otherwise(F.lit(False))
    released = []
    # The last part repeats records that were read before.
    for part in (log.where(first), log.where(~first), log.where(F.col("log_offset") <= middle)):
        part.write.mode("append").parquet(f"{root}/source")
        stream = spark.readStream.schema(schemas.COMMIT_PARTITIONS).parquet(f"{root}/source")
        P.start_merge(spark, stream, root, log.select("log_partition").distinct().count()).awaitTermination()
        released.append(sinks.read_commit_log(spark, P.merged_log(root)).count())
    P.end_merge(spark, root)
    found = sorted(map(tuple, sinks.read_commit_log(spark, P.merged_log(root)).collect()))
    assert found == sorted(map(tuple, merge_log_partitions(log).select("seq", "key", "value").collect()))
    assert released[0] == 0 < released[1] == released[2] <= len(found)  # nothing is sure while a partition is missing
