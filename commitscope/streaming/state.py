"""Batch-keyed outputs that ``foreachBatch`` handlers write.

A micro-batch may run again after a failure.  Every handler therefore writes
a new attempt of its own batch id and reads only what earlier batch ids
committed (``sources.batches``), so running a batch twice leaves readers
seeing the same content as running it once, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitscope.sources import batches


def write_version(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write ``df`` as the output of batch ``batch_id`` and return it read back."""
    path = batches.write_batch(df, root, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_all(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of every committed batch under ``root``."""
    return batches.read_batches(spark, root, schema)
