"""Batch-keyed folders that are written once per attempt and never deleted.

Every output of a batch job or micro-batch is written to a new folder
``<root>/batch_id=<N>/attempt=<time>-<id>``.  Readers take, for each batch
id, the newest attempt that Spark committed (it holds ``_SUCCESS``).  So a
batch that runs again (a retried job, a replayed micro-batch, a rerun)
replaces what readers see without removing anything, and an attempt that
failed halfway is never read.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id="
ATTEMPT = "attempt="
# Every so many batches a keyed table is written whole; the others hold changes only.
WHOLE_EVERY = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _subdirs(spark: SparkSession, path: str, prefix: str) -> list[tuple[str, str]]:
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [
        (s.getPath().getName(), s.getPath().toString())
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    ]


def _committed(spark: SparkSession, path: str) -> bool:
    jvm, p, fs = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def batch_path(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The newest committed attempt of batch ``batch_id`` under ``root``."""
    attempts = sorted(_subdirs(spark, f"{root}/{BATCH}{batch_id}", ATTEMPT))
    for name, path in reversed(attempts):
        if _committed(spark, path):
            return path
    return None


def batch_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed batches under ``root``: batch id -> newest committed attempt."""
    out = {}
    for name, _ in _subdirs(spark, root, BATCH):
        batch_id = int(name[len(BATCH):])
        path = batch_path(spark, root, batch_id)
        if path is not None:
            out[batch_id] = path
    return dict(sorted(out.items()))


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the committed batches under ``root``, ascending."""
    return list(batch_paths(spark, root))


def next_batch_id(spark: SparkSession, root: str) -> int:
    """One more than the highest batch id under ``root``, whether or not that batch was committed."""
    return max((int(name[len(BATCH):]) for name, _ in _subdirs(spark, root, BATCH)), default=-1) + 1


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", partition_by=None) -> str:
    """Write ``df`` as a new attempt of batch ``batch_id``; returns its folder."""
    path = f"{root}/{BATCH}{batch_id}/{ATTEMPT}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_batches(spark: SparkSession, root: str, schema, fmt: str = "parquet", with_batch_id: bool = False,
                 partition_columns: bool = False, only: Iterable[int] | None = None) -> DataFrame:
    """Union of the committed content of every batch under ``root``.

    With ``with_batch_id`` a ``batch_id`` column tells the rows' batch; with
    ``partition_columns`` partition folders inside an attempt (such as
    ``metric=...``) become columns; ``only`` reads the batches of these ids.
    """
    if only is None:
        chosen = batch_paths(spark, root)
    else:
        chosen = {i: path for i in only if (path := batch_path(spark, root, i))}
    if chosen and not partition_columns:
        # One scan over every chosen attempt, however many batches there are.
        df = spark.read.schema(schema).format(fmt).load(list(chosen.values()))
        if with_batch_id:
            df = df.withColumn(
                "batch_id",
                F.regexp_extract(F.col("_metadata.file_path"), BATCH + r"(\d+)/" + ATTEMPT, 1).cast("long"),
            )
        return df
    parts = []
    for batch_id, path in chosen.items():
        reader = spark.read.format(fmt)
        if partition_columns:
            # The schema is given: a batch without rows has no files to take it from.
            df = reader.option("basePath", path).schema(schema).load(path)
        else:
            df = reader.schema(schema).load(path)
        if with_batch_id:
            df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        parts.append(df)
    if not parts:
        # Known to be empty without a task, unlike a frame made from an empty list.
        empty = spark.range(0).select(F.from_json(F.lit(None).cast("string"), schema).alias("row")).select("row.*")
        return empty.withColumn("batch_id", F.lit(None).cast("long")) if with_batch_id else empty
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_table(spark: SparkSession, root: str, before: int, schema, keys: Sequence[str] = ()) -> DataFrame:
    """A table kept as changes, as the batches below ``before`` left it.

    Of the rows that share ``keys`` the newest batch's counts; without ``keys`` no
    row ever replaces another.  Reads the last batch that was written whole and
    those after it, so the cost doesn't grow with the number of batches.
    """
    whole = max(before - 1, 0) // WHOLE_EVERY * WHOLE_EVERY
    found = read_batches(spark, root, schema, with_batch_id=True, only=range(whole, before))
    names = [name for name in found.columns if name != "batch_id"]
    if not keys:
        return found.select(*names)
    rest = [name for name in names if name not in keys]
    newest = found.groupBy(*keys).agg(F.max(F.struct("batch_id", *rest)).alias("_newest"))
    return newest.select(*(name if name in keys else F.col(f"_newest.{name}").alias(name) for name in names))


def write_changes(changes: DataFrame, root: str, batch_id: int, keys: Sequence[str] = ()) -> None:
    """Write the new and changed rows of a table as batch ``batch_id`` (see ``read_table``).

    Batch ids must follow each other without a gap.
    """
    if batch_id and batch_id % WHOLE_EVERY == 0:
        table = read_table(changes.sparkSession, root, batch_id, changes.schema, keys)
        if keys:
            table = table.join(changes.select(*keys), list(keys), "left_anti")
        changes = table.unionByName(changes)
    write_batch(changes, root, batch_id)
