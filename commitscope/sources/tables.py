"""Readers of the input tables and logs.

Every reader applies a fixed schema and selects only the columns the jobs
use, so Spark prunes the rest at the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope import schemas
from commitscope.functions.times import utc_wall_clock

def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema, columns) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


def commit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The commit log ``commit_records`` in the (seq, key, value) envelope.

    Values are exactly as stored: no decoding, trimming or filtering, and
    ``sent_at`` is dropped; order is carried by ``seq``.
    """
    return _read(
        spark, table_path(folder, "commit_records"), schemas.COMMIT_RECORDS, ["seq", "key", "value"]
    )


def request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The account-request lines ``request_log`` as (seq, value)."""
    return _read(spark, table_path(folder, "request_log"), schemas.REQUEST_LOG, ["seq", "value"])


def commit_history(spark: SparkSession, folder: str) -> DataFrame:
    """The commit history ``commit_search`` with its fixed schema."""
    return _read(
        spark,
        table_path(folder, "commit_search"),
        schemas.COMMIT_SEARCH,
        [f.name for f in schemas.COMMIT_SEARCH.fields],
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Every line of text files: the columns of ``files``, with line_no (from 1) and value instead of content.

    LF, CRLF and a lone CR end a line, nothing else does; the last line needs no end.
    """
    lines = F.split("content", "\r\n|\r|\n", -1)
    lines = F.when(F.element_at(lines, -1) == "", F.slice(lines, F.lit(1), F.size(lines) - 1)).otherwise(lines)
    rest = [name for name in files.columns if name != "content"]
    return files.select(*rest, F.posexplode(lines).alias("at", "value")).select(*rest, (F.col("at") + 1).cast("long").alias("line_no"), "value")


def in_order(rows: DataFrame, order: Sequence[str | Column], base: int = 0) -> DataFrame:
    """The rows with ``seq``: numbers from ``base`` on that are unique and rise in this order, with gaps."""
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.withColumn("seq", F.lit(base).cast("long") + F.monotonically_increasing_id())


def account_files(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, file, line_no, value) of every line of the account-request text files in ``folder``.

    Any file is one of requests, whatever its name; ``seq`` rises by name, then line.
    One file is one row until it is cut into lines, so it must fit in a task's memory.
    """
    files = spark.read.text(folder, wholetext=True).select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("content"))
    return in_order(file_lines(files), ["file", "line_no"]).select("seq", "file", "line_no", "value")


def stream_account_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(file, arrived_at, line_no, value) of the same lines as a stream that reads each file once.

    ``arrived_at`` is the UTC time of the batch that picks the file up.  New requests
    must arrive as new, complete files: lines appended to a file that was already read
    are not seen again.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(folder, wholetext=True)
    return file_lines(files.select(F.col("_metadata.file_name").alias("file"), utc_wall_clock(F.current_timestamp()).alias("arrived_at"), F.col("value").alias("content")))


def empty_account_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file) of the files without any text, which Spark's readers pass over."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/[!._]*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return spark.createDataFrame([(f.getPath().getName(),) for f in found if f.isFile() and f.getLen() == 0], "file string")


def stream_envelope(
    spark: SparkSession,
    path: str,
    schema=schemas.ENVELOPE,
    max_files_per_trigger: int | None = None,
    transport: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """A log folder (or topic) as a stream, from its earliest record.

    ``transport`` is ``parquet`` for a folder of envelope files, or ``kafka``
    with the usual Kafka source options (``kafka.bootstrap.servers``,
    ``subscribe``); the Kafka path maps the record offset to ``seq`` and needs
    the Kafka connector on the class path.
    """
    if transport == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(
            F.col("offset").alias("seq"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(schema).format(transport)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)
