"""The commit history stored by login and month, so that a request reads only its part.

A login's commits lie in one of ``LOGIN_BUCKETS`` buckets, and each bucket is divided
by the month in which the commits were authored.  Spark passes over the folders of
other buckets and months without opening a file.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from commitscope import schemas
from commitscope.sources import batches

# Stored histories depend on this number: one written with another has to be written anew.
LOGIN_BUCKETS = 256
BUCKET, MONTH = "login_bucket", "author_month"


def login_bucket(login: Column) -> Column:
    """The bucket of a login, whatever its case; -1, which no request asks for, without one."""
    return F.when(login.isNull(), -1).otherwise(F.pmod(F.xxhash64(F.lower(login)), F.lit(LOGIN_BUCKETS))).cast("int")


def add_history(history: DataFrame, root: str, batch_id: int = 0) -> None:
    """Store rows of the history as batch ``batch_id``; the same batch again replaces its first copy.

    A bucket goes to one file a month, and to several where one login has very many commits.
    """
    placed = history.withColumns({BUCKET: login_bucket(F.col("author_login")), MONTH: F.trunc(F.col("author_date").cast("date"), "month")})
    placed = placed.hint("rebalance", BUCKET, MONTH).sortWithinPartitions(BUCKET, MONTH, F.lower("author_login"), "author_date")
    batches.write_batch(placed, root, batch_id, partition_by=[BUCKET, MONTH])


def open_history(spark: SparkSession, root: str) -> DataFrame:
    """All batches of a stored history, with the bucket and month of each row."""
    schema = StructType([*schemas.COMMIT_SEARCH, StructField(BUCKET, IntegerType()), StructField(MONTH, DateType())])
    stored = list(batches.batch_paths(spark, root).values())
    if not stored:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*stored).select(*schema.names)


def within_reach(history: DataFrame, reach: dict[int, dt.datetime]) -> DataFrame:
    """The rows of a stored history in these buckets, each back to the month of its own time."""
    by_month: dict[dt.date, list[int]] = {}
    for bucket, since in reach.items():
        by_month.setdefault(since.date().replace(day=1), []).append(bucket)
    parts = [F.col(BUCKET).isin(buckets) & (F.col(MONTH) >= F.lit(month)) for month, buckets in by_month.items()]
    return history.where(functools.reduce(operator.or_, parts, F.lit(False)))
