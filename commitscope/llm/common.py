"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitscope.session import new_work_dir

# Words of letters and digits: everything in ASCII that is neither separates
# words; every character beyond ASCII belongs to one.  For lower-cased text.
ALNUM_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words between white space: space and the control characters tab to return.
SPACE_SEPARATORS = r"[\x20\x09-\x0D]+"


def stored(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """The frame written as Parquet, with Spark's ``options``, to the shared work folder and read back.

    Cuts the lineage: what follows reads files that outlive any executor, and
    the optimizer sees the real size of the table.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only.  ``lower`` does that for pure ASCII and is faster there."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column, separators: str) -> Column:
    """The words of a text between runs of separators; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def with_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Every row with the columns of ``summary``, which has one row per key.  Null keys meet."""
    other = summary.withColumnRenamed(key, "_key")
    return rows.join(other, rows[key].eqNullSafe(other["_key"]), "left").drop("_key")


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not among ``keys``.  Null keys meet."""
    other = keys.select(F.col(key).alias("_key"))
    return rows.join(other, rows[key].eqNullSafe(other["_key"]), "left_anti")
