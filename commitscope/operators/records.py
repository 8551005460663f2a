"""Per-record projections of the commit log.

All of these are narrow (no shuffle): one pass over the log that decodes each
value once and keeps only the columns that are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitscope.functions.json_codec import with_decoded_commit

UNDECODABLE = "undecodable"
NULL_KEY = "null_key"
NULL_VALUE = "null_value"

_FIELDS = ("author", "local_date_time", "sha", "language", "message", "repository")


def with_decoded(log: DataFrame, value: str = "value") -> DataFrame:
    """Add ``commit``: the decoded struct (``ok`` plus the six fields)."""
    return with_decoded_commit(log, value, "commit")


def decoded_field(name: str) -> Column:
    """A decoded field of ``commit``, null unless the whole value decodes."""
    return F.when(F.col("commit.ok"), F.col("commit." + name))


def decode_commits(log: DataFrame) -> DataFrame:
    """Commits whose value decodes strictly; undecodable records are dropped.

    Columns: seq, key, author, local_date_time, sha, language, message,
    repository, all as decoded (case and spaces kept, missing fields null).
    """
    return (
        with_decoded(log)
        .where(F.col("commit.ok"))
        .select("seq", "key", *[F.col("commit." + f).alias(f) for f in _FIELDS])
    )


def commit_authors(log: DataFrame) -> DataFrame:
    """(seq, key, author) for every record; author is null unless it decodes."""
    return with_decoded(log).select("seq", "key", decoded_field("author").alias("author"))


def commit_languages(log: DataFrame) -> DataFrame:
    """(seq, key, language) for every record; language is null unless it decodes."""
    return with_decoded(log).select("seq", "key", decoded_field("language").alias("language"))


def rekey_commits(log: DataFrame, by: str = "author") -> DataFrame:
    """Replace each record's key by its author, its language or a constant.

    ``by`` is ``author``, ``language`` or ``const:TEXT``.  The value is kept;
    the new key is null when the value does not decode or lacks the field.
    """
    if by.startswith("const:"):
        new_key = F.lit(by[len("const:"):])
        return log.select("seq", new_key.alias("key"), "value")
    if by not in ("author", "language"):
        raise ValueError(f"rekey by 'author', 'language' or 'const:TEXT', not {by!r}")
    return with_decoded(log).select("seq", decoded_field(by).alias("key"), "value")


def malformed_commit_records(log: DataFrame) -> DataFrame:
    """Records the metrics cannot read fully, with the first reason that applies.

    ``null_key``, ``null_value`` or ``undecodable``.  Every other record is a
    row of ``decode_commits`` with a non-null key.
    """
    reason = (
        F.when(F.col("key").isNull(), F.lit(NULL_KEY))
        .when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(~F.col("commit.ok"), F.lit(UNDECODABLE))
    )
    return (
        with_decoded(log)
        .select("seq", "key", "value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
