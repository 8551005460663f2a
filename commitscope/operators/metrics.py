"""The four commit-log metrics and the first-wins deduplication they rest on.

Each metric deduplicates at its own point, so they are not computed from one
shared "clean commits" table:

* total commits: distinct record keys among records with a value; the value
  need not decode.
* total committers: distinct authors among decodable records; keys play no
  part.
* commits per language: per key, the earliest record that decodes with a
  language decides; records without one never claim the key.
* commits per author: per key, the earliest record with a value decides,
  whether or not it decodes; an undecodable first record uses the key up.

"First" is the smallest value of an order column (``seq`` by default; any
orderable column, such as a struct, works).  First-wins is an aggregation
``min(struct(order, payload))`` grouped by key, so Spark combines map-side
before the shuffle and a key that holds a third of all records still leaves
each map task as one row.  Strings compare by UTF-8 bytes throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.operators.records import decoded_field, with_decoded

# log2 of the number of buckets of the HLL sketches behind the estimates.  At
# 2^18 buckets the relative standard error is about 0.2 %, so a 2 % error
# bound lies some ten standard errors away; each sketch stays a fixed size
# (a few hundred KB) however many rows it summarises.
APPROX_LG_K = 18


def _present(log: DataFrame) -> DataFrame:
    return log.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def dedup_by_key(log: DataFrame, order: str = "seq") -> DataFrame:
    """The first record of each non-null key among records with a value.

    Records with a null key or null value never count and never claim a key.
    Returns (seq, key, value) as stored, one row per key.
    """
    return (
        _present(log)
        .groupBy("key")
        .agg(F.min(F.struct(F.col(order).alias("o"), F.col("seq"), F.col("value"))).alias("f"))
        .select(F.col("f.seq").alias("seq"), "key", F.col("f.value").alias("value"))
    )


def total_commits(log: DataFrame) -> DataFrame:
    """One row: the number of distinct non-null keys among records with a value."""
    return _present(log).agg(F.count_distinct("key").cast("bigint").alias("total_commits"))


def decodable_authors(log: DataFrame) -> DataFrame:
    """(seq, author) of every record that decodes with a non-null author."""
    return (
        with_decoded(log)
        .where(F.col("commit.ok") & F.col("commit.author").isNotNull())
        .select("seq", F.col("commit.author").alias("author"))
    )


def total_committers(log: DataFrame) -> DataFrame:
    """One row: the number of distinct authors (as written) of decodable records."""
    return decodable_authors(log).agg(
        F.count_distinct("author").cast("bigint").alias("total_committers")
    )


def commits_per_author(log: DataFrame, order: str = "seq") -> DataFrame:
    """(author, commits): distinct keys whose first record decodes with that author."""
    first = (
        _present(log)
        .transform(with_decoded)
        .groupBy("key")
        .agg(F.min(F.struct(F.col(order).alias("o"), decoded_field("author").alias("author"))).alias("a"))
    )
    return (
        first.where(F.col("a.author").isNotNull())
        .groupBy(F.col("a.author").alias("author"))
        .agg(F.count("*").cast("bigint").alias("commits"))
    )


def commits_per_language(log: DataFrame, order: str = "seq") -> DataFrame:
    """(language, commits): distinct keys by the language of their earliest
    record that decodes with a non-null language."""
    first = (
        with_decoded(log.where(F.col("key").isNotNull()))
        .where(F.col("commit.ok") & F.col("commit.language").isNotNull())
        .groupBy("key")
        .agg(F.min(F.struct(F.col(order).alias("o"), F.col("commit.language").alias("language"))).alias("l"))
    )
    return first.groupBy(F.col("l.language").alias("language")).agg(
        F.count("*").cast("bigint").alias("commits")
    )


def top_committers(per_author: DataFrame, k: int = 5) -> DataFrame:
    """(rank, author, commits) for places 1..min(k, authors).

    More commits first; equal counts go to the author whose UTF-8 bytes sort
    first.  A tie at place k is cut.  Spark runs this as a top-k per task and
    one merge of at most k rows per task, never a full sort.
    """
    ranked = per_author.orderBy(F.desc("commits"), F.asc("author")).limit(k)
    place = Window.orderBy(F.desc("commits"), F.asc("author"))
    return ranked.select(
        F.row_number().over(place).cast("int").alias("rank"), "author", "commits"
    )


def _distinct_estimate(col: str, lg_k: int):
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("double")


def approx_total_commits(log: DataFrame, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Estimated distinct keys among records with a value (HLL sketch).

    Each task folds its keys into a fixed-size sketch, so only sketches are
    shuffled, whatever the number of records; small counts stay exact.
    """
    return _present(log).agg(_distinct_estimate("key", lg_k).alias("total_commits_estimate"))


def approx_total_committers(log: DataFrame, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Estimated distinct authors of decodable records (HLL sketch)."""
    return decodable_authors(log).agg(_distinct_estimate("author", lg_k).alias("total_committers_estimate"))


def approx_commits_per_language(log: DataFrame, order: str = "seq") -> DataFrame:
    """Commits per language as estimates.

    The language of a key is decided by its earliest decodable record with a
    language, which needs the per-key exchange that the exact count uses;
    after it the per-language count is cheap and exact, so the estimate
    returned is the exact count (zero error).
    """
    return commits_per_language(log, order).select(
        "language", F.col("commits").cast("double").alias("commits_estimate")
    )


def approx_top_committers(log: DataFrame, k: int = 5, order: str = "seq") -> DataFrame:
    """The k heaviest committers with estimated counts.

    Authors are attributed per key by first-wins, which needs the per-key
    exchange; the counts after it are exact, so the estimates carry zero
    error and the ranking is the exact one.
    """
    return top_committers(commits_per_author(log, order), k).select(
        "rank", "author", F.col("commits").cast("double").alias("commits_estimate")
    )
