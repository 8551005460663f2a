"""The metrics report: every metric's current line over a whole commit log.

The whole report costs one decode of the log and one shuffle: records are
keyed by (kind, identity) so that first-wins per record key and distinct
authors come out of a single map-side combined aggregation, and a
grouping-sets aggregation over that per-identity table gives every count.
A hot key or a hot author leaves each map task as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions import lines as L
from commitscope.functions.json_codec import evaluated_once
from commitscope.operators import metrics as M
from commitscope.operators.records import decoded_field, with_decoded


def _count_rows(df: DataFrame, log: str, key: str, label, n: str) -> DataFrame:
    return df.where(F.col(n) > 0).select(
        F.lit(log).alias("metric"),
        (F.lit(key) if isinstance(key, str) else key).alias("key"),
        L.count_line(label, F.col(n)).alias("value"),
    )


def language_lines(per_language: DataFrame) -> DataFrame:
    """Metric lines of a (language, commits) table."""
    return per_language.where(F.col("commits") > 0).select(
        F.lit(L.LANGUAGES_LOG).alias("metric"),
        F.col("language").alias("key"),
        L.count_line(F.col("language"), F.col("commits")).alias("value"),
    )


def total_lines(total_commits: DataFrame, total_committers: DataFrame) -> DataFrame:
    """Metric lines of the two totals; a zero total gives no line."""
    return _count_rows(
        total_commits, L.TOTAL_COMMITS_LOG, L.TOTAL_COMMITS_KEY, L.TOTAL_COMMITS_LABEL, "total_commits"
    ).unionByName(
        _count_rows(
            total_committers, L.TOTAL_COMMITTERS_LOG, L.TOTAL_COMMITTERS_KEY,
            L.TOTAL_COMMITTERS_LABEL, "total_committers",
        )
    )


def leaderboard_from_ranked(ranked: DataFrame) -> DataFrame:
    """Fold (rank, author, commits) rows into the one leaderboard line.

    ``ranked`` holds at most k rows, so gathering them is bounded.  No row
    when there is no author.
    """
    entries = F.sort_array(F.collect_list(F.struct("rank", L.leaderboard_entry(F.col("author"), F.col("commits")).alias("e"))))
    return (
        ranked.agg(entries.alias("entries"))
        .where(F.size("entries") > 0)
        .select(
            F.lit(L.TOP_COMMITTERS_LOG).alias("metric"),
            F.lit(L.TOP_COMMITTERS_KEY).alias("key"),
            L.leaderboard_text(F.transform("entries", lambda x: x["e"])).alias("value"),
        )
    )


def report_counts(log: DataFrame, order: str = "seq") -> DataFrame:
    """Every count the report needs, from one decode and one shuffle.

    Each decoded record is counted under two identities: its key (for the
    key-based metrics) and its author (for the committer count).  One
    aggregation by (kind, identity) applies first-wins per key and
    deduplicates authors, combining map-side; one grouping-sets aggregation
    over that per-identity table then yields the totals, the per-author and
    the per-language counts.  Returns (kind, author, language, n, gid).
    """
    decoded = with_decoded(log)
    present = F.col("key").isNotNull() & F.col("value").isNotNull()
    author = decoded_field("author")
    language = F.when(F.col("commit.ok"), F.col("commit.language"))
    ids = F.array(
        F.struct(F.lit("key").alias("kind"), F.when(present, F.col("key")).alias("id")),
        F.struct(F.lit("author").alias("kind"), author.alias("id")),
    )
    rows = (
        decoded.select(F.col(order).alias("o"), author.alias("author"), language.alias("language"),
                       F.explode(ids).alias("r"))
        .where(F.col("r.id").isNotNull())
        .select("o", "author", "language", F.col("r.kind").alias("kind"), F.col("r.id").alias("id"))
    )
    is_key = F.col("kind") == "key"
    per_id = rows.groupBy("kind", "id").agg(
        F.min(F.when(is_key, F.struct(F.col("o"), F.col("author")))).alias("a"),
        F.min(F.when(is_key & F.col("language").isNotNull(), F.struct(F.col("o"), F.col("language")))).alias("l"),
    ).select("kind", F.col("a.author").alias("author"), F.col("l.language").alias("language"))
    counts = per_id.groupingSets(
        [["kind"], ["kind", "author"], ["kind", "language"]], "kind", "author", "language"
    ).agg(F.count("*").cast("bigint").alias("n"), F.grouping_id().alias("gid"))
    # Each line set filters this table differently; the guard keeps those
    # filters above it, so every line set reads the same plan and Spark
    # computes (and shuffles) it once.
    return counts.select(evaluated_once(F.struct(*counts.columns)).alias("c")).select("c.*")


# grouping_id bits, for (kind, author, language): 1 = language rolled up,
# 2 = author rolled up.
_TOTAL, _PER_AUTHOR, _PER_LANGUAGE = 3, 1, 2


def _lines_from_counts(counts: DataFrame, k: int, with_leaderboard: bool) -> DataFrame:
    commits = counts.where((F.col("kind") == "key") & (F.col("gid") == _TOTAL)).select(F.col("n").alias("total_commits"))
    committers = counts.where((F.col("kind") == "author") & (F.col("gid") == _TOTAL)).select(
        F.col("n").alias("total_committers")
    )
    per_language = counts.where(
        (F.col("kind") == "key") & (F.col("gid") == _PER_LANGUAGE) & F.col("language").isNotNull()
    ).select("language", F.col("n").alias("commits"))
    out = total_lines(commits, committers).unionByName(language_lines(per_language))
    if with_leaderboard:
        per_author = counts.where(
            (F.col("kind") == "key") & (F.col("gid") == _PER_AUTHOR) & F.col("author").isNotNull()
        ).select("author", F.col("n").alias("commits"))
        out = out.unionByName(leaderboard_from_ranked(M.top_committers(per_author, k)))
    return out


def metric_lines(log: DataFrame, order: str = "seq") -> DataFrame:
    """Lines of total commits, total committers and commits per language."""
    return _lines_from_counts(report_counts(log, order), 5, with_leaderboard=False)


def leaderboard_line(log: DataFrame, k: int = 5, order: str = "seq") -> DataFrame:
    """The ``top5_committers: a (N), ...`` line of the k heaviest committers."""
    return leaderboard_from_ranked(M.top_committers(M.commits_per_author(log, order), k))


def metrics_report(log: DataFrame, k: int = 5, order: str = "seq") -> DataFrame:
    """All four metrics as (metric, key, value) lines over the whole log.

    The four line sets read one small count table; Spark computes it once
    and reuses its exchange for every line set.
    """
    return _lines_from_counts(report_counts(log, order), k, with_leaderboard=True)
