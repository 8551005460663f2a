"""From account requests to commit-log records.

Each valid request (account, cutoff) is expanded into that account's commits
authored strictly after the cutoff, with no upper bound.  The search service
of the original design (one remote query per request) becomes one inner
equi-join on the lower-cased login with a range predicate on the author
date.  Requests are not deduplicated: a request sent twice, or a commit found
under two repositories, yields its rows twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.intervals import DEFAULT_AS_OF, as_of_literal, local_time_literal
from commitscope.functions.json_codec import encode_commit
from commitscope.functions.times import DEFAULT_ZONE, localize
from commitscope.operators.accounts import account_cutoffs, request_status
from commitscope.sources import layout


def commit_fields(history: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The six commit fields of every history row.

    author (author_login), local_date_time (commit_date as wall-clock time in
    ``zone``), sha, language (repo_language), message, repository (repo_name).
    """
    return history.select(
        F.col("author_login").alias("author"),
        localize(F.col("commit_date"), zone).alias("local_date_time"),
        "sha",
        F.col("repo_language").alias("language"),
        "message",
        F.col("repo_name").alias("repository"),
    )


def normalize_commits(history: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The commit fields (see ``commit_fields``) of every history row with a non-null author."""
    return commit_fields(history.where(F.col("author_login").isNotNull()), zone)


def localize_commit_times(history: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """(sha, repo_full_name, commit_date, local_commit_date) for every row."""
    return history.select(
        "sha", "repo_full_name", "commit_date", localize(F.col("commit_date"), zone).alias("local_commit_date")
    )


def encode_commits(commits: DataFrame) -> DataFrame:
    """(key, value) records from normalised commits: the sha and the commit JSON."""
    return commits.where(F.col("sha").isNotNull()).select(
        F.col("sha").alias("key"),
        encode_commit(
            F.col("author"), F.col("local_date_time"), F.col("sha"),
            F.col("language"), F.col("message"), F.col("repository"),
        ).alias("value"),
    )


def reachable_history(requests: DataFrame, history: DataFrame) -> DataFrame:
    """The history without rows that are too old for every request (account, cutoff).

    The earliest cutoff reaches the scan as a pushed filter.  Of a history stored by
    login (see ``sources.layout``) only the buckets of requested accounts are read, each
    back to its own earliest cutoff.  Reads the requests once to find these.
    """
    asked = requests.where(F.col("account").isNotNull() & F.col("cutoff").isNotNull())
    # One row for each bucket at most.
    reach = dict(asked.groupBy(layout.login_bucket(F.col("account"))).agg(F.min("cutoff")).collect())
    history = history.where(F.col("author_login").isNotNull())
    if not reach:
        return history.limit(0)
    if layout.BUCKET in history.columns:
        history = layout.within_reach(history, reach)
    return history.where(F.col("author_date") > local_time_literal(min(reach.values())))


def recent_commits(
    lines: DataFrame,
    history: DataFrame,
    as_of=DEFAULT_AS_OF,
    zone: str = DEFAULT_ZONE,
    keep_order_columns: bool = False,
    found_at: str | None = None,
) -> DataFrame:
    """Each valid request's commits authored strictly after its cutoff.

    Logins match ignoring case (no trimming; null never matches).  Columns:
    seq (the request's), account, cutoff, sha, author, commit_time (commit
    date in ``zone``), language, message, repository.  With
    ``keep_order_columns`` the history's author_date and repo_full_name are
    kept too (they order one request's commits).  ``found_at`` names a column of the
    lines with the time of the search: commits dated after it aren't there yet.

    History rows older than the earliest cutoff are dropped at the scan.  The rest
    meets the requests in one equi-join on the login: Spark broadcasts the
    requests when they are few, and otherwise splits the partitions of logins with
    very many commits at run time.
    """
    requests = account_cutoffs(lines, as_of, [found_at] if found_at else []).where(F.col("account").isNotNull())
    requests = requests.withColumn("login", F.lower("account"))
    hist = reachable_history(requests, history).withColumn("login", F.lower("author_login"))
    joined = requests.drop("interval").join(hist, "login").where(F.col("author_date") > F.col("cutoff"))
    if found_at:
        joined = joined.where(F.col("commit_date") <= F.col(found_at))
    cols = [
        "seq", "account", "cutoff", "sha",
        F.col("author_login").alias("author"),
        localize(F.col("commit_date"), zone).alias("commit_time"),
        F.col("repo_language").alias("language"),
        "message",
        F.col("repo_name").alias("repository"),
    ]
    if keep_order_columns:
        cols += ["author_date", "repo_full_name"]
    return joined.select(*cols)


def ingest_records(
    lines: DataFrame,
    history: DataFrame,
    as_of=DEFAULT_AS_OF,
    zone: str = DEFAULT_ZONE,
    keep_order_columns: bool = False,
    found_at: str | None = None,
) -> DataFrame:
    """Commit-log records (seq, key, value) answering every valid request.

    ``seq`` is the request's; key is the sha and value the commit JSON with
    localDateTime from the commit time in ``zone``.  Rows without author or
    sha give no record.  ``found_at`` as in ``recent_commits``.
    """
    rc = recent_commits(lines, history, as_of, zone, keep_order_columns=True, found_at=found_at).where(
        F.col("author").isNotNull() & F.col("sha").isNotNull()
    )
    cols = [
        "seq",
        F.col("sha").alias("key"),
        encode_commit(
            F.col("author"), F.col("commit_time"), F.col("sha"),
            F.col("language"), F.col("message"), F.col("repository"),
        ).alias("value"),
    ]
    if keep_order_columns:
        cols += ["author_date", "sha", "repo_full_name"]
    return rc.select(*cols)


def _whole_hours(time: Column, as_of) -> Column:
    """The fewest whole hours before ``as_of`` that lie before ``time``."""
    gap = as_of_literal(as_of) - time
    hours = 24 * F.extract(F.lit("DAY"), gap) + F.extract(F.lit("HOUR"), gap)
    rest = 60 * F.extract(F.lit("MINUTE"), gap) + F.extract(F.lit("SECOND"), gap)
    return (hours + F.when(rest < 0, 0).otherwise(1)).cast("long")


def request_outcomes(lines: DataFrame, history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every request line with its status and the number of recent commits it produced.

    A cutoff is a whole number of hours before ``as_of``, so the commits are counted
    by login and hour and summed up to each requested hour.  Requests and commits
    never meet as pairs.
    """
    requests = request_status(lines, as_of).withColumns(
        {"login": F.when(F.col("status") == "ok", F.lower("account")), "hours": _whole_hours(F.col("cutoff"), as_of) - 1}
    )
    asked = requests.where(F.col("login").isNotNull()).select("login", "hours").distinct()
    found = (
        reachable_history(requests.where("status = 'ok'"), history)
        .select(F.lower("author_login").alias("login"), _whole_hours(F.col("author_date"), as_of).alias("hours"))
        .join(asked.select("login").distinct(), "login", "left_semi")
        .groupBy("login", "hours").agg(F.count("*").alias("n"))
    )
    up_to = Window.partitionBy("login").orderBy("hours").rangeBetween(Window.unboundedPreceding, 0)
    counts = (
        found.withColumn("asked", F.lit(False)).unionByName(asked.withColumns({"n": F.lit(0).cast("long"), "asked": F.lit(True)}))
        .withColumn("n", F.sum("n").over(up_to))
        .where("asked").drop("asked")
    )
    return requests.join(counts, ["login", "hours"], "left").select(
        "seq", "account", "interval", "status", F.coalesce("n", F.lit(0)).cast("bigint").alias("commits")
    )
