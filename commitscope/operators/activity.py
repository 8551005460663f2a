"""Who commits where and when: profiles, retention, bus factors, trends, and the log against the history.

Shares and streaks come from counts by author, repository, language or day, which
Spark combines before the shuffle.  No window sees more than one row for each
calendar day, month or count, so an author or repository with a large part of the
history costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.intervals import DEFAULT_AS_OF
from commitscope.operators.accounts import account_cutoffs
from commitscope.operators.ingest import commit_fields, reachable_history
from commitscope.operators.metrics import dedup_by_key
from commitscope.operators.records import with_decoded


def requested_history(lines: DataFrame, history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The history rows that answer at least one valid request, each once."""
    requests = account_cutoffs(lines, as_of).where(F.col("account").isNotNull())
    reach = requests.groupBy(F.lower("account").alias("login")).agg(F.min("cutoff").alias("cutoff"))
    return reachable_history(requests, history).join(reach, (F.lower("author_login") == F.col("login")) & (F.col("author_date") > F.col("cutoff")), "left_semi")


def account_profiles(lines: DataFrame, history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each requested account's commits over its longest lookback.

    Columns: author (login as stored), commits (distinct shas), repositories,
    active_days, longest_streak (active days in unbroken succession), main_language
    (most distinct shas, the first by name among equals) and last_commit.
    """
    found = requested_history(lines, history, as_of).select(
        F.col("author_login").alias("author"), "sha", "repo_full_name", "repo_language", "author_date", F.col("author_date").cast("date").alias("day")
    )
    totals = found.groupBy("author").agg(
        F.count_distinct("sha").alias("commits"),
        F.count_distinct("repo_full_name").alias("repositories"),
        F.count_distinct("day").alias("active_days"),
        F.max("author_date").alias("last_commit"),
    )
    # Days in succession are all as far from their place among the author's days.
    place = F.row_number().over(Window.partitionBy("author").orderBy("day"))
    streaks = (
        found.select("author", "day").distinct()
        .withColumn("streak", F.date_sub("day", place))
        .groupBy("author", "streak").agg(F.count("*").alias("days"))
        .groupBy("author").agg(F.max("days").alias("longest_streak"))
    )
    languages = (
        found.where(F.col("repo_language").isNotNull())
        .groupBy("author", "repo_language").agg(F.count_distinct("sha").alias("n"))
        .groupBy("author").agg(F.min(F.struct(-F.col("n"), "repo_language")).getField("repo_language").alias("main_language"))
    )
    return totals.join(streaks, "author").join(languages, "author", "left").select(
        "author", "commits", "repositories", "active_days", "longest_streak", "main_language", "last_commit"
    )


def committer_retention(history: DataFrame) -> DataFrame:
    """(cohort, months_later, committers, retention): who commits again in later months.

    A cohort is the month of a committer's first commit; ``retention`` is the share
    of the cohort that committed in the month.
    """
    months = (
        history.where(F.col("author_login").isNotNull())
        .select("author_login", F.trunc(F.col("author_date").cast("date"), "month").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("author_login")))
    )
    later = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    size = F.max(F.when(F.col("months_later") == 0, F.col("committers"))).over(Window.partitionBy("cohort"))
    return (
        months.groupBy("cohort", later.cast("int").alias("months_later"))
        .agg(F.count("*").alias("committers"))
        .withColumn("retention", F.col("committers") / size)
    )


def repository_bus_factor(history: DataFrame) -> DataFrame:
    """How few people each repository depends on.

    Columns: repo_full_name, commits (distinct shas), committers, bus_factor (the
    fewest committers with at least half of the commits that have an author; 0
    without any), first_commit and last_commit.
    """
    totals = history.groupBy("repo_full_name").agg(
        F.count_distinct("sha").alias("commits"),
        F.count_distinct("author_login").alias("committers"),
        F.min("author_date").alias("first_commit"),
        F.max("author_date").alias("last_commit"),
    )
    # Committers with equally many commits are one row, so few rows are left to walk.
    levels = (
        history.where(F.col("author_login").isNotNull())
        .groupBy("repo_full_name", "author_login").agg(F.count_distinct("sha").alias("n"))
        .groupBy("repo_full_name", "n").agg(F.count("*").alias("people"))
    )
    repo = Window.partitionBy("repo_full_name")
    above = repo.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    done, total = F.coalesce(F.sum(F.col("n") * F.col("people")).over(above), F.lit(0)), F.sum(F.col("n") * F.col("people")).over(repo)
    factors = (
        levels.withColumns({"missing": total - 2 * done, "before": F.coalesce(F.sum("people").over(above), F.lit(0))})
        .where((F.col("missing") > 0) & (F.col("missing") <= 2 * F.col("n") * F.col("people")))
        .select("repo_full_name", (F.col("before") + F.ceil(F.col("missing") / (2 * F.col("n")))).cast("long").alias("bus_factor"))
    )
    return totals.join(factors, "repo_full_name", "left").select(
        "repo_full_name", "commits", "committers", F.coalesce("bus_factor", F.lit(0)).cast("long").alias("bus_factor"), "first_commit", "last_commit"
    )


def weekly_language_trends(log: DataFrame) -> DataFrame:
    """(week, language, commits, share, change) by the Monday of the commits' local dates.

    A key counts by its earliest record that decodes with a language, and only if
    that record has a time.  ``share`` is the part of the week's commits, ``change``
    the difference from the calendar week before.
    """
    first = (
        with_decoded(log.where(F.col("key").isNotNull()))
        .where(F.col("commit.ok") & F.col("commit.language").isNotNull())
        .groupBy("key").agg(F.min(F.struct("seq", "commit.language", "commit.local_date_time")).alias("first"))
    )
    day = F.col("first.local_date_time").cast("date")
    weekly = (
        first.where(day.isNotNull())
        .groupBy(F.date_sub(day, F.weekday(day)).alias("week"), F.col("first.language").alias("language"))
        .agg(F.count("*").alias("commits"))
    )
    before = Window.partitionBy("language").orderBy("week")
    last = F.when(F.lag("week").over(before) == F.date_sub("week", 7), F.lag("commits").over(before))
    totals = weekly.groupBy("week").agg(F.sum("commits").alias("total"))
    return weekly.withColumn("change", F.col("commits") - F.coalesce(last, F.lit(0))).join(totals, "week").select(
        "week", "language", "commits", (F.col("commits") / F.col("total")).alias("share"), "change"
    )


def reconcile_commit_log(log: DataFrame, history: DataFrame) -> DataFrame:
    """(sha, status) of each commit on which log and history disagree.

    ``missing``: it has an author but no record; ``unknown``: a key that the history
    lacks; ``undecodable``: its record cannot be read; ``different``: no history row
    of the sha agrees with the record in all fields.
    """
    fields = ["author", "local_date_time", "sha", "language", "message", "repository"]
    known = commit_fields(history).select(F.struct(*fields).alias("known"))
    records = with_decoded(dedup_by_key(log)).select("key", "commit")
    same = F.col("commit.ok")
    for name in fields:
        same = same & F.col(f"commit.{name}").eqNullSafe(F.col(f"known.{name}"))
    status = (
        F.when(~F.col("in_history"), "unknown")
        .when(~F.col("in_log"), F.when(F.col("authored"), "missing"))
        .when(~F.col("readable"), "undecodable")
        .when(~F.col("same"), "different")
    )
    return (
        known.join(records, F.col("known.sha") == F.col("key"), "full")
        .groupBy(F.coalesce("known.sha", "key").alias("sha"))
        .agg(
            F.bool_or(F.col("known").isNotNull()).alias("in_history"),
            F.bool_or(F.col("key").isNotNull()).alias("in_log"),
            F.bool_or(F.col("known.author").isNotNull()).alias("authored"),
            F.bool_or(F.coalesce("commit.ok", F.lit(False))).alias("readable"),
            F.bool_or(F.coalesce(same, F.lit(False))).alias("same"),
        )
        .select("sha", status.alias("status"))
        .where(F.col("status").isNotNull())
    )
