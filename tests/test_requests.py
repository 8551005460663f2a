"""Lookback intervals, cutoffs, rejects and the request/history join."""

from __future__ import annotations

import datetime as dt
import json

import brute_force
import pytest
from table_folders import data_dir
from pyspark.sql import functions as F

from commitscope.operators import accounts as A
from commitscope.operators import ingest as I
from commitscope.operators import records as RC
from commitscope.sources import tables

AS_OF = dt.datetime(2024, 1, 31)


def _lines(spark, intervals):
    rows = [(i, json.dumps({"account": "ann", "interval": v})) for i, v in enumerate(intervals)]
    return spark.createDataFrame(rows, "seq long, value string")


def test_interval_examples(spark):
    lines = _lines(spark, ["12h", "5d", "1w", "1W", "+2d", "-1d", "0h", "007d"])
    got = [r.cutoff for r in A.account_cutoffs(lines, AS_OF).orderBy("seq").collect()]
    assert got == [
        dt.datetime(2024, 1, 30, 12), dt.datetime(2024, 1, 26), dt.datetime(2024, 1, 24),
        dt.datetime(2024, 1, 24), dt.datetime(2024, 1, 29), dt.datetime(2024, 2, 1),
        AS_OF, dt.datetime(2024, 1, 24),
    ]


def test_interval_rejects(spark):
    cases = {
        "one-day": "malformed", "1.5d": "malformed", "1d\n": "malformed", " 3d": "malformed",
        "": "malformed", "٣d": "malformed", "3 d": "malformed", "120m": "unsupported_unit",
        "1dd": "unsupported_unit", "1Y": "unsupported_unit", "2147483648h": "out_of_range",
        "99999999999w": "out_of_range", "2147483647w": "out_of_range",
    }
    lines = _lines(spark, list(cases))
    got = {r.interval: r.reason for r in A.invalid_intervals(lines, AS_OF).collect()}
    assert got == cases
    for interval, reason in cases.items():
        assert brute_force.interval_cutoff(interval)[1] == reason


def test_null_interval_is_malformed(spark):
    lines = spark.createDataFrame([(1, '{"account":"ann"}')], "seq long, value string")
    assert [r.reason for r in A.account_rejects(lines, AS_OF).collect()] == ["malformed"]


def test_fail_fast_stops_the_job(spark):
    lines = _lines(spark, ["1d", "120m"])
    with pytest.raises(Exception):
        A.invalid_intervals(lines, AS_OF, fail_fast=True).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cutoffs_and_rejects_partition_the_lines(spark, folder):
    lines = tables.request_lines(spark, data_dir(folder))
    raw = [tuple(r) for r in lines.collect()]
    ok = {r.seq: (r.account, r.interval, r.cutoff) for r in A.account_cutoffs(lines, AS_OF).collect()}
    rejects = {r.seq: r.reason for r in A.account_rejects(lines, AS_OF).collect()}
    assert ok == {s: (a, i, c) for s, a, i, c in brute_force.account_cutoffs(raw)}
    assert rejects == {s: r for s, r in brute_force.request_reasons(raw).items() if r != "ok"}
    assert set(ok) | set(rejects) == {s for s, _ in raw} and not set(ok) & set(rejects)


def _history(spark, rows):
    return spark.createDataFrame(
        rows,
        "sha string, author_login string, author_date timestamp_ntz, commit_date timestamp_ntz, "
        "message string, repo_name string, repo_full_name string, repo_language string",
    )


def test_cutoff_bound_is_strict_and_requests_repeat(spark):
    cutoff = dt.datetime(2024, 1, 30)
    history = _history(spark, [
        ("a", "Ann", cutoff, cutoff, "m", "r", "o/r", "Go"),
        ("b", "Ann", cutoff + dt.timedelta(seconds=1), cutoff, "m", "r", "o/r", "Go"),
        ("c", None, cutoff + dt.timedelta(days=1), cutoff, "m", "r", "o/r", "Go"),
    ])
    lines = spark.createDataFrame(
        [(1, '{"account":"ann","interval":"1d"}'), (2, '{"account":"ANN","interval":"1d"}')], "seq long, value string"
    )
    got = sorted((r.seq, r.sha) for r in I.recent_commits(lines, history, AS_OF).collect())
    assert got == [(1, "b"), (2, "b")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recent_commits_match_brute_force(spark, folder):
    lines = tables.request_lines(spark, data_dir(folder))
    history = tables.commit_history(spark, data_dir(folder))
    want = sorted(brute_force.recent_commits([tuple(r) for r in lines.collect()], [r.asDict() for r in history.collect()]), key=repr)
    got = sorted((tuple(r) for r in I.recent_commits(lines, history, AS_OF).collect()), key=repr)
    assert got == want


def test_a_hot_login_is_split_over_tasks(spark):
    """With low limits for skew, the join of a login with most of the history is split and loses nothing."""
    history = tables.commit_history(spark, data_dir("sf0.001"))
    hot = history.withColumn("author_login", F.when(F.col("author_login").isNotNull(), "bot")).join(spark.range(30))
    lines = spark.createDataFrame([(1, '{"account":"Bot","interval":"9999w"}')], "seq long, value string")
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        joined = I.recent_commits(lines, hot, AS_OF)
        found = joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(found) == hot.where("author_login is not null").count()


def test_fail_fast_stops_at_an_invalid_interval(spark):
    lines = spark.createDataFrame([(1, '{"account":"a","interval":"3d"}'), (2, '{"account":"a","interval":"soon"}')], "seq long, value string")
    assert A.invalid_intervals(lines, AS_OF).count() == 1
    assert A.invalid_intervals(lines.where("seq = 1"), AS_OF, fail_fast=True).count() == 0
    with pytest.raises(Exception, match="invalid interval"):
        A.invalid_intervals(lines, AS_OF, fail_fast=True).count()


def test_encode_round_trip(spark):
    history = tables.commit_history(spark, data_dir("sf0.001"))
    normalized = I.normalize_commits(history)
    encoded = I.encode_commits(normalized).withColumn("seq", F.monotonically_increasing_id())
    decoded = RC.decode_commits(encoded.select("seq", "key", "value"))
    assert decoded.count() == encoded.count() == normalized.where(F.col("sha").isNotNull()).count()
    back = sorted((tuple(r) for r in decoded.select("author", "local_date_time", "sha", "language", "message", "repository").collect()), key=repr)
    want = sorted((tuple(r) for r in normalized.collect()), key=repr)
    assert back == want


def test_encode_format(spark):
    commits = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 30, 12, 0, 0, 120000), "s", None, 'q"b\\\x01\té', "r")],
        "author string, local_date_time timestamp_ntz, sha string, language string, message string, repository string",
    )
    value = I.encode_commits(commits).first().value
    assert value == (
        '{"author":"a","localDateTime":"2024-01-30T12:00:00.12","sha":"s","language":null,'
        '"message":"q\\"b\\\\\\u0001\\té","repository":"r"}'
    )


def test_localize(spark):
    history = tables.commit_history(spark, data_dir("sf0.001"))
    rows = I.localize_commit_times(history, "Asia/Kolkata").collect()
    assert all(r.local_commit_date - r.commit_date == dt.timedelta(hours=5, minutes=30) for r in rows)
    assert all(r.local_commit_date == r.commit_date for r in I.localize_commit_times(history).collect())


def test_request_outcomes_add_up(spark):
    lines = tables.request_lines(spark, data_dir("sf0.001"))
    history = tables.commit_history(spark, data_dir("sf0.001"))
    outcomes = I.request_outcomes(lines, history, AS_OF).collect()
    assert len(outcomes) == lines.count()
    assert sum(r.commits for r in outcomes) == I.recent_commits(lines, history, AS_OF).count()
    reasons = brute_force.request_reasons([tuple(r) for r in lines.collect()])
    assert {r.seq: r.status for r in outcomes} == reasons


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_account_activity_report_matches_brute_force(spark, folder):
    from collections import Counter

    from commitscope.plans import batch

    lines = [tuple(r) for r in tables.request_lines(spark, data_dir(folder)).collect()]
    hist = [r.asDict() for r in tables.commit_history(spark, data_dir(folder)).collect()]
    by_login = {}
    for h in hist:
        if h["author_login"] is not None:
            by_login.setdefault(h["author_login"].lower(), []).append(h)
    found = []
    for seq, account, _, cutoff in brute_force.account_cutoffs(lines):
        for h in by_login.get((account or "").lower(), []) if account is not None else []:
            if h["author_date"] > cutoff and h["sha"] is not None:
                found.append(((seq, h["author_date"], h["sha"], h["repo_full_name"]), h))
    found.sort(key=lambda x: x[0])
    first_author, first_language, authors = {}, {}, set()
    for _, h in found:
        first_author.setdefault(h["sha"], h["author_login"])
        authors.add(h["author_login"])
        if h["repo_language"] is not None:
            first_language.setdefault(h["sha"], h["repo_language"])
    want = set()
    if first_author:
        want.add(("github-metrics-total-commits", "total-commits-number", f"total_commits: {len(first_author)}"))
        want.add(("github-metrics-total-committers", "total_committers", f"total_committers: {len(authors)}"))
        want.add(("github-metrics-top-committers", "top5-committers", brute_force.leaderboard(dict(Counter(first_author.values())))))
    for language, n in Counter(first_language.values()).items():
        want.add(("github-metrics-languages", language, f"{language}: {n}"))
    assert {tuple(r) for r in batch.account_activity_report(spark, data_dir(folder)).collect()} == want


def test_cutoffs_do_not_depend_on_session_time_zone(spark):
    lines = tables.request_lines(spark, data_dir("sf0.001"))
    history = tables.commit_history(spark, data_dir("sf0.001"))
    utc_cutoffs = sorted(tuple(r) for r in A.account_cutoffs(lines, AS_OF).collect())
    utc_commits = I.recent_commits(lines, history, AS_OF).count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted(tuple(r) for r in A.account_cutoffs(lines, AS_OF).collect()) == utc_cutoffs
        assert I.recent_commits(lines, history, AS_OF).count() == utc_commits
        assert I.recent_commits(lines, history, "2024-01-31T00:00:00").count() == utc_commits
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
