"""The four metrics, the report lines and the running (per-record) values."""

from __future__ import annotations

import brute_force
import pytest
from pyspark.sql import functions as F
from table_folders import data_dir

from commitscope.operators import metrics as M
from commitscope.operators import running as R
from commitscope.plans import history as H
from commitscope.plans import report as RP
from commitscope.sources import tables


def commit(author, language, sha="s", time="2024-01-30T12:00:00"):
    lang = "null" if language is None else f'"{language}"'
    return (
        f'{{"author":"{author}","localDateTime":"{time}","sha":"{sha}",'
        f'"language":{lang},"message":"m","repository":"r"}}'
    )


def log_of(spark, records):
    rows = [(i + 1, k, v) for i, (k, v) in enumerate(records)]
    return spark.createDataFrame(rows, "seq long, key string, value string")


def history_values(log):
    return [(r.metric, r.value) for r in H.metric_update_history(log).orderBy("seq", "metric").collect()]


def by_metric(updates, metric):
    return [v for m, v in updates if m == metric]


def test_per_record_sequences(spark):
    # Arrival-ordered (sha, author, language) inputs and the complete output of each metric.
    r4 = history_values(log_of(spark, [("sha1", commit("author", "java")), ("sha2", commit("author", "java"))]))
    assert by_metric(r4, "github-metrics-total-commits") == ["total_commits: 1", "total_commits: 2"]
    r5 = history_values(log_of(spark, [("sha1", commit("author1", "java")), ("sha2", commit("author2", "java"))]))
    assert by_metric(r5, "github-metrics-total-committers") == ["total_committers: 1", "total_committers: 2"]
    r6 = history_values(log_of(spark, [
        ("sha1", commit("author1", "java")), ("sha2", commit("author2", "python")), ("sha3", commit("author2", "java")),
    ]))
    assert by_metric(r6, "github-metrics-languages") == ["java: 1", "python: 1", "java: 2"]
    r7 = history_values(log_of(spark, [
        ("sha1", commit("author1", "java")), ("sha2", commit("author1", "java")), ("sha3", commit("author2", "java")),
    ]))
    assert by_metric(r7, "github-metrics-top-committers") == [
        "top5_committers: author1 (1)", "top5_committers: author1 (2)", "top5_committers: author1 (2), author2 (1)",
    ]
    r8 = history_values(log_of(spark, [("sha", commit("author", "java")), ("sha", commit("author", "java"))]))
    assert r8 == [
        ("github-metrics-languages", "java: 1"),
        ("github-metrics-top-committers", "top5_committers: author (1)"),
        ("github-metrics-total-commits", "total_commits: 1"),
        ("github-metrics-total-committers", "total_committers: 1"),
    ]


def report(spark, records):
    return {(r.metric, r.key): r.value for r in RP.metrics_report(log_of(spark, records)).collect()}


def test_edge_cases(spark):
    # E1: one author, thirty shas.
    e1 = report(spark, [(f"s{i}", commit("a", "Go")) for i in range(30)])
    assert e1[("github-metrics-total-committers", "total_committers")] == "total_committers: 1"
    assert e1[("github-metrics-top-committers", "top5-committers")] == "top5_committers: a (30)"
    # E2: seven authors with one commit each; ties go to the smaller name.
    e2 = report(spark, [(f"s{c}", commit(c, "Go")) for c in "gfedcba"])
    assert e2[("github-metrics-top-committers", "top5-committers")] == (
        "top5_committers: a (1), b (1), c (1), d (1), e (1)"
    )
    # E3: a null language, then Go, under one key.
    e3 = report(spark, [("k", commit("a", None)), ("k", commit("a", "Go"))])
    assert e3[("github-metrics-languages", "Go")] == "Go: 1"
    assert e3[("github-metrics-total-commits", "total-commits-number")] == "total_commits: 1"
    # E4: malformed, then valid, under one key: the key is used up for the leaderboard.
    e4 = report(spark, [("k", '{"author":'), ("k", commit("a", "Go"))])
    assert e4[("github-metrics-total-commits", "total-commits-number")] == "total_commits: 1"
    assert e4[("github-metrics-total-committers", "total_committers")] == "total_committers: 1"
    assert e4[("github-metrics-languages", "Go")] == "Go: 1"
    assert ("github-metrics-top-committers", "top5-committers") not in e4
    # E5: one key reused with another author and language.
    e5 = report(spark, [("k", commit("a", "Java")), ("k", commit("b", "Go"))])
    assert e5[("github-metrics-total-committers", "total_committers")] == "total_committers: 2"
    assert e5[("github-metrics-languages", "Java")] == "Java: 1" and ("github-metrics-languages", "Go") not in e5
    assert e5[("github-metrics-top-committers", "top5-committers")] == "top5_committers: a (1)"
    # E6: a bad time makes the record undecodable.
    e6 = report(spark, [("k", commit("a", "Go", time="bad"))])
    assert e6 == {("github-metrics-total-commits", "total-commits-number"): "total_commits: 1"}


def test_empty_log(spark):
    log = log_of(spark, [])
    assert M.total_commits(log).first().total_commits == 0
    assert M.total_committers(log).first().total_committers == 0
    assert M.approx_total_commits(log).first().total_commits_estimate == 0.0
    assert RP.metrics_report(log).count() == 0
    assert M.top_committers(M.commits_per_author(log)).count() == 0
    assert H.metric_update_history(log).count() == 0


def test_top_k_ties_and_bytes(spark):
    per_author = spark.createDataFrame(
        [("user_4", 3), ("user_10", 3), ("Zed", 3), ("ann", 3), ("bob", 3), ("cat", 2)], "author string, commits long"
    )
    got = [(r.rank, r.author) for r in M.top_committers(per_author, 5).collect()]
    assert got == [(1, "Zed"), (2, "ann"), (3, "bob"), (4, "user_10"), (5, "user_4")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_metrics_match_brute_force(spark, folder):
    log = tables.commit_log(spark, data_dir(folder))
    rows = [tuple(r) for r in log.collect()]
    assert M.total_commits(log).first()[0] == brute_force.total_commits(rows)
    assert M.total_committers(log).first()[0] == brute_force.total_committers(rows)
    assert {r.language: r.commits for r in M.commits_per_language(log).collect()} == brute_force.commits_per_language(rows)
    per_author = brute_force.commits_per_author(rows)
    assert {r.author: r.commits for r in M.commits_per_author(log).collect()} == per_author
    assert [tuple(r) for r in M.top_committers(M.commits_per_author(log)).collect()] == brute_force.top_committers(per_author)
    assert sorted(tuple(r) for r in M.dedup_by_key(log).collect()) == sorted(brute_force.dedup_by_key(rows))
    assert {tuple(r) for r in RP.metrics_report(log).collect()} == brute_force.metrics_report(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimates_within_two_percent(spark, folder):
    log = tables.commit_log(spark, data_dir(folder))
    rows = [tuple(r) for r in log.collect()]
    est = M.approx_total_commits(log).first()[0]
    assert abs(est - brute_force.total_commits(rows)) <= 0.02 * brute_force.total_commits(rows)
    est = M.approx_total_committers(log).first()[0]
    assert abs(est - brute_force.total_committers(rows)) <= 0.02 * brute_force.total_committers(rows)
    per_language = brute_force.commits_per_language(rows)
    got = {r.language: r.commits_estimate for r in M.approx_commits_per_language(log).collect()}
    assert set(got) == set(per_language)
    assert all(abs(got[k] - v) <= 0.02 * v for k, v in per_language.items())


def test_running_history_matches_brute_force(spark):
    log = tables.commit_log(spark, data_dir("odd"))
    rows = [tuple(r) for r in log.collect()]
    got = sorted(tuple(r) for r in H.metric_update_history(log).collect())
    assert got == sorted(brute_force.running_updates(rows))


def test_running_leaderboard_across_many_buckets(spark):
    # Narrow buckets force many seeded replays; the result must not change.
    log = tables.commit_log(spark, data_dir("sf0.001"))
    rows = [tuple(r) for r in log.collect()]
    want = sorted((s, v) for s, m, _, v in brute_force.running_updates(rows) if m == "github-metrics-top-committers")
    wide = sorted(tuple(r) for r in R.running_top_committers(log).collect())
    narrow = sorted(tuple(r) for r in R.running_top_committers(log, min_width=7).collect())
    two_level = sorted(tuple(r) for r in R.running_top_committers(log, min_width=3, max_width=3, seed_group=4).collect())
    assert wide == want
    assert narrow == want
    assert two_level == want
    counts = sorted(tuple(r) for r in R.running_language_counts(log, min_width=5).collect())
    assert counts == sorted(tuple(r) for r in R.running_language_counts(log).collect())


def test_running_values_keep_large_positions(spark):
    """Log positions beyond 2 ** 53, which floats can't hold, in many buckets."""
    log = tables.commit_log(spark, data_dir("odd")).withColumn("seq", F.col("seq") + (1 << 55))
    expected = brute_force.running_updates([tuple(r) for r in log.collect()])

    def of(metric):
        return sorted((seq, value) for seq, m, _, value in expected if m == f"github-metrics-{metric}")

    assert sorted(tuple(r) for r in R.running_top_committers(log, min_width=7, max_width=7).collect()) == of("top-committers")
    assert sorted((r.seq, f"total_committers: {r.total_committers}") for r in R.running_total_committers(log).collect()) == of("total-committers")
    assert sorted((r.seq, f"{r.language}: {r.commits}") for r in R.running_language_counts(log).collect()) == of("languages")


def test_lines_and_estimates_have_the_right_values(spark):
    log = tables.commit_log(spark, data_dir("odd"))
    rows = [tuple(r) for r in log.collect()]
    report = brute_force.metrics_report(rows)
    board = {line for line in report if line[0] == "github-metrics-top-committers"}
    assert {tuple(r) for r in RP.leaderboard_line(log).collect()} == board
    assert {tuple(r) for r in RP.metric_lines(log).collect()} == report - board
    counts = sorted(brute_force.commits_per_author(rows).items(), key=lambda x: (-x[1], x[0].encode()))
    assert [tuple(r) for r in M.approx_top_committers(log).orderBy("rank").collect()] == [(i, a, float(n)) for i, (a, n) in enumerate(counts[:5], 1)]


@pytest.mark.parametrize("partitions", [1, 13])
def test_results_ignore_partitioning(spark, partitions):
    log = tables.commit_log(spark, data_dir("odd"))
    base = {tuple(r) for r in RP.metrics_report(log).collect()}
    assert {tuple(r) for r in RP.metrics_report(log.repartition(partitions)).collect()} == base
    running = sorted(tuple(r) for r in R.running_total_commits(log).collect())
    assert sorted(tuple(r) for r in R.running_total_commits(log.repartition(partitions)).collect()) == running


def test_author_projection_still_checks_the_time(spark):
    # Only the author is selected, yet a record with an impossible time must not count.
    log = log_of(spark, [("k1", commit("ann", "Go", time="2024-02-30T00:00:00")), ("k2", commit("bob", "Go"))])
    from commitscope.operators import records as RC

    assert {r.author for r in RC.commit_authors(log).collect()} == {None, "bob"}
    assert M.total_committers(log).first()[0] == 1


def test_hot_key_and_hot_author(spark):
    # Made-up log: one key carries a third of the records, one author a third
    # of the commits, with null values and undecodable records mixed in.
    records = []
    for i in range(300):
        if i % 3 == 0:
            records.append(("hot", commit(f"user{i % 7}", "Go" if i % 2 else None)))
        elif i % 3 == 1:
            records.append((f"k{i}", commit("bot", "Rust")))
        elif i % 29 == 0:
            records.append((f"k{i}", None if i % 2 else "{bad"))
        else:
            records.append((f"k{i}", commit(f"user{i % 11}", "Java")))
    log = log_of(spark, records)
    rows = [tuple(r) for r in log.collect()]
    assert {tuple(r) for r in RP.metrics_report(log).collect()} == brute_force.metrics_report(rows)
    runs = R.running_from_firsts(R.identity_firsts(log), R.seq_buckets(log, min_width=5, max_width=5), 5)
    leaders = sorted(tuple(r) for r in runs["leaders"].collect())
    want = sorted((s, v) for s, m, _, v in brute_force.running_updates(rows) if m == "github-metrics-top-committers")
    assert leaders == want
    commits = sorted((r.seq, r.total_commits) for r in runs["commits"].collect())
    assert [n for _, n in commits] == list(range(1, len(commits) + 1))


def test_only_events_that_reach_the_last_place_are_replayed(spark, monkeypatch):
    """A new author's first commit can't change a full leaderboard, so Python never sees it."""
    replay_bucket = R._replay_bucket

    def checked(k):
        replay = replay_bucket(k)

        def checked_replay(pdf):
            places = pdf[pdf["_seed"]]["n"]
            events = pdf[~pdf["_seed"]]["n"]
            assert len(places) < k or (events >= places.min()).all()
            return replay(pdf)

        return checked_replay

    monkeypatch.setattr(R, "_replay_bucket", checked)
    events = [(i, f"a{i % 2}", i // 2 + 1) for i in range(8)] + [(i, f"new{i}", 1) for i in range(8, 16)] + [(16, "a1", 5)]
    rows = spark.createDataFrame(events, "seq long, author string, n long")
    buckets = R.buckets_between(F.lit(0), F.lit(16), min_width=8, max_width=8)
    lines = [row.line.removeprefix("top5_committers: ") for row in R.leaderboard_lines(rows, buckets, k=2).orderBy("seq").collect()]
    assert lines[:3] == ["a0 (1)", "a0 (1), a1 (1)", "a0 (2), a1 (1)"]
    assert lines[7:] == ["a0 (4), a1 (4)"] * 9 + ["a1 (5), a0 (4)"]
