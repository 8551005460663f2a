"""Profiles, retention, bus factors, trends and reconciliation, against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import brute_force
import pytest
from table_folders import data_dir

from commitscope.operators import activity, ingest
from commitscope.plans import batch
from commitscope.sources import tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def _history(spark, folder):
    return [r.asDict() for r in tables.commit_history(spark, data_dir(folder)).collect()]


def _cutoffs(spark, folder):
    lines = [tuple(r) for r in tables.request_lines(spark, data_dir(folder)).collect()]
    return [(seq, account.lower(), cutoff) for seq, account, _, cutoff in brute_force.account_cutoffs(lines) if account is not None]


@FOLDERS
def test_account_profiles(spark, folder):
    reach = {}
    for _, login, cutoff in _cutoffs(spark, folder):
        reach[login] = min(cutoff, reach.get(login, cutoff))
    rows = defaultdict(list)
    for h in _history(spark, folder):
        login = h["author_login"]
        if login is not None and login.lower() in reach and h["author_date"] > reach[login.lower()]:
            rows[login].append(h)
    expected = set()
    for author, found in rows.items():
        days = {h["author_date"].date() for h in found}
        streak = max(next(n for n in range(1, len(days) + 2) if d + dt.timedelta(n) not in days) for d in days)
        languages = Counter(language for _, language in {(h["sha"], h["repo_language"]) for h in found} if language is not None)
        main = min(languages, key=lambda x: (-languages[x], x.encode()), default=None)
        expected.add((author, len({h["sha"] for h in found}), len({h["repo_full_name"] for h in found}), len(days), streak, main, max(h["author_date"] for h in found)))
    assert {tuple(r) for r in batch.account_profiles(spark, data_dir(folder)).collect()} == expected


@FOLDERS
def test_request_outcomes_count_each_request(spark, folder):
    dates = defaultdict(list)
    for h in _history(spark, folder):
        if h["author_login"] is not None:
            dates[h["author_login"].lower()].append(h["author_date"])
    expected = {seq: sum(d > cutoff for d in dates[login]) for seq, login, cutoff in _cutoffs(spark, folder)}
    for r in batch.request_outcomes(spark, data_dir(folder)).collect():
        assert r.commits == expected.get(r.seq, 0)


def test_outcomes_around_the_cutoff(spark):
    """Commits exactly on a cutoff don't count, those a microsecond later do; also for cutoffs after ``as_of``."""
    as_of = dt.datetime(2024, 1, 31, 0, 30)
    tick = dt.timedelta(microseconds=1)
    dates = [as_of + dt.timedelta(hours=h) + t for h in (-2, -1, 0, 1, 2) for t in (-tick, 0 * tick, tick)]
    history = spark.createDataFrame([("Ann", d) for d in dates], "author_login string, author_date timestamp_ntz")
    hours = [2, 1, 0, -1, -2, 3, -3]
    lines = spark.createDataFrame([(h, f'{{"account":"ann","interval":"{h}h"}}') for h in hours], "seq long, value string")
    found = {r.seq: r.commits for r in ingest.request_outcomes(lines, history, as_of).collect()}
    assert found == {h: sum(d > as_of - dt.timedelta(hours=h) for d in dates) for h in hours}


def _commits(spark, folder):
    """Decoded commits by seq, and all records, in log order."""
    decoded = {r.seq: r for r in batch.decode_commits(spark, data_dir(folder)).collect()}
    return decoded, sorted(tables.commit_log(spark, data_dir(folder)).collect(), key=lambda r: r.seq)


@FOLDERS
def test_weekly_language_trends(spark, folder):
    decoded, log = _commits(spark, folder)
    first = {}
    for r in log:
        if r.key is not None and r.seq in decoded and decoded[r.seq].language is not None:
            first.setdefault(r.key, decoded[r.seq])
    counts = Counter()
    for c in first.values():
        if c.local_date_time is not None:
            day = c.local_date_time.date()
            counts[day - dt.timedelta(day.weekday()), c.language] += 1
    totals = Counter()
    for (week, _), n in counts.items():
        totals[week] += n
    expected = {(w, lang, n, n / totals[w], n - counts.get((w - dt.timedelta(7), lang), 0)) for (w, lang), n in counts.items()}
    assert {tuple(r) for r in batch.weekly_language_trends(spark, data_dir(folder)).collect()} == expected


@FOLDERS
def test_reconcile_commit_log(spark, folder):
    decoded, log = _commits(spark, folder)
    first = {}
    for r in log:
        if r.key is not None and r.value is not None:
            first.setdefault(r.key, r.seq)
    known = defaultdict(set)
    for h in _history(spark, folder):
        known[h["sha"]].add((h["author_login"], h["commit_date"], h["sha"], h["repo_language"], h["message"], h["repo_name"]))
    expected = {(sha, "missing") for sha, rows in known.items() if sha not in first and any(r[0] is not None for r in rows)}
    for key, seq in first.items():
        if key not in known:
            expected.add((key, "unknown"))
        elif seq not in decoded:
            expected.add((key, "undecodable"))
        elif tuple(decoded[seq])[2:] not in known[key]:
            expected.add((key, "different"))
    found = [tuple(r) for r in batch.reconcile_commit_log(spark, data_dir(folder)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_a_record_that_agrees_is_not_listed(spark):
    history = tables.commit_history(spark, data_dir("sf0.001"))
    log = ingest.encode_commits(ingest.commit_fields(history)).selectExpr("monotonically_increasing_id() as seq", "key", "value")
    assert activity.reconcile_commit_log(log, history).count() == 0


def test_bus_factor_example(spark):
    """Authors with 5, 3, 2 and 2 commits: the first two have more than half."""
    made = [(f"{a}{i}", a, dt.datetime(2024, 1, 1)) for a, n in zip("abcd", (5, 3, 2, 2)) for i in range(n)]
    history = spark.createDataFrame([(*m, "o/r") for m in made], "sha string, author_login string, author_date timestamp_ntz, repo_full_name string")
    assert activity.repository_bus_factor(history).first().bus_factor == 2
