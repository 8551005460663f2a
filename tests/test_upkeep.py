"""Repair, health, record keys and forks against plain loops over the small tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import brute_force
import pytest
from table_folders import data_dir

from commitscope.operators import activity, upkeep
from commitscope.plans import batch
from commitscope.sources import tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_fork_families(spark, folder):
    commits, homes = defaultdict(set), defaultdict(set)
    for r in tables.commit_history(spark, data_dir(folder)).collect():
        commits[r.repo_full_name].add(r.sha)
        homes[r.sha].add(r.repo_full_name)
    family = {}
    for repo in sorted(commits, key=lambda name: name.encode()):
        todo = [repo]
        while todo:
            at = todo.pop()
            if at not in family:
                family[at] = repo
                todo += {other for sha in commits[at] for other in homes[sha]}
    sizes = Counter(family.values())
    expected = {(r, f, sizes[f], len(commits[r]), sum(len(homes[s]) == 1 for s in commits[r])) for r, f in family.items()}
    assert {tuple(r) for r in batch.fork_families(spark, data_dir(folder)).collect()} == expected


def test_families_over_a_long_chain(spark):
    """A made-up chain of forks in mixed order of names, each sharing one commit with the next."""
    names = [f"o/r{i * 37 % 101:03}" for i in range(101)]
    rows = [(f"s{i}", name) for i in range(100) for name in names[i : i + 2]]
    found = upkeep.fork_families(spark.createDataFrame(rows, "sha string, repo_full_name string")).collect()
    assert {(r.family, r.repositories, r.own_commits) for r in found} == {("o/r000", 101, 0)} and len(found) == 101


@FOLDERS
def test_daily_health(spark, folder):
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/commit_records.parquet").select("seq", "key", "value", "sent_at").collect())
    days, seen = defaultdict(lambda: [0, 0, 0, []]), set()
    for _, key, value, sent_at in rows:
        day = days[sent_at.date()]
        commit = brute_force.decode_commit(value)
        day[0] += 1
        day[1] += key is not None and key in seen
        day[2] += key is None or not commit
        if commit and commit["local_date_time"]:
            day[3].append((sent_at - commit["local_date_time"]).total_seconds())
        seen.add(key)

    def at(delays, percent):
        return sorted(delays)[math.ceil(percent * len(delays) / 100) - 1] if delays else None

    found = {tuple(r) for r in batch.daily_log_health(spark, data_dir(folder)).collect()}
    assert found == {(day, n, again, bad, at(delays, 50), at(delays, 95)) for day, (n, again, bad, delays) in days.items()}


@FOLDERS
def test_repaired_log_agrees_with_the_history(spark, folder):
    log, history = tables.commit_log(spark, data_dir(folder)), tables.commit_history(spark, data_dir(folder))
    repaired = batch.repair_commit_log(spark, data_dir(folder)).selectExpr("row_number() over (order by key) seq", "key", "value", "action").persist()
    actions = Counter(r.action for r in repaired.collect())
    status = {r.sha: r.status for r in activity.reconcile_commit_log(log, history).collect()}
    old = {key: value for _, key, value in brute_force.dedup_by_key([tuple(r) for r in log.collect()])}
    authored = {r.sha for r in history.where("author_login is not null").collect()}
    rows = {r.key: r for r in repaired.collect()}
    assert rows.keys() == old.keys() | authored and sum(actions.values()) == len(rows)
    for key, r in rows.items():
        bad = status.get(key) in ("undecodable", "different") and key in authored
        assert r.action == ("added" if status.get(key) == "missing" else "replaced" if bad else "kept")
        assert r.action != "kept" or r.value == old[key]
    left = {r.sha: r.status for r in activity.reconcile_commit_log(repaired, history).collect()}
    assert "missing" not in left.values() and not [s for s, x in left.items() if x in ("undecodable", "different") and s in authored]
    assert Counter(r.action for r in upkeep.repair_commit_log(repaired, history).collect()) == {"kept": len(rows)}


def test_key_distribution(spark):
    assert upkeep.key_hash(b"foobar") - (1 << 32) == -790332482
    folder = data_dir("odd")
    commits = [c for r in tables.commit_log(spark, folder).collect() if (c := brute_force.decode_commit(r.value))]
    expected = set()
    for name in upkeep.KEY_FIELDS:
        counts = Counter(c[name] for c in commits if c[name] is not None)
        for i in range(3):
            own = [n for key, n in counts.items() if (upkeep.key_hash(key.encode()) & 0x7FFFFFFF) % 3 == i]
            expected.add((name, i, sum(own), len(own), max(own, default=0)))
    assert {tuple(r) for r in batch.key_distribution(spark, folder).collect()} == expected
    assert (upkeep.key_hash(b"Go") & 0x7FFFFFFF) % 3 == 1
