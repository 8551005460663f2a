"""Strict decoding of commit-log values and account-request lines."""

from __future__ import annotations

import datetime as dt

import brute_force
import pytest
from pyspark.sql import functions as F

from commitscope.operators import accounts as A
from commitscope.operators import records as RC
from commitscope.sources import tables

GOOD = '{"author":"ann","localDateTime":"2024-01-30T12:00:00","sha":"s1","language":"Go","message":"m","repository":"r"}'

# Made-up commit-log values, one per rule of the strict decoder.
COMMIT_CASES = [
    (GOOD, True),
    ('  {\n "author": "ann",\n "sha": "s1"\n}\n', True),  # pretty-printed
    ('{"author":"ann","sha":"s1"} trailing', True),  # text after the object
    ('{"author":"ann","author":"bob"}', True),  # repeated field: last wins
    ('{"author":"ann","message":4242}', True),  # number becomes text
    ('{"author":"ann","message":true}', True),  # boolean becomes text
    ('{"author":"{not an object}"}', True),  # a string that merely starts with a brace
    ("{}", True),
    ('{"author":"ann","dateTime":"2024-01-30T12:00"}', True),  # alias, no seconds
    ('{"author":"ann","localDateTime":"2024-01-30T12:00:00Z"}', True),
    ('{"author":"ann","localDateTime":"2024-01-30T12:00:00.123456789"}', True),
    ('{"author":"ann","localDateTime":null}', True),
    (None, False),
    ("", False),
    ("   ", False),
    ("null", False),
    ('[{"author":"ann"}]', False),
    ("{'author':'ann'}", False),  # single quotes
    ('{"author":"ann","sha":"s', False),  # truncated
    ('{"Author":"ann"}', False),  # wrong case
    ('{"author":"ann","committer":"bob"}', False),  # unknown field
    ('{"author":{"login":"ann"}}', False),  # object in a string field
    ('{"author":{"x":1},"author":"bob"}', False),  # also where a repeated field hides it
    ('{"author":{"x":1,"x":2}}', False),  # also where it repeats a name itself
    ('{"author":"ann","message":[1]}', False),  # array in a string field
    ('{"author":"ann","localDateTime":"bad"}', False),
    ('{"author":"ann","localDateTime":"2024-01-30 12:00:00"}', False),  # space, not T
    ('{"author":"ann","localDateTime":"2024-13-01T00:00:00"}', False),  # month 13
    ('{"author":"ann","localDateTime":"2024-02-30T00:00:00"}', False),  # 30 February
    ('{"author":"ann","localDateTime":"2024-01-30T12:00:60"}', False),  # second 60
    ('{"author":"ann","localDateTime":"2024-01-30T12:00:00\\n"}', False),  # trailing newline
    ('{"author":"ann","message":NaN}', False),
    ('{"author":"ann","message":01}', False),  # leading zero
    ('{"author":"ann","message":"a\tb"}', False),  # raw control character
]


def _log(spark, values):
    return spark.createDataFrame([(i, f"k{i}", v) for i, v in enumerate(values)], "seq long, key string, value string")


def test_commit_decoding_rules(spark):
    log = _log(spark, [v for v, _ in COMMIT_CASES])
    decoded = {r.seq: r for r in RC.decode_commits(log).collect()}
    for i, (value, ok) in enumerate(COMMIT_CASES):
        assert (i in decoded) == ok, value
        assert (brute_force.decode_commit(value) is not None) == ok, value


def test_decoded_values_are_unchanged(spark):
    log = _log(spark, [GOOD, '{"author":"Ann ","language":" go","message":4242,"localDateTime":"2024-01-30T12:00:00.1234567Z"}'])
    rows = {r.seq: r for r in RC.decode_commits(log).collect()}
    assert rows[0].author == "ann" and rows[0].local_date_time == dt.datetime(2024, 1, 30, 12)
    assert rows[1].author == "Ann " and rows[1].language == " go" and rows[1].message == "4242"
    assert rows[1].local_date_time == dt.datetime(2024, 1, 30, 12, 0, 0, 123456)


def test_malformed_records_reasons(spark):
    log = spark.createDataFrame(
        [(1, None, GOOD), (2, "k", None), (3, "k", "{bad"), (4, "k", GOOD)], "seq long, key string, value string"
    )
    got = {r.seq: r.reason for r in RC.malformed_commit_records(log).collect()}
    assert got == {1: "null_key", 2: "null_value", 3: "undecodable"}


def test_authors_and_languages_keep_every_row(spark):
    log = _log(spark, [GOOD, "{bad", None])
    authors = {r.seq: r.author for r in RC.commit_authors(log).collect()}
    languages = {r.seq: r.language for r in RC.commit_languages(log).collect()}
    assert authors == {0: "ann", 1: None, 2: None}
    assert languages == {0: "Go", 1: None, 2: None}


def test_rekey(spark):
    log = _log(spark, [GOOD, "{bad"])
    assert {r.seq: r.key for r in RC.rekey_commits(log, "language").collect()} == {0: "Go", 1: None}
    assert {r.key for r in RC.rekey_commits(log, "const:all").collect()} == {"all"}
    with pytest.raises(ValueError):
        RC.rekey_commits(log, "sha")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_matches_brute_force_on_tables(spark, folder):
    from table_folders import data_dir

    log = tables.commit_log(spark, data_dir(folder))
    rows = log.collect()
    got = {r.seq: tuple(r)[2:] for r in RC.decode_commits(log).collect()}
    want = {}
    for r in rows:
        c = brute_force.decode_commit(r.value)
        if c is not None:
            want[r.seq] = (c["author"], c["local_date_time"], c["sha"], c["language"], c["message"], c["repository"])
    assert got == want


# Made-up request lines, one per decoding rule.
ACCOUNT_CASES = [
    ('{"account":"ann","interval":"1d"}', True),
    ('{"interval": "3d", "account": "bob"}', True),
    ('{"account":"ann"}', True),
    ('{"account":null,"interval":"1d"}', True),
    ('{"account":"ann","interval":3}', True),
    ("{}", True),
    ('  {"account":"ann","interval":"1d"}\t', True),
    ("", False),
    (None, False),
    ('{"account":', False),
    ("{'account':'ann','interval':'1d'}", False),
    ("ann,6h", False),
    ('{"Account":"ann","interval":"1d"}', False),
    ('{"account":"ann","interval":"1d","team":"x"}', False),
    ('{"account":{"login":"ann"},"interval":"1d"}', False),
]


def test_account_decoding_rules(spark):
    lines = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(ACCOUNT_CASES)], "seq long, value string")
    ok = {r.seq for r in A.decode_accounts(lines).collect()}
    bad = {r.seq for r in A.drop_malformed_accounts(lines).collect()}
    for i, (value, expected) in enumerate(ACCOUNT_CASES):
        assert (i in ok) == expected, value
        assert (i in bad) != expected, value
    row = A.decode_accounts(lines.where(F.col("seq") == 4)).first()
    assert row.interval == "3"
