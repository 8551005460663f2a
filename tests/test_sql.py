"""The DataFrame jobs against their plain SQL statements, run on DuckDB."""

from __future__ import annotations

import duckdb
import pytest
from table_folders import data_dir

from commitscope.plans import batch, sql

CASES = [
    (batch.commit_log_source, sql.COMMIT_LOG_SQL),
    (batch.accounts_log_source, sql.REQUEST_LINES_SQL),
    (batch.dedup_by_key, sql.FIRST_RECORD_PER_KEY_SQL),
    (batch.merge_into_commit_table, sql.FIRST_RECORD_PER_KEY_SQL),
    (batch.total_commits, sql.DISTINCT_COMMIT_KEYS_SQL),
    (batch.running_total_commits, sql.RUNNING_DISTINCT_KEYS_SQL),
    (batch.normalize_commits, sql.NORMALIZED_COMMITS_UTC_SQL),
    (batch.localize_commit_times, sql.COMMIT_TIMES_UTC_SQL),
    (batch.committer_retention, sql.COMMITTER_RETENTION_SQL),
    (batch.repository_bus_factor, sql.REPOSITORY_BUS_FACTOR_SQL),
]


def duck(folder: str, statement: str):
    con = duckdb.connect()
    for name in ("commit_records", "request_log", "commit_search"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(statement).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_sql(spark, folder, query, statement):
    path = data_dir(folder)
    got = sorted((tuple(r) for r in query(spark, path).collect()), key=repr)
    want = sorted(duck(path, statement), key=repr)
    assert got == want
