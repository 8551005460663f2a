"""Every batch query over tables without rows."""

from __future__ import annotations

import pytest
from table_folders import data_dir

from commitscope.plans import batch

TOTALS = {"total_commits", "total_committers", "approx_total_commits", "approx_total_committers"}
NO_ROWS = """
decode_commits commit_authors commit_languages rekey_commits malformed_commit_records dedup_by_key commits_per_language commits_per_author
top_committers approx_commits_per_language approx_top_committers metric_lines leaderboard_line metrics_report metric_log_sink
metrics_file_sink running_total_commits running_total_committers running_language_counts running_top_committers metric_update_history
upsert_metric_table merge_into_commit_table accounts_log_source decode_accounts drop_malformed_accounts account_cutoffs invalid_intervals
account_rejects request_outcomes normalize_commits localize_commit_times encode_commits recent_commits commit_log_sink
ingest_recent_commits account_activity_report account_profiles committer_retention repository_bus_factor weekly_language_trends
reconcile_commit_log repair_commit_log daily_log_health fork_families stored_history_commits
""".split()


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("request_log", "commit_search", "commit_records"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", [*NO_ROWS, *sorted(TOTALS)])
def test_empty_tables(spark, empty_tables, name):
    rows = getattr(batch, name)(spark, empty_tables).collect()
    assert [tuple(r) for r in rows] == ([(0,)] if name in TOTALS else [])
