"""Batch queries over a folder of input tables.

Every function takes a SparkSession and the folder that holds
``request_log.parquet``, ``commit_search.parquet`` and
``commit_records.parquet``, and returns a DataFrame.  Queries whose job
writes outputs (quarantines, logs, the metrics folder) write them into a new
folder under the session's checkpoint root and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope import schemas
from commitscope.functions.intervals import DEFAULT_AS_OF
from commitscope.functions.times import DEFAULT_ZONE
from commitscope.operators import merge
from commitscope.operators import accounts as A
from commitscope.operators import activity, upkeep
from commitscope.operators import ingest as I
from commitscope.operators import metrics as M
from commitscope.operators import records as RC
from commitscope.operators import running as RN
from commitscope.plans import history as H
from commitscope.plans import jobs as J
from commitscope.plans import report as RP
from commitscope.session import new_work_dir
from commitscope.sources import layout, sinks, tables

# ------------------------------------------------------------ the commit log


def commit_log_source(spark: SparkSession, folder: str) -> DataFrame:
    """The commit log from its earliest record: (seq, key, value) as stored."""
    return tables.commit_log(spark, folder)


def decode_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Commit-log records whose value decodes strictly, as typed commits."""
    return RC.decode_commits(tables.commit_log(spark, folder))


def commit_authors(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, key, author) of every record; null author when it cannot be decoded."""
    return RC.commit_authors(tables.commit_log(spark, folder))


def commit_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, key, language) of every record; null language when it cannot be decoded."""
    return RC.commit_languages(tables.commit_log(spark, folder))


def rekey_commits(spark: SparkSession, folder: str, by: str = "author") -> DataFrame:
    """Records re-keyed by author (default), language or ``const:TEXT``."""
    return RC.rekey_commits(tables.commit_log(spark, folder), by)


def malformed_commit_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of records with no key, no value or an undecodable value."""
    path = new_work_dir(spark, "malformed_commit_records")
    return J.malformed_records(tables.commit_log(spark, folder), path)


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first record of each key in log order."""
    return M.dedup_by_key(tables.commit_log(spark, folder))


def total_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct commits (record keys) of the commit log."""
    return M.total_commits(tables.commit_log(spark, folder))


def total_committers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors of decodable records."""
    return M.total_committers(tables.commit_log(spark, folder))


def commits_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct commits per repository language."""
    return M.commits_per_language(tables.commit_log(spark, folder))


def commits_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct commits per author; each key's first record decides its author."""
    return M.commits_per_author(tables.commit_log(spark, folder))


def top_committers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k authors with the most commits."""
    return M.top_committers(M.commits_per_author(tables.commit_log(spark, folder)), k)


def approx_total_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct commits (HLL sketch, well inside 2 %)."""
    return M.approx_total_commits(tables.commit_log(spark, folder))


def approx_total_committers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors (HLL sketch, well inside 2 %)."""
    return M.approx_total_committers(tables.commit_log(spark, folder))


def approx_commits_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Commits per language as estimates."""
    return M.approx_commits_per_language(tables.commit_log(spark, folder))


def approx_top_committers(spark: SparkSession, folder: str) -> DataFrame:
    """The five heaviest committers with estimated counts."""
    return M.approx_top_committers(tables.commit_log(spark, folder))


# ------------------------------------------------------------ metric lines


def metric_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the commit, committer and per-language counts."""
    return RP.metric_lines(tables.commit_log(spark, folder))


def leaderboard_line(spark: SparkSession, folder: str) -> DataFrame:
    """The single top-five leaderboard line."""
    return RP.leaderboard_line(tables.commit_log(spark, folder))


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole metrics job: compute the four metrics and publish their lines to
    the metric logs and the metrics folder; a rerun replaces its output."""
    out = J.MetricsOutput(new_work_dir(spark, "metrics_report"))
    return J.run_metrics(spark, tables.commit_log(spark, folder), out)


def metric_log_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report to one log per metric; publishing the same batch a
    second time keeps one copy.  Returns the lines read back from the logs."""
    root = new_work_dir(spark, "metric_log_sink")
    staged = f"{root}/report"
    RP.metrics_report(tables.commit_log(spark, folder)).write.parquet(staged)
    report = spark.read.schema(schemas.REPORT).parquet(staged)
    sinks.write_metric_logs(report, f"{root}/logs", batch_id=0)
    sinks.write_metric_logs(report, f"{root}/logs", batch_id=0)
    return sinks.read_metric_logs(spark, f"{root}/logs").select("metric", "key", "value")


def metrics_file_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report's values as plain text lines; returns the lines written."""
    out = J.MetricsOutput(new_work_dir(spark, "metrics_file"))
    J.run_metrics(spark, tables.commit_log(spark, folder), out)
    return sinks.read_metrics_file(spark, out.metrics_file)


# --------------------------------------------------------- running values


def running_total_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of distinct commits at each newly seen key."""
    return RN.running_total_commits(tables.commit_log(spark, folder))


def running_total_committers(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of distinct authors where each author first appears."""
    return RN.running_total_committers(tables.commit_log(spark, folder))


def running_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """New count of the language of each accepted commit."""
    return RN.running_language_counts(tables.commit_log(spark, folder))


def running_top_committers(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard line after every accepted commit."""
    return RN.running_top_committers(tables.commit_log(spark, folder))


def metric_update_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every per-record update of the four metrics, in log order."""
    return H.metric_update_history(tables.commit_log(spark, folder))


def upsert_metric_table(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """Merge the per-record updates, in seq-ordered batches, into a table keyed
    by (metric, key) holding each metric's latest value."""
    root = new_work_dir(spark, "upsert_metric_table")
    updates_path = f"{root}/updates"
    H.metric_update_history(tables.commit_log(spark, folder)).write.parquet(updates_path)
    updates = spark.read.parquet(updates_path)
    batches = H.seq_batches(spark, updates, n_batches)
    return H.merge_batches(spark, batches, f"{root}/table", H.upsert_latest, schemas.REPORT, ["metric", "key"])


def merge_into_commit_table(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """Merge seq-ordered batches of the log into a table keyed by record key,
    inserting only keys not yet present."""
    root = new_work_dir(spark, "merge_into_commit_table")
    log = tables.commit_log(spark, folder)
    batches = H.seq_batches(spark, log, n_batches)
    return H.merge_batches(spark, batches, f"{root}/table", H.merge_new_keys, schemas.ENVELOPE)


# ------------------------------------------------ committers and repositories


def account_profiles(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What each requested account did over its lookback."""
    return activity.account_profiles(tables.request_lines(spark, folder), tables.commit_history(spark, folder), as_of)


def committer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of those who started in a month commit again later."""
    return activity.committer_retention(tables.commit_history(spark, folder))


def repository_bus_factor(spark: SparkSession, folder: str) -> DataFrame:
    """How few people each repository depends on."""
    return activity.repository_bus_factor(tables.commit_history(spark, folder))


def weekly_language_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Commits by language and week, with their share and change."""
    return activity.weekly_language_trends(tables.commit_log(spark, folder))


def reconcile_commit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Commits on which the commit log and the history disagree."""
    return activity.reconcile_commit_log(tables.commit_log(spark, folder), tables.commit_history(spark, folder))


# -------------------------------------------------------- account requests


def accounts_log_source(spark: SparkSession, folder: str) -> DataFrame:
    """The account-request log from its earliest record: (seq, value)."""
    return tables.request_lines(spark, folder)


def decode_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests (seq, account, interval) of every line that decodes strictly."""
    return A.decode_accounts(tables.request_lines(spark, folder))


def drop_malformed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the request lines that do not decode."""
    path = new_work_dir(spark, "account_quarantine")
    return J.write_quarantine(A.drop_malformed_accounts(tables.request_lines(spark, folder)), path)


def account_cutoffs(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Valid requests with their cutoff time."""
    return A.account_cutoffs(tables.request_lines(spark, folder), as_of)


def invalid_intervals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fail_fast: bool = False) -> DataFrame:
    """Decoded requests rejected for their interval, with the reason; with ``fail_fast`` the first one is an error."""
    path = new_work_dir(spark, "interval_rejects")
    return J.write_quarantine(A.invalid_intervals(tables.request_lines(spark, folder), as_of, fail_fast), path)


def account_rejects(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One quarantine of every line that yields no valid request, with the reason."""
    path = new_work_dir(spark, "account_rejects")
    return J.write_quarantine(A.account_rejects(tables.request_lines(spark, folder), as_of), path)


def request_outcomes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every request line with its status and the commits it produced; no ``zone`` changes their number."""
    return I.request_outcomes(tables.request_lines(spark, folder), tables.commit_history(spark, folder), as_of)


# ---------------------------------------------------------- commit history


def normalize_commits(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """History rows projected to the six commit fields."""
    return I.normalize_commits(tables.commit_history(spark, folder), zone)


def localize_commit_times(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Commit dates converted from UTC to wall-clock time in ``zone``."""
    return I.localize_commit_times(tables.commit_history(spark, folder), zone)


def encode_commits(spark: SparkSession, folder: str) -> DataFrame:
    """History rows as commit-log records (sha, commit JSON)."""
    return I.encode_commits(I.normalize_commits(tables.commit_history(spark, folder)))


def recent_commits(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each valid request's commits authored after its cutoff."""
    return I.recent_commits(
        tables.request_lines(spark, folder), tables.commit_history(spark, folder), as_of, zone
    )


def stored_history_commits(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Store the history by login and month, then answer each request from its part of it; rows as ``recent_commits``."""
    root = new_work_dir(spark, "history")
    layout.add_history(tables.commit_history(spark, folder), root)
    return I.recent_commits(tables.request_lines(spark, folder), layout.open_history(spark, root), as_of, zone)


def commit_log_sink(spark: SparkSession, folder: str, n_batches: int = 3) -> DataFrame:
    """Append the encoded history to a commit-log folder in batches, retrying
    one batch; returns the stored records (seq, key, value)."""
    log_dir = new_work_dir(spark, "commit_log")
    encoded = f"{log_dir}/encoded"
    I.encode_commits(I.normalize_commits(tables.commit_history(spark, folder))).write.parquet(encoded)
    records = spark.read.schema("key string, value string").parquet(encoded)
    part = F.pmod(F.xxhash64("key", "value"), F.lit(n_batches))
    for b in range(n_batches):
        sinks.append_commit_log(spark, records.where(part == b), log_dir, b)
    # A retried batch replaces its first copy.
    sinks.append_commit_log(spark, records.where(part == n_batches - 1), log_dir, n_batches - 1)
    return sinks.read_commit_log(spark, log_dir)


def ingest_recent_commits(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Whole request job: request lines to commit-log records, appended to the log."""
    root = new_work_dir(spark, "ingest")
    lines = tables.request_lines(spark, folder)
    return J.run_ingest(spark, lines, tables.commit_history(spark, folder), root, 0, as_of, zone)


def account_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: requests to recent commits to the commit log to the four metrics."""
    root = new_work_dir(spark, "account_activity")
    lines = tables.request_lines(spark, folder)
    J.run_ingest(spark, lines, tables.commit_history(spark, folder), root, 0)
    log = sinks.read_commit_log(spark, f"{root}/commit_log")
    return J.run_metrics(spark, log, J.MetricsOutput(f"{root}/out"))


def merge_log_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The partitioned commit log merged into one log, written as (seq, key, value) for the metrics.

    Returns the merged order with each record's partition and offset.
    """
    root = new_work_dir(spark, "merged_log")
    merged = merge.merge_log_partitions(spark.read.schema(schemas.COMMIT_PARTITIONS).parquet(tables.table_path(folder, "commit_partitions")))
    merged.select("seq", "key", "value").write.parquet(f"{root}/commit_log")
    return merged


def repair_commit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The commit log repaired from the history, written as a new log (seq, key, value); says what became of each key."""
    root = new_work_dir(spark, "repaired_log")
    repaired = upkeep.repair_commit_log(tables.commit_log(spark, folder), tables.commit_history(spark, folder))
    # Old records keep their order; added ones follow.
    order = [F.col("seq").asc_nulls_last(), "key"]
    return sinks.append_log(spark, repaired, f"{root}/commit_log", 0, order, ["key", "value", "action"]).select("key", "value", "action")


def daily_log_health(spark: SparkSession, folder: str) -> DataFrame:
    """Records, repeats, unreadable records and delays of each day of the commit log."""
    return upkeep.daily_log_health(spark.read.schema(schemas.COMMIT_RECORDS).parquet(tables.table_path(folder, "commit_records")))


def key_distribution(spark: SparkSession, folder: str, partitions: int = 3) -> DataFrame:
    """How evenly four choices of record key would spread the commit log over its partitions."""
    return upkeep.key_distribution(tables.commit_log(spark, folder), partitions)


def fork_families(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories that share history, as families, with each one's own commits."""
    return upkeep.fork_families(tables.commit_history(spark, folder))
