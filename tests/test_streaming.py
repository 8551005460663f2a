"""Streaming jobs on small hand-built logs: first-wins across micro-batches,
stop and restart, and replayed micro-batches."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from commitscope import schemas
from commitscope.operators import metrics as M
from commitscope.plans import history as H
from commitscope.plans import report as RP
from commitscope.streaming import metrics as SM
from commitscope.streaming import records as SR


def commit(author, language):
    lang = "null" if language is None else f'"{language}"'
    return f'{{"author":"{author}","localDateTime":"2024-01-30T12:00:00","sha":"s","language":{lang},"message":"m","repository":"r"}}'


# Made-up log records in three arrival files.  Key k1 appears twice in the
# first file with its later row stored first; k2 reappears in a later file
# with another author; k3's first record is undecodable; k4's first record
# has no language.
FILES = [
    [(2, "k1", commit("bob", "Go")), (1, "k1", commit("ann", "Java")), (3, "k2", commit("ann", "Go"))],
    [(4, "k2", commit("cat", "Rust")), (5, "k3", "{bad"), (6, "k3", commit("cat", "Go")), (7, None, commit("dan", "Go"))],
    [(8, "k4", commit("dan", None)), (9, "k4", commit("dan", "Rust")), (10, "k5", None), (11, "k5", commit("eve", "Go"))],
]


def write_files(spark, folder, files):
    for rows in files:
        spark.createDataFrame(rows, schemas.ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(schemas.ENVELOPE).option("maxFilesPerTrigger", "1").parquet(folder)


def run(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def all_records(spark):
    return spark.createDataFrame([r for f in FILES for r in f], schemas.ENVELOPE)


def test_metrics_stream_with_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-metrics-")
    source = f"{root}/source"
    outs = {m.name: SM.MetricOutput(f"{root}/{m.name}") for m in SM.four_metrics()}
    write_files(spark, source, FILES[:2])
    run([SM.start_metric(spark, stream(spark, source), m, outs[m.name]) for m in SM.four_metrics()])
    write_files(spark, source, FILES[2:])
    run([SM.start_metric(spark, stream(spark, source), m, outs[m.name]) for m in SM.four_metrics()])
    got = set()
    for o in outs.values():
        got |= {tuple(r) for r in SM.latest_lines(spark, o).collect()}
    want = {tuple(r) for r in RP.metrics_report(all_records(spark)).collect()}
    assert got == want
    # One line batch per micro-batch in each metric log.
    lines = SM.published_lines(spark, outs["total_commits"])
    assert lines.select("batch_id").distinct().count() == 3


def test_per_record_updates_stream_equals_batch_history(spark):
    root = tempfile.mkdtemp(prefix="stream-updates-")
    source = f"{root}/source"
    write_files(spark, source, FILES)
    outs = {m.name: SM.MetricOutput(f"{root}/{m.name}") for m in SM.four_metrics()}
    run([SM.start_metric(spark, stream(spark, source), m, outs[m.name], per_record=True) for m in SM.four_metrics()])
    got = set()
    for o in outs.values():
        got |= {tuple(r) for r in SM.per_record_updates(spark, o).collect()}
    want = {tuple(r) for r in H.metric_update_history(all_records(spark)).collect()}
    assert got == want


def test_one_query_publishes_the_updates_of_all_metrics(spark):
    """Several metrics share one state, over a restart too, and each still has its own log."""
    root = tempfile.mkdtemp(prefix="stream-all-updates-")
    out = SM.MetricOutput(f"{root}/metrics")
    for files in (FILES[:1], FILES[1:]):
        write_files(spark, f"{root}/source", files)
        run([SM.start_updates(spark, stream(spark, f"{root}/source"), SM.four_metrics(), out)])
    got = sorted(map(tuple, SM.per_record_updates(spark, out).collect()))
    assert got == sorted(map(tuple, H.metric_update_history(all_records(spark)).collect()))


def test_only_the_state_has_a_fixed_number_of_partitions(spark):
    """All jobs after the stateful step fit their tasks to the few rows of the batch."""
    root = tempfile.mkdtemp(prefix="stream-tasks-")
    write_files(spark, f"{root}/source", FILES[:1])
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "19")
    try:
        metric = SM.commits_per_author_metric(leaderboard=True)
        query = SM.start_metric(spark, stream(spark, f"{root}/source"), metric, SM.MetricOutput(f"{root}/top"), per_record=True)
        run([query])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    tracker = spark.sparkContext.statusTracker()
    stages = {i for job in tracker.getJobIdsForGroup(str(query.runId)) for i in tracker.getJobInfo(job).stageIds}
    assert [found.numTasks for i in stages if (found := tracker.getStageInfo(i))].count(19) == 1


def test_dedup_stream_is_append_only_first_wins(spark):
    root = tempfile.mkdtemp(prefix="stream-dedup-")
    source = f"{root}/source"
    write_files(spark, source, FILES[:1])
    run([SR.start_dedup_by_key(spark, stream(spark, source), f"{root}/dedup")])
    write_files(spark, source, FILES[1:])
    run([SR.start_dedup_by_key(spark, stream(spark, source), f"{root}/dedup")])
    got = sorted(tuple(r) for r in SR.dedup_output(spark, f"{root}/dedup").collect())
    assert got == sorted(tuple(r) for r in M.dedup_by_key(all_records(spark)).collect())
    assert [s for s, k, _ in got if k == "k1"] == [1]


def test_dedup_stream_runs_no_python_for_each_key(spark):
    """Spark's own state tells new keys; the first record wins, however many tasks and chunks a key is spread over."""
    root = tempfile.mkdtemp(prefix="stream-dedup-")
    # Made-up records: later ones come first, and one key has half of them.
    records = spark.range(200_000, 0, -1, 4).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 2 == 0, "hot").otherwise((F.col("id") % 1009).cast("string")).alias("key"), F.col("id").cast("string").alias("value"))
    records.write.parquet(f"{root}/source")
    query = SR.start_dedup_by_key(spark, spark.readStream.schema(schemas.ENVELOPE).parquet(f"{root}/source"), f"{root}/dedup")
    run([query])
    assert {o.operatorName for p in query.recentProgress for o in p.stateOperators} == {"dedupe"}
    assert sorted(map(tuple, SR.dedup_output(spark, f"{root}/dedup").collect())) == sorted(map(tuple, M.dedup_by_key(records).collect()))


def test_replayed_batch_leaves_one_copy(spark):
    root = tempfile.mkdtemp(prefix="stream-replay-")
    out = SM.MetricOutput(root)
    metric = SM.total_commits_metric()
    handler = SM._handler(spark, metric, out, 5)
    # What update mode emits: the state so far, for the identities each batch touched.
    batch0 = SM.first_seen(all_records(spark).where(F.col("seq") <= 3), metric)
    touched = all_records(spark).where(F.col("seq") > 3).select(F.col("key").alias("id"))
    batch1 = SM.first_seen(all_records(spark), metric).join(touched, "id", "left_semi").withColumn("fresh", F.col("f.seq") > 3)
    handler(batch0, 0)
    handler(batch1, 1)
    handler(batch1, 1)  # the same micro-batch run again after a failure
    assert [tuple(r) for r in SM.latest_lines(spark, out).collect()] == [
        ("github-metrics-total-commits", "total-commits-number", "total_commits: 5")
    ]
    assert SM.published_lines(spark, out).count() == 2


def test_request_streams(spark, small_tables):
    from commitscope.operators import ingest as I
    from commitscope.sources import tables

    root = tempfile.mkdtemp(prefix="stream-requests-")
    lines = tables.request_lines(spark, small_tables)
    history = tables.commit_history(spark, small_tables)
    lines.coalesce(1).write.parquet(f"{root}/source")
    source = spark.readStream.schema("seq long, value string").parquet(f"{root}/source")
    run([SR.start_ingest(spark, source, history, f"{root}/ingest")])
    got = sorted((tuple(r) for r in SR.ingested_records(spark, f"{root}/ingest").collect()), key=repr)
    want = sorted((tuple(r) for r in I.ingest_records(lines, history).collect()), key=repr)
    assert got == want


def test_redelivered_records_after_restart_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-redeliver-")
    source = f"{root}/source"
    outs = {m.name: SM.MetricOutput(f"{root}/{m.name}") for m in SM.four_metrics()}
    write_files(spark, source, FILES)
    run([SM.start_metric(spark, stream(spark, source), m, outs[m.name]) for m in SM.four_metrics()])
    # The same records sent again under later log positions, after a restart.
    again = [(seq + 100, key, value) for f in FILES for seq, key, value in f]
    write_files(spark, source, [again])
    run([SM.start_metric(spark, stream(spark, source), m, outs[m.name]) for m in SM.four_metrics()])
    got = set()
    for o in outs.values():
        got |= {tuple(r) for r in SM.latest_lines(spark, o).collect()}
    assert got == {tuple(r) for r in RP.metrics_report(all_records(spark)).collect()}


def test_decode_accounts_stream_with_quarantine(spark, small_tables):
    from commitscope.operators import accounts as A
    from commitscope.sources import tables
    from commitscope.streaming import state

    root = tempfile.mkdtemp(prefix="stream-accounts-")
    lines = tables.request_lines(spark, small_tables)
    rows = sorted(lines.collect(), key=lambda r: r.seq)
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        spark.createDataFrame(part, "seq long, value string").coalesce(1).write.mode("append").parquet(f"{root}/source")
        source = spark.readStream.schema("seq long, value string").parquet(f"{root}/source")
        run([SR.start_decode_accounts(spark, source, f"{root}/decode")])
    requests = state.read_all(spark, f"{root}/decode/requests", "seq long, account string, interval string")
    quarantine = state.read_all(spark, f"{root}/decode/quarantine", "seq long, value string")
    assert sorted(tuple(r) for r in requests.collect()) == sorted(tuple(r) for r in A.decode_accounts(lines).collect())
    assert sorted(tuple(r) for r in quarantine.collect()) == sorted(
        tuple(r) for r in A.drop_malformed_accounts(lines).collect()
    )


def test_changelog_leaves_out_unchanged_values(spark):
    """A batch of redelivered records publishes the leaderboard again, but changes nothing."""
    root = tempfile.mkdtemp(prefix="stream-changelog-")
    out = SM.MetricOutput(f"{root}/top")
    for files in (FILES[:1], [[(20, "k1", commit("ann", "Java"))]]):
        write_files(spark, f"{root}/source", files)
        run([SM.start_metric(spark, stream(spark, f"{root}/source"), SM.commits_per_author_metric(leaderboard=True), out)])
    assert SM.published_lines(spark, out).count() == 2
    assert SM.changed_lines(spark, out).count() == 1


def test_results_do_not_depend_on_the_order_of_files(spark):
    """Files of one log arrive in any order, also one by one and later records first."""
    root = tempfile.mkdtemp(prefix="stream-order-")
    # Made up for the test: k2's first record comes last, after two others of different groups.
    late = [[(20, "k2", commit("eve", "C"))], FILES[2], FILES[1], FILES[0]]
    outs = {m.name: SM.MetricOutput(f"{root}/{m.name}") for m in SM.four_metrics()}
    for rows in late:
        write_files(spark, f"{root}/source", [rows])
        run([SM.start_metric(spark, stream(spark, f"{root}/source"), m, outs[m.name]) for m in SM.four_metrics()])
    got = {tuple(r) for o in outs.values() for r in SM.latest_lines(spark, o).collect()}
    assert got == {tuple(r) for r in RP.metrics_report(all_records(spark)).collect()}


def test_a_clock_that_steps_back_changes_no_count(spark, monkeypatch):
    """The second start runs on a host whose clock is an hour late; ann's key comes again under bob's name."""
    root = tempfile.mkdtemp(prefix="stream-clock-")
    outs = {m.name: SM.MetricOutput(f"{root}/{m.name}") for m in SM.four_metrics()}
    arriving = [[(1, "k1", commit("ann", "Go")), (2, "k2", commit("bob", "Go"))], [(3, "k1", commit("bob", "C"))], [(0, "k2", commit("ann", "C"))]]
    for hours, rows in zip((2, 1, 0), arriving, strict=True):
        monkeypatch.setattr(SM, "batch_time", lambda hours=hours: F.current_timestamp() + F.make_interval(hours=F.lit(hours)))
        write_files(spark, f"{root}/source", [rows])
        run([SM.start_metric(spark, stream(spark, f"{root}/source"), m, outs[m.name]) for m in SM.four_metrics()])
        if hours == 1:
            assert {(r.grp, r.n) for r in SM.current_counts(spark, outs["top_committers"]).collect()} == {("ann", 1), ("bob", 1)}
    records = spark.createDataFrame([r for rows in arriving for r in rows], schemas.ENVELOPE)
    assert {tuple(r) for o in outs.values() for r in SM.latest_lines(spark, o).collect()} == {tuple(r) for r in RP.metrics_report(records).collect()}


def test_a_clock_that_steps_back_during_a_run_stops_it(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-clock-")
    out, metric = SM.MetricOutput(f"{root}/authors"), SM.commits_per_author_metric()
    write_files(spark, f"{root}/source", FILES[:2])
    # Both batches have the same time.
    monkeypatch.setattr(SM, "batch_time", lambda: F.lit("2024-01-31 00:00:00").cast("timestamp"))
    with pytest.raises(Exception, match="the clock went back"):
        SM.start_metric(spark, stream(spark, f"{root}/source"), metric, out).awaitTermination()
    run([SM.start_metric(spark, stream(spark, f"{root}/source"), metric, out)])
    found = {(r.grp, r.n) for r in SM.current_counts(spark, out).where("n > 0").collect()}
    assert found == {tuple(r) for r in M.commits_per_author(spark.createDataFrame([r for f in FILES[:2] for r in f], schemas.ENVELOPE)).collect()}


def test_leaderboard_after_each_batch(spark):
    """Leaders rise, are joined by others, and lose a commit to a record that arrives late."""
    root = tempfile.mkdtemp(prefix="stream-board-")
    out, metric = SM.MetricOutput(f"{root}/top"), SM.commits_per_author_metric(leaderboard=True)
    arriving = [
        [(10, "a1", "ann"), (11, "a2", "ann"), (12, "b1", "bob"), (13, "c1", "cat")], [(14, "c2", "cat"), (15, "c3", "cat")], [(16, "d1", "dan")], [(1, "a2", "dan")],
    ]
    seen = []
    for rows in arriving:
        seen += [(seq, key, commit(author, "Go")) for seq, key, author in rows]
        write_files(spark, f"{root}/source", [seen[-len(rows):]])
        run([SM.start_metric(spark, stream(spark, f"{root}/source"), metric, out, k=2)])
        expected = RP.leaderboard_line(spark.createDataFrame(seen, schemas.ENVELOPE), k=2).first().value
        assert [r.value for r in SM.latest_lines(spark, out).collect()] == [expected]
