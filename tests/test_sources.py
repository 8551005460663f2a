"""Text-folder request reader, batch and streaming."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from commitscope import schemas
from commitscope.functions.intervals import DEFAULT_AS_OF
from commitscope.sources import tables
from commitscope.streaming import records, state


def write_file(folder, name, content):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(content)


# Made-up request files: all line ends, look-alikes that end no line, and texts without a last end.
FILES = {
    1: '{"account":"ann","interval":"1d"}\r\n\r\n{"account":\r',
    2: "",
    3: "\n",
    10: ' {"account":"bob","interval":"2w"}\t\n{"account":"ann","interval":"9999w"}\u2028\u0085\x0b',
    11: '{"account":"ann","interval":"9999w"}',
}
LINES = {
    (1, 1): '{"account":"ann","interval":"1d"}', (1, 2): "", (1, 3): '{"account":', (3, 1): "",
    (10, 1): ' {"account":"bob","interval":"2w"}\t', (10, 2): '{"account":"ann","interval":"9999w"}\u2028\u0085\x0b',
    (11, 1): '{"account":"ann","interval":"9999w"}',
}


# Any name will do, and names sort as text.
NAMES = {1: "2024-01-30.txt", 2: "2024-01-31.txt", 3: "20240131120000.txt", 10: "github-accounts.txt", 11: "requests"}


def test_account_files_read_every_line(spark):
    folder = tempfile.mkdtemp(prefix="accounts-")
    for number, content in FILES.items():
        write_file(folder, NAMES[number], content)
    rows = sorted(tables.account_files(spark, folder).collect())
    lines = {(NAMES[number], line_no): value for (number, line_no), value in LINES.items()}
    assert {(r.file, r.line_no): r.value for r in rows} == lines and len({r.seq for r in rows}) == len(rows) == len(lines)
    assert [(r.file, r.line_no) for r in rows] == sorted(lines)  # seq comes first in a row


def test_files_are_answered_once_each(spark):
    folder, work = tempfile.mkdtemp(prefix="accounts-stream-"), tempfile.mkdtemp(prefix="accounts-out-")
    day = dt.datetime(2024, 1, 30, 12)
    history = spark.createDataFrame([(s, "Ann", day, day, "m", "r", "o/r", None) for s in "ab"], schemas.COMMIT_SEARCH)
    for arriving in ([1, 2], [3, 10], [], [11]):
        for number in arriving:
            write_file(folder, NAMES[number], FILES[number])
        records.start_answer_files(spark, tables.stream_account_files(spark, folder), history, work, DEFAULT_AS_OF).awaitTermination()
    # JSON text is read up to its closing brace, so what follows it on a line is no fault.
    expected = {(1, 3, 1, 2, 2), (2, 0, 0, 0, 0), (3, 1, 0, 1, 0), (10, 2, 2, 0, 2), (11, 1, 1, 0, 2)}
    receipts = [tuple(r) for r in records.file_receipts(spark, folder, work).collect()]
    assert set(receipts) == {(NAMES[number], *counts) for number, *counts in expected} and len(receipts) == 5
    assert sorted(r.key for r in records.ingested_records(spark, work).collect()) == ["a", "a", "a", "b", "b", "b"]
    kept_aside = state.read_all(spark, f"{work}/quarantine", "file string, line_no long, value string, reason string").collect()
    assert {(r.file, r.line_no) for r in kept_aside} == {(NAMES[1], 2), (NAMES[1], 3), (NAMES[3], 1)}
    assert {r.reason for r in kept_aside} == {"undecodable"}
    lines = records.file_lines(spark, work).orderBy("seq").collect()
    assert [r.file for r in lines] == [NAMES[n] for n in (1, 1, 1, 3, 10, 10, 11)]


def test_live_answers_count_from_arrival_and_see_new_commits(spark):
    """A made-up history grows while the service is running."""
    folder, work, grown = (tempfile.mkdtemp(prefix=f"live-{name}-") for name in ("files", "out", "history"))
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)

    def commits(*found):
        rows = [(sha, "Ann", time, time, "m", "r", "o/r", None) for sha, time in found]
        spark.createDataFrame(rows, schemas.COMMIT_SEARCH).write.mode("append").parquet(f"{grown}/commit_search.parquet")

    commits(("old", now - dt.timedelta(days=9)), ("new", now - dt.timedelta(hours=9)), ("future", now + dt.timedelta(days=1)))
    query = records.start_answer_files(spark, tables.stream_account_files(spark, folder), lambda: tables.commit_history(spark, grown), work, available_now=False)
    try:
        for name in ("one", "two"):
            write_file(folder, f".{name}", '{"account":"ann","interval":"1d"}')
            os.rename(f"{folder}/.{name}", f"{folder}/{name}")  # a file must arrive whole
            deadline = time.time() + 120
            while records.state.read_all(spark, f"{work}/receipts", records.RECEIPT).where(F.col("file") == name).isEmpty() and time.time() < deadline:
                time.sleep(0.5)
            commits(("newer", now - dt.timedelta(hours=1)))
    finally:
        query.stop()
    assert sorted((r.file, r.line_no, r.key) for r in records.file_answers(spark, work).collect()) == [("one", 1, "new"), ("two", 1, "new"), ("two", 1, "newer")]


def test_command_line_report(spark, small_tables, capsys):
    from commitscope.__main__ import main
    from commitscope.plans import report

    out = tempfile.mkdtemp(prefix="cli-")
    main(["report", "--tables", small_tables, "--out", out])
    printed = set(capsys.readouterr().out.splitlines())
    want = {r.value for r in report.metrics_report(tables.commit_log(spark, small_tables)).collect()}
    assert printed == want
    assert not spark.sparkContext._jsc.sc().isStopped()


def test_command_line_services(spark, small_tables):
    """Requests from files become a commit log, and the metrics follow it."""
    from commitscope.__main__ import main
    from commitscope.plans import report
    from commitscope.sources import sinks
    from commitscope.streaming import metrics

    folder, out = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="services-")
    write_file(folder, "1.txt", "\n".join(r.value for r in tables.request_lines(spark, small_tables).limit(20).collect()))
    main(["answer", "--requests", folder, "--tables", small_tables, "--out", out, "--as-of", "2024-01-31", "--once"])
    main(["follow", "--log", f"{out}/commit_log/batch_id=*/attempt=*", "--out", f"{out}/follow", "--once"])
    expected = {r.value for r in report.metrics_report(sinks.read_commit_log(spark, f"{out}/commit_log")).collect()}
    found = [metrics.latest_lines(spark, metrics.MetricOutput(f"{out}/follow/{m.name}")).collect() for m in metrics.four_metrics()]
    assert expected and {r.value for rows in found for r in rows} == expected
