"""Command line: batch jobs over a folder of tables, and services over arriving files.

    python -m commitscope report   --tables DIR --out DIR
    python -m commitscope ingest   --tables DIR --out DIR [--as-of 2024-01-31T00:00:00] [--zone UTC]
    python -m commitscope activity --tables DIR --out DIR
    python -m commitscope store    --tables DIR --history DIR [--batch-id N]
    python -m commitscope answer   --requests DIR --tables DIR --out DIR [--once]
    python -m commitscope follow   --log DIR --out DIR [--once]

``report`` publishes the four metrics over ``commit_records``; ``ingest``
turns ``request_log`` into commit-log records from ``commit_search``;
``activity`` does both, end to end.  Outputs go under ``--out``.

``store`` adds the commits of ``commit_search`` to a history stored by login and month,
each ``--batch-id`` once.  With ``--history DIR``, ``ingest``, ``activity`` and ``answer``
search that history, of which they read only the requested part.

``answer`` and ``follow`` run until they are stopped and resume where they were:
``answer`` turns each request file that arrives in ``--requests`` into commit-log
records, with lookbacks counted from its arrival; ``follow`` keeps the four metrics over a growing commit log, such as
``OUT/commit_log/batch_id=*/attempt=*`` of ``answer``.  With ``--once`` they end
when everything that is there has been read.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from commitscope.functions.intervals import DEFAULT_AS_OF
from commitscope.plans import jobs
from commitscope.session import build_session
from commitscope.sources import layout, sinks, tables
from commitscope.streaming import metrics, records


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return layout.open_history(spark, args.history.rstrip("/")) if args.history else tables.commit_history(spark, args.tables)


def _services(spark: SparkSession, args: argparse.Namespace, out: str) -> list[StreamingQuery]:
    if args.job == "answer":
        files = tables.stream_account_files(spark, args.requests)
        return [records.start_answer_files(spark, files, lambda: _history(spark, args), out, args.as_of, args.zone, available_now=args.once)]
    log = tables.stream_envelope(spark, args.log)
    return [
        metrics.start_metric(spark, log, m, metrics.MetricOutput(f"{out}/{m.name}", f"{out}/metrics"), available_now=args.once)
        for m in metrics.four_metrics()
    ]


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="commitscope")
    parser.add_argument("job", choices=["report", "ingest", "activity", "store", "answer", "follow"])
    parser.add_argument("--tables", help="folder with the input parquet tables")
    parser.add_argument("--history", help="folder of a history stored by login and month")
    parser.add_argument("--requests", help="folder in which request files arrive")
    parser.add_argument("--log", help="folder of commit-log files, or a pattern of such folders")
    parser.add_argument("--once", action="store_true", help="stop when all present files are read")
    parser.add_argument("--out", help="folder for logs, quarantines and the metrics folder")
    parser.add_argument("--as-of", help=f"time that lookbacks count from; {DEFAULT_AS_OF.isoformat()} unless given, for answer each file's arrival")
    parser.add_argument("--zone", default="UTC")
    parser.add_argument("--master", default=None)
    parser.add_argument("--batch-id", type=int, default=0)
    args = parser.parse_args(argv)
    needed = {
        "store": ["tables", "history"],
        "answer": ["requests", "out", "history" if args.history else "tables"],
        "follow": ["log", "out"],
    }.get(args.job, ["tables", "out"])
    if missing := [name for name in needed if getattr(args, name) is None]:
        parser.error(f"{args.job} needs --{missing[0]}")

    existing = SparkSession.getActiveSession()
    spark = build_session(args.master)
    if args.job == "store":
        layout.add_history(tables.commit_history(spark, args.tables), args.history.rstrip("/"), args.batch_id)
        if existing is None:
            spark.stop()
        return
    out = args.out.rstrip("/")
    if args.job in ("answer", "follow"):
        for query in _services(spark, args, out):
            query.awaitTermination()
        if existing is None:
            spark.stop()
        return
    if args.job == "report":
        lines = jobs.run_metrics(spark, tables.commit_log(spark, args.tables), jobs.MetricsOutput(out), args.batch_id)
    else:
        lines = jobs.run_ingest(
            spark, tables.request_lines(spark, args.tables), _history(spark, args),
            out, args.batch_id, args.as_of or DEFAULT_AS_OF, args.zone,
        )
        if args.job == "activity":
            log = sinks.read_commit_log(spark, f"{out}/commit_log")
            lines = jobs.run_metrics(spark, log, jobs.MetricsOutput(f"{out}/report"), args.batch_id)
    if args.job == "ingest":
        print(f"{lines.count()} commit records appended to {out}/commit_log")
    else:
        # The report holds a handful of lines: the totals, one per language
        # and the leaderboard.
        for row in lines.orderBy("metric", "key").collect():
            print(row.value)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
