"""Streaming record jobs: first-wins dedup, request decoding and ingest.

Request-side jobs are stateless per request, so each micro-batch is handled
by the batch operators inside ``foreachBatch``: each request is answered once,
when its batch runs.  The commit history is a table, or a function that opens it;
a function is called for each batch, so commits added since the start are found.  Outputs are written to folders named by the batch id, which
makes a re-run batch replace its own output; the checkpoint makes a restart
resume after the last committed batch, so no line is answered twice.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitscope import schemas
from commitscope.functions.intervals import DEFAULT_AS_OF
from commitscope.functions.times import DEFAULT_ZONE
from commitscope.operators import accounts as A
from commitscope.operators import ingest as I
from commitscope.sources import sinks, tables
from commitscope.streaming import state

# The per-key dedup function runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _start(df: DataFrame, checkpoint: str, handler, name: str, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(handler)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _firsts(records: pa.Table) -> pa.Table:
    """The lowest-seq record of each key."""
    order = pc.sort_indices(records, sort_keys=[("seq", "ascending")])
    ranked = pa.table({"key": records["key"].take(order), "rank": pa.array(range(len(order)), pa.int64())})
    return records.take(order.take(ranked.group_by("key").aggregate([("rank", "min")])["rank_min"]))


def _first_in_chunk(chunks):
    """The first record of each key in each chunk of a task's records."""
    for chunk in chunks:
        yield from _firsts(pa.Table.from_batches([chunk])).to_batches()


def _first_in_task(chunks):
    """The first record of each key among all of a task's records.  Holds about two records a key."""
    held, rows, limit = [], 0, 1 << 16
    for chunk in chunks:
        held.append(chunk)
        rows += chunk.num_rows
        if rows >= limit:
            held = _firsts(pa.Table.from_batches(held)).to_batches()
            rows = sum(part.num_rows for part in held)
            limit = max(limit, 2 * rows)
    if held:
        yield from _firsts(pa.Table.from_batches(held)).to_batches(max_chunksize=1 << 14)


def start_dedup_by_key(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Pass the first record of each key through, forever (append-only output).

    The state store keeps the keys, nothing else, so state grows
    with the number of keys, not with the records.  In the micro-batch where
    a key first appears its lowest-seq record is emitted; later records of
    the key are dropped.  Each micro-batch is first cut down to one record a key,
    so that it doesn't matter in which order the state store meets them.  Output
    goes through Spark's file sink to ``root/out``, which commits each batch exactly once.
    """
    firsts = (
        stream.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .select("seq", "key", "value")
        # A key with much of a batch leaves each task as few rows.
        .mapInArrow(_first_in_chunk, schemas.ENVELOPE)
        .repartition("key")
        .mapInArrow(_first_in_task, schemas.ENVELOPE)
        .dropDuplicates(["key"])
    )
    writer = (
        firsts.writeStream.format("parquet").outputMode("append")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint")
        .queryName("dedup-" + root.rsplit("/", 1)[-1])
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dedup_output(spark: SparkSession, root: str) -> DataFrame:
    """Every record the dedup stream has passed through: (seq, key, value)."""
    return spark.read.schema("seq long, key string, value string").parquet(f"{root}/out")


def start_decode_accounts(spark: SparkSession, lines: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Decode arriving request lines: valid requests to ``root/requests``, the
    lines that do not decode to ``root/quarantine``, per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.write_version(A.decode_accounts(batch), f"{root}/requests", batch_id)
        state.write_version(A.drop_malformed_accounts(batch), f"{root}/quarantine", batch_id)

    return _start(lines, f"{root}/checkpoint", handle, "accounts-" + root.rsplit("/", 1)[-1], available_now=available_now)


History = DataFrame | Callable[[], DataFrame]


def _now(history: History) -> DataFrame:
    return history() if callable(history) else history


def start_recent_commits(
    spark: SparkSession, lines: DataFrame, history: History, root: str,
    as_of=DEFAULT_AS_OF, zone: str = DEFAULT_ZONE, available_now: bool = True,
) -> StreamingQuery:
    """Answer arriving requests from the commit history, once each."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state.write_version(I.recent_commits(batch, _now(history), as_of, zone), f"{root}/out", batch_id)
        batch.unpersist()

    return _start(lines, f"{root}/checkpoint", handle, "recent-" + root.rsplit("/", 1)[-1], available_now=available_now)


def _append_answers(
    spark: SparkSession, lines: DataFrame, history: History, root: str, batch_id: int, as_of, zone: str, found_at: str | None = None
) -> DataFrame:
    """Append the commits that answer the lines to ``root/commit_log`` as batch N; returns what was stored."""
    records = I.ingest_records(lines, _now(history), as_of, zone, keep_order_columns=True, found_at=found_at).withColumnRenamed("seq", "request_seq")
    order = ["request_seq", "author_date", "sha", "repo_full_name"]
    return sinks.append_commit_log(spark, records, f"{root}/commit_log", batch_id, order, keep=["request_seq"])


def start_ingest(
    spark: SparkSession, lines: DataFrame, history: History, root: str,
    as_of=DEFAULT_AS_OF, zone: str = DEFAULT_ZONE, available_now: bool = True,
) -> StreamingQuery:
    """Continuous request job: each batch of request lines is decoded (bad
    lines to ``root/quarantine``), invalid intervals rejected with a reason
    (``root/rejects``) and the records of the valid requests appended to the
    commit log ``root/commit_log`` as batch N, in order of request seq, then
    author date, sha and repository."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state.write_version(A.drop_malformed_accounts(batch), f"{root}/quarantine", batch_id)
        state.write_version(A.invalid_intervals(batch, as_of), f"{root}/rejects", batch_id)
        _append_answers(spark, batch, history, root, batch_id, as_of, zone)
        batch.unpersist()

    return _start(lines, f"{root}/checkpoint", handle, "ingest-" + root.rsplit("/", 1)[-1], available_now=available_now)


LINE = "seq long, file string, arrived_at timestamp_ntz, line_no long, value string"
RECEIPT = "file string, lines long, requests long, rejected long, commits long"


def _append_lines(spark: SparkSession, lines: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Append the lines of newly arrived files to ``root/lines``, where they get their ``seq``."""
    return sinks.append_log(spark, lines, f"{root}/lines", batch_id, ["file", "line_no"], ["file", "arrived_at", "line_no", "value"])


def start_read_files(spark: SparkSession, lines: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Collect the lines of request files (see ``tables.stream_account_files``) as they arrive, each once.

    ``file_lines`` reads them.  Their ``seq`` rises by batch, then by the file's name and
    the line.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_lines(spark, batch, root, batch_id)

    return _start(lines, f"{root}/checkpoint", handle, "lines-" + root.rsplit("/", 1)[-1], available_now=available_now)


def file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line read so far from request files: seq, file, arrived_at, line_no and value."""
    return state.read_all(spark, f"{root}/lines", LINE)


def start_answer_files(
    spark: SparkSession, lines: DataFrame, history: History, root: str,
    as_of=None, zone: str = DEFAULT_ZONE, available_now: bool = True,
) -> StreamingQuery:
    """Answer request files (see ``tables.stream_account_files``) as they arrive.

    Lookbacks count from each file's arrival, and only commits dated up to then are
    found; with ``as_of`` they all count from that time and find every commit.  Each
    batch of files appends its commits to ``root/commit_log``, its rejected lines with
    file, line number and reason to ``root/quarantine``, and a receipt for each file to
    ``root/receipts``.
    """
    since, found_at = (F.col("arrived_at"), "arrived_at") if as_of is None else (as_of, None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        numbered = _append_lines(spark, batch, root, batch_id)
        judged = state.write_version(A.request_status(numbered, since, ["file", "line_no"]), f"{root}/judged", batch_id)
        rejected = judged.where("status != 'ok'").select("file", "line_no", "value", F.col("status").alias("reason"))
        state.write_version(rejected, f"{root}/quarantine", batch_id)
        answers = _append_answers(spark, numbered, history, root, batch_id, since, zone, found_at)
        commits = answers.groupBy(F.col("request_seq").alias("seq")).agg(F.count("*").alias("commits"))
        requests, found = F.count_if(F.col("status") == "ok"), F.coalesce(F.sum("commits"), F.lit(0))
        receipts = judged.join(commits, "seq", "left").groupBy("file").agg(
            F.count("*").alias("lines"), requests.alias("requests"), (F.count("*") - requests).alias("rejected"), found.alias("commits")
        )
        state.write_version(receipts, f"{root}/receipts", batch_id)

    return _start(lines, f"{root}/checkpoint", handle, "files-" + root.rsplit("/", 1)[-1], available_now=available_now)


def file_receipts(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """What became of each file answered so far: its lines, requests, rejected lines and commits."""
    none = [F.lit(0).cast("long").alias(name) for name in ("lines", "requests", "rejected", "commits")]
    return state.read_all(spark, f"{root}/receipts", RECEIPT).unionByName(tables.empty_account_files(spark, folder).select("file", *none))


def file_answers(spark: SparkSession, root: str) -> DataFrame:
    """(file, line_no, key, value): every commit record appended so far, with the line that it answers."""
    return ingested_records(spark, root).join(file_lines(spark, root).select("seq", "file", "line_no"), "seq").select("file", "line_no", "key", "value")


def ingested_records(spark: SparkSession, root: str) -> DataFrame:
    """Records the ingest stream appended, with the request's seq: (seq, key, value)."""
    stored = sinks.read_commit_log_with(
        spark, f"{root}/commit_log", "seq long, key string, value string, request_seq long"
    )
    return stored.select(F.col("request_seq").alias("seq"), "key", "value")


def start_log_reader(spark: SparkSession, log: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Consume a log from its earliest record into ``root/out``, unchanged.

    The checkpoint records the progress, so a stopped run resumes after the
    last committed micro-batch; Spark's file sink commits each batch's files
    through its own metadata log, so a batch that runs again is stored once.
    """
    writer = (
        log.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint")
        .queryName("log-" + root.rsplit("/", 1)[-1])
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def log_reader_output(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every record the log reader has committed (read through the sink's metadata log)."""
    return spark.read.schema(schema).parquet(f"{root}/out")
