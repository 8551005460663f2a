"""The four metrics as checkpointed Structured Streaming queries.

First-wins per key lives in Spark's state store: each metric's query keeps
``min(struct(seq, group))`` per identity (the record key, or the author for the
committer count) with the marks of the first and the last micro-batch that
touched it, and runs in update mode, so every micro-batch emits the identities it
touched.  The ``foreachBatch`` handler keeps those whose two marks are equal:
exactly the identities first seen in this batch, in whatever order its files
and rows came.  A mark is the number of the query's start and the batch's time, so
a host with a slow clock may take over; should the clock step back during a run,
the query stops before it counts anything, and goes on when it is started again.  Where a record arrives after a later one of its identity, the
count moves from that one's group to its own.  Each batch writes only the counts
that it changed; their lines go to the metric's log and the metrics folder.

Every handler write goes to a folder named by the batch id and every read
looks only at earlier batch ids, so a micro-batch that runs again after a
failure rewrites the same files: together with the checkpoint this gives
exactly-once results across stops and restarts.  Queries advance
independently, one checkpoint each.

Every update of the metrics, one per record, comes from ``start_updates``: one query
for any number of metrics, so that they share one reading of the log, one state and
the jobs of each micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitscope.functions import lines as L
from commitscope.operators import running as R
from commitscope.operators.records import decoded_field, with_decoded
from commitscope.operators.metrics import top_committers
from commitscope.plans.report import leaderboard_from_ranked
from commitscope.sources import batches, sinks
from commitscope.streaming import state

COUNTS_SCHEMA = "grp string, n long"
MOVED_SCHEMA = "id string, grp string"
LINES_SCHEMA = "metric string, key string, value string"
UPDATES_SCHEMA = f"seq long, {LINES_SCHEMA}"
PER_AUTHOR_LOG = "github-metrics-commits-per-author"


@dataclass(frozen=True)
class Metric:
    """One first-wins count: which records count, what identity each counts
    once, and which group it counts for (without one, all count together)."""

    name: str
    log: str
    where: Column
    identity: Column
    group: Column | None = None
    needs_decoding: bool = True
    leaderboard: bool = False

    def line_key(self) -> Column:
        if self.name == "total_commits":
            return F.lit(L.TOTAL_COMMITS_KEY)
        if self.name == "total_committers":
            return F.lit(L.TOTAL_COMMITTERS_KEY)
        return F.col("grp")

    def line_value(self) -> Column:
        if self.name == "total_commits":
            return L.count_line(L.TOTAL_COMMITS_LABEL, F.col("n"))
        if self.name == "total_committers":
            return L.count_line(L.TOTAL_COMMITTERS_LABEL, F.col("n"))
        return L.count_line(F.col("grp"), F.col("n"))


def _present() -> Column:
    return F.col("key").isNotNull() & F.col("value").isNotNull()


def total_commits_metric() -> Metric:
    return Metric("total_commits", L.TOTAL_COMMITS_LOG, _present(), F.col("key"), needs_decoding=False)


def total_committers_metric() -> Metric:
    ok = F.col("commit.ok") & F.col("commit.author").isNotNull()
    return Metric("total_committers", L.TOTAL_COMMITTERS_LOG, ok, F.col("commit.author"))


def commits_per_language_metric() -> Metric:
    ok = F.col("key").isNotNull() & F.col("commit.ok") & F.col("commit.language").isNotNull()
    return Metric("commits_per_language", L.LANGUAGES_LOG, ok, F.col("key"), F.col("commit.language"))


def commits_per_author_metric(leaderboard: bool = False) -> Metric:
    log = L.TOP_COMMITTERS_LOG if leaderboard else PER_AUTHOR_LOG
    name = "top_committers" if leaderboard else "commits_per_author"
    return Metric(name, log, _present(), F.col("key"), decoded_field("author"), leaderboard=leaderboard)


def four_metrics() -> list[Metric]:
    """The four published metrics: commits, committers, languages, leaderboard."""
    return [
        total_commits_metric(), total_committers_metric(),
        commits_per_language_metric(), commits_per_author_metric(leaderboard=True),
    ]


@dataclass(frozen=True)
class MetricOutput:
    """Folders of one metric query: checkpoint, state snapshots and outputs."""

    root: str
    metrics_dir: str = field(default="")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def moved(self) -> str:
        return f"{self.root}/moved"

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def metrics_file(self) -> str:
        return self.metrics_dir or f"{self.root}/metrics"

    @property
    def touched(self) -> str:
        return f"{self.root}/touched"


def batch_time() -> Column:
    """The time that all rows of a micro-batch share."""
    return F.current_timestamp()


def first_seen(stream: DataFrame, metric: Metric, start: int = 0) -> DataFrame:
    """The stateful part: what is known of every identity that this micro-batch touches.

    ``start`` must rise with every start of the query.  ``f`` is the identity's first
    record (seq, group, mark of its batch) and ``arrived`` the first one of the batch
    that brought the identity; ``fresh`` tells whether that is this batch, whose mark is
    ``now``, and ``late`` whether this later batch brought the first record.
    """
    mark = F.struct(F.lit(start).alias("start"), batch_time().alias("time"))
    src = with_decoded(stream) if metric.needs_decoding else stream
    return (
        src.where(metric.where)
        .select(F.col("seq"), metric.identity.alias("id"), (F.lit("") if metric.group is None else metric.group).alias("grp"), mark.alias("at"))
        .groupBy("id")
        .agg(
            F.min(F.struct("seq", "grp", "at")).alias("f"),
            F.min(F.struct("at", "seq", "grp")).alias("arrived"),
            F.max("at").alias("now"),
        )
        .select(
            "id", "f", "arrived", "now",
            (F.col("arrived.at") == F.col("now")).alias("fresh"),
            ((F.col("f.at") == F.col("now")) & (F.col("arrived.at") < F.col("now"))).alias("late"),
        )
    )


def _moves(spark: SparkSession, touched: DataFrame, out: MetricOutput, batch_id: int) -> DataFrame:
    """(grp, d) of the identities whose first record came late: one less for the group
    that counted them so far, one more for their own.

    Groups that identities moved to are kept as a table of their own, small as late
    records are rare.
    """
    late = touched.where("late").select("id", F.col("f.grp").alias("grp"), F.col("arrived.grp").alias("first"))
    before = batches.read_table(spark, out.moved, batch_id, MOVED_SCHEMA, ["id"]).select("id", F.col("grp").alias("last"), F.lit(True).alias("again"))
    late = late.join(before, "id", "left").withColumn("last", F.when(F.col("again"), F.col("last")).otherwise(F.col("first")))
    batches.write_changes(late.select("id", "grp"), out.moved, batch_id, ["id"])
    moved = late.where(~F.col("grp").eqNullSafe(F.col("last")))
    return moved.select(F.inline(F.array(F.struct("grp", F.lit(1).alias("d")), F.struct(F.col("last").alias("grp"), F.lit(-1).alias("d")))))


def _merge_counts(
    spark: SparkSession, deltas: DataFrame, out: MetricOutput, batch_id: int, schema: str = COUNTS_SCHEMA, keys: tuple[str, ...] = ("grp",)
) -> tuple[DataFrame, DataFrame]:
    """Adds ``deltas`` (``keys``, d) to the counts; returns those before the batch and the changed ones."""
    before = batches.read_table(spark, out.counts, batch_id, schema, keys)
    delta = deltas.where(F.col("grp").isNotNull()).groupBy(*keys).agg(F.sum("d").alias("d")).where("d != 0")
    changed = delta.join(before, list(keys), "left").select(*keys, (F.coalesce("n", F.lit(0)) + F.col("d")).alias("n"))
    batches.write_changes(changed, out.counts, batch_id, keys)
    return before, changed


def _leaders(spark: SparkSession, changed: DataFrame, out: MetricOutput, batch_id: int, k: int) -> DataFrame:
    """The top k after a batch, ranked.

    While no leader loses commits, only the leaders before the batch and the authors
    whose counts changed can be among them; otherwise all authors are ranked anew.
    """
    root = f"{out.root}/top-{k}"
    before = None
    if batches.batch_path(spark, root, batch_id - 1):
        before = batches.read_batches(spark, root, COUNTS_SCHEMA, only=[batch_id - 1])
        if not before.join(changed.withColumnRenamed("n", "now"), "grp").where("now < n").isEmpty():
            before = None
    if before is None:
        candidates = batches.read_table(spark, out.counts, batch_id + 1, COUNTS_SCHEMA, ["grp"])
    else:
        candidates = before.join(changed, "grp", "left_anti").unionByName(changed)
    leaders = _ranked(candidates, k)
    batches.write_batch(leaders.select(F.col("author").alias("grp"), F.col("commits").alias("n")), root, batch_id)
    return leaders


def _ranked(counts: DataFrame, k: int) -> DataFrame:
    return top_committers(counts.where("n > 0").select(F.col("grp").alias("author"), F.col("n").alias("commits")), k)


def _handler(spark: SparkSession, metric: Metric, out: MetricOutput, k: int):
    def handle(touched: DataFrame, batch_id: int) -> None:
        deltas = touched.where("fresh").select(F.col("f.grp").alias("grp"), F.lit(1).alias("d"))
        if metric.group is not None:
            deltas = deltas.union(_moves(spark, touched, out, batch_id))
        _, changed = _merge_counts(spark, deltas, out, batch_id)
        changed = changed.persist()
        if metric.leaderboard:
            lines = leaderboard_from_ranked(_leaders(spark, changed, out, batch_id, k))
        else:
            # A group that lost its last commit has a line without a value.
            lines = changed.select(F.lit(metric.log).alias("metric"), metric.line_key().alias("key"),
                                   F.when(F.col("n") > 0, metric.line_value()).alias("value"))
        lines = state.write_version(lines, out.log, batch_id)
        written = lines.select("value").where("value is not null")
        batches.write_batch(written, f"{out.metrics_file}/{metric.name}", batch_id, fmt="text")
        changed.unpersist()

    return handle


def _first_arrivals(stream: DataFrame, metrics: list[Metric], start: int) -> DataFrame:
    """The stateful part of ``start_updates``: (name, seq, grp) of the first record of every
    identity that this micro-batch touches, null unless this batch brought the identity, and
    the batch's mark ``now``.  ``start`` must rise with every start of the query.
    """
    mark = F.struct(F.lit(start).alias("start"), batch_time().alias("time"))
    identities = F.array(*(
        F.struct(F.lit(m.name).alias("name"), F.when(m.where, m.identity).alias("id"), (F.lit("") if m.group is None else m.group).alias("grp"))
        for m in metrics
    ))
    src = with_decoded(stream) if any(m.needs_decoding for m in metrics) else stream
    return (
        src.select("seq", F.explode(identities).alias("i"), mark.alias("at"))
        .where("i.id is not null")
        .groupBy("i.name", "i.id")
        .agg(F.min(F.struct("at", "seq", "i.grp")).alias("arrived"), F.max("at").alias("now"))
        .select("name", F.when(F.col("arrived.at") == F.col("now"), F.struct("arrived.seq", "arrived.grp")).alias("f"), "now")
    )


def _update_handler(spark: SparkSession, metrics: list[Metric], out: MetricOutput, k: int):
    """Handler that emits every per-record update, as the record-driven metrics
    would, however many records share the micro-batch.

    The batch's newly seen identities are ranked by seq inside the batch (the
    bucketed running count) and offset by the counts before the batch; the
    leaderboard replay starts from the standing before the batch.  Updates that
    were sent stay: a record that arrives after a later one of its key is ignored.
    """

    def of_metric(value) -> Column:
        return F.coalesce(*(F.when(F.col("name") == m.name, value(m)) for m in metrics))

    def handle(touched: DataFrame, batch_id: int) -> None:
        rows = touched.where("f.grp is not null").select("name", "f.seq", "f.grp")
        keys = ("name", "grp")
        before, _ = _merge_counts(spark, rows.select(*keys, F.lit(1).alias("d")), out, batch_id, f"name string, {COUNTS_SCHEMA}", keys)
        buckets = R.buckets_between(*(F.lit(bound).cast("long") for bound in rows.agg(F.min("seq"), F.max("seq")).first()))
        ranked = R.running_count(rows, list(keys), buckets, "r").join(
            before.withColumnRenamed("n", "prev"), list(keys), "left"
        ).select("seq", *keys, (F.coalesce(F.col("prev"), F.lit(0)) + F.col("r")).alias("n"))
        # Stored, as every metric's lines and each step of the leaderboard read it.
        ranked = state.write_version(ranked, f"{out.root}/ranked", batch_id)
        boards = [m for m in metrics if m.leaderboard]
        updates = [
            R.leaderboard_lines(
                ranked.where(F.col("name") == m.name).select("seq", F.col("grp").alias("author"), "n"), buckets, k,
                _ranked(before.where(F.col("name") == m.name), k).select("author", F.col("commits").alias("n")),
            ).select("seq", F.lit(m.log).alias("metric"), F.lit(L.TOP_COMMITTERS_KEY).alias("key"), F.col("line").alias("value"))
            for m in boards
        ]
        if len(boards) < len(metrics):
            counted = ranked.where(~F.col("name").isin([m.name for m in boards]))
            updates.append(counted.select("seq", of_metric(lambda m: F.lit(m.log)).alias("metric"), of_metric(Metric.line_key).alias("key"),
                                          of_metric(Metric.line_value).alias("value")))
        stored = batches.write_batch(reduce(DataFrame.unionByName, updates), out.log, batch_id, partition_by=["metric"])
        values = spark.read.schema(UPDATES_SCHEMA).parquet(stored)
        sinks.write_metrics_file(values, f"{out.metrics_file}/{_names(metrics)}", batch_id)

    return handle


def _names(metrics: list[Metric]) -> str:
    return "-".join(m.name for m in metrics)


def _in_order(spark: SparkSession, handler, out: MetricOutput):
    """The handler for batches whose marks rise; it fails at the first that doesn't, before anything is counted.

    A stateful stream plans with a fixed number of partitions, however few rows there
    are.  So what a batch touched is stored once, and all that follows reads it with
    the caller's session, which fits its tasks to the rows.
    """
    last = None

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal last
        touched = spark.read.schema(batch.schema).parquet(batches.write_batch(batch, out.touched, batch_id))
        now = touched.agg(F.max("now")).first()[0]
        if last and now and now <= last:
            raise RuntimeError(f"the clock went back from {last.time} to {now.time}; start the query again to go on")
        last = now or last
        handler(touched, batch_id)

    return handle


def _start(touched: DataFrame, handler, name: str, out: MetricOutput, available_now: bool) -> StreamingQuery:
    writer = (
        touched.writeStream.outputMode("update")
        .option("checkpointLocation", out.checkpoint)
        .queryName(f"{name}-{out.root.rsplit('/', 1)[-1]}")
        .foreachBatch(handler)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_metric(
    spark: SparkSession, stream: DataFrame, metric: Metric, out: MetricOutput, k: int = 5,
    available_now: bool = True, per_record: bool = False,
) -> StreamingQuery:
    """Start one metric query over a stream of (seq, key, value) records.

    By default each micro-batch publishes the changed lines; with
    ``per_record`` it publishes every per-record update instead.
    """
    if per_record:
        return start_updates(spark, stream, [metric], out, k, available_now)
    # Every batch writes its counts, so the next start has a higher number.
    touched = first_seen(stream, metric, start=batches.next_batch_id(spark, out.counts))
    return _start(touched, _in_order(spark, _handler(spark, metric, out, k), out), metric.name, out, available_now)


def start_updates(
    spark: SparkSession, stream: DataFrame, metrics: list[Metric], out: MetricOutput, k: int = 5, available_now: bool = True,
) -> StreamingQuery:
    """Start one query that publishes every per-record update of several metrics over a
    stream of (seq, key, value) records, each to its metric's own log (see ``per_record_updates``).
    """
    touched = _first_arrivals(stream, metrics, start=batches.next_batch_id(spark, out.counts))
    return _start(touched, _in_order(spark, _update_handler(spark, metrics, out, k), out), _names(metrics), out, available_now)


def current_counts(spark: SparkSession, out: MetricOutput) -> DataFrame:
    """The latest counts of a metric query: (grp, n)."""
    done = max(batches.batch_ids(spark, out.counts), default=-1) + 1
    return batches.read_table(spark, out.counts, done, COUNTS_SCHEMA, ["grp"])


def published_lines(spark: SparkSession, out: MetricOutput) -> DataFrame:
    """Every line the query published, with its batch id."""
    return batches.read_batches(spark, out.log, LINES_SCHEMA, with_batch_id=True)


def changed_lines(spark: SparkSession, out: MetricOutput) -> DataFrame:
    """The published lines that differ from the last one of their metric and key, with their batch id."""
    before = F.lag("value").over(Window.partitionBy("metric", "key").orderBy("batch_id"))
    return published_lines(spark, out).withColumn("before", before).where(~F.col("value").eqNullSafe(F.col("before"))).drop("before")


def latest_lines(spark: SparkSession, out: MetricOutput) -> DataFrame:
    """The current line per (metric, key): the one of the highest batch."""
    lines = published_lines(spark, out)
    return (
        lines.groupBy("metric", "key")
        .agg(F.max(F.struct("batch_id", "value")).alias("l"))
        .select("metric", "key", F.col("l.value").alias("value"))
        .where("value is not null")
    )


def per_record_updates(spark: SparkSession, out: MetricOutput) -> DataFrame:
    """Every per-record update a query emitted: (seq, metric, key, value)."""
    return batches.read_batches(spark, out.log, UPDATES_SCHEMA, partition_columns=True).select("seq", "metric", "key", "value")
