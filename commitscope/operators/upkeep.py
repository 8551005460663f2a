"""Looking after the commit log and the history: repair, daily health, record keys and forks."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.times import DEFAULT_ZONE
from commitscope.operators.activity import reconcile_commit_log
from commitscope.operators.ingest import commit_fields, encode_commits
from commitscope.operators.metrics import dedup_by_key
from commitscope.operators.records import with_decoded
from commitscope.session import new_work_dir

# The key hash runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_FIELDS = ("sha", "author", "language", "repository")


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared work folder and read back."""
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def repair_commit_log(log: DataFrame, history: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """(seq, key, value, action): one record for each commit of the log and the history.

    ``added``: the log lacked a commit that has an author.  ``replaced``: its record was
    unreadable or differed from the history.  ``kept``: every other key, as its first
    record has it.  New values come from the history's row with an author, of several
    the one whose repository is first by name.  ``seq`` is the old record's, null for
    added ones.
    """
    authored = history.where(F.col("author_login").isNotNull())
    chosen = authored.groupBy("sha").agg(F.min_by(F.struct(*history.columns), "repo_full_name").alias("row")).select("row.*")
    known = encode_commits(commit_fields(chosen, zone)).withColumnRenamed("value", "known")
    status = reconcile_commit_log(log, history).withColumnRenamed("sha", "key")
    action = (
        F.when(F.col("status") == "missing", "added")
        .when(F.col("status").isin("undecodable", "different") & F.col("known").isNotNull(), "replaced")
        .when(F.col("value").isNotNull(), "kept")
    )
    return (
        dedup_by_key(log).join(known, "key", "full").join(status, "key", "left").withColumn("action", action).where("action is not null")
        .select("seq", "key", F.when(F.col("action") == "kept", F.col("value")).otherwise(F.col("known")).alias("value"), "action")
    )


def _at_share(delays: DataFrame, percent: int, name: str) -> DataFrame:
    """(day, name): the smallest delay that ``percent`` of the day's delays don't exceed.

    Counts by hour tell in which hour of delay it lies; only that hour's delays are
    ranked, so no day is sorted in one task.
    """
    hours = delays.groupBy("day", "hour").agg(F.count("*").alias("n"))
    day, up_to = Window.partitionBy("day"), Window.partitionBy("day").orderBy("hour")
    needed = F.floor((F.sum("n").over(day) * percent + 99) / 100)
    hours = hours.select("day", "hour", (needed - F.sum("n").over(up_to) + F.col("n")).alias("place"), "n").where("place > 0 and place <= n")
    each = delays.join(hours.drop("n"), ["day", "hour"]).groupBy("day", "place", "delay").agg(F.count("*").alias("n"))
    ranked = each.withColumn("so_far", F.sum("n").over(Window.partitionBy("day").orderBy("delay")))
    return ranked.where("so_far >= place").groupBy("day").agg(F.min("delay").alias(name))


def daily_log_health(log: DataFrame) -> DataFrame:
    """The commit log by the date of ``sent_at``.

    Columns: day, records, repeats (their key came before, on any day), unreadable (no
    key, no value, or one that doesn't decode), median_delay and p95_delay (seconds from
    the commit's time to the record's, null without any).
    """
    day = F.col("sent_at").cast("date").alias("day")
    decoded = with_decoded(log)
    readable = F.col("key").isNotNull() & F.col("value").isNotNull() & F.coalesce("commit.ok", F.lit(False))
    totals = decoded.groupBy(day).agg(F.count("*").alias("records"), F.count("key").alias("keyed"), F.count_if(~readable).alias("unreadable"))
    firsts = log.where(F.col("key").isNotNull()).groupBy("key").agg(F.min(F.struct("seq", day)).alias("first")).groupBy("first.day").agg(F.count("*").alias("firsts"))
    delay = (F.col("sent_at") - F.col("commit.local_date_time")).cast("interval second").cast("decimal(18,6)").cast("double")
    delays = decoded.where("commit.ok and commit.local_date_time is not null").select(day, delay.alias("delay"))
    delays = _stored(delays.withColumn("hour", F.floor(F.col("delay") / 3600)), "delays")
    found = totals.join(firsts, "day", "left").join(_at_share(delays, 50, "median_delay"), "day", "left").join(_at_share(delays, 95, "p95_delay"), "day", "left")
    return found.select("day", "records", (F.col("keyed") - F.coalesce("firsts", F.lit(0))).alias("repeats"), "unreadable", "median_delay", "p95_delay")


def key_hash(key: bytes) -> int:
    """The 32-bit MurmurHash2, unsigned, by which a log's clients choose a key's partition."""
    mask, factor = 0xFFFFFFFF, 0x5BD1E995
    found = 0x9747B28C ^ len(key)
    whole = len(key) // 4 * 4
    for i in range(0, whole, 4):
        part = int.from_bytes(key[i : i + 4], "little") * factor & mask
        found = (found * factor & mask) ^ ((part ^ part >> 24) * factor & mask)
    if whole < len(key):
        found = (found ^ int.from_bytes(key[whole:], "little")) * factor & mask
    found = (found ^ found >> 13) * factor & mask
    return found ^ found >> 15


def key_distribution(log: DataFrame, partitions: int = 3) -> DataFrame:
    """How evenly the log's readable records would spread over partitions, by the field that is their key.

    Columns: key_field, partition, records, keys (distinct ones) and largest_key (records
    of the most frequent one); partitions without records have zeros.  Records without
    the field are left out for it.
    """

    @F.pandas_udf("int")
    def partition_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: (key_hash(key.encode()) & 0x7FFFFFFF) % partitions).astype("int32")

    fields = F.array(*(F.struct(F.lit(name).alias("key_field"), F.col(f"commit.{name}").alias("key")) for name in KEY_FIELDS))
    keys = with_decoded(log).where("commit.ok").select(F.inline(fields)).where("key is not null").groupBy("key_field", "key").agg(F.count("*").alias("n"))
    found = keys.withColumn("partition", partition_of("key")).groupBy("key_field", "partition").agg(
        F.sum("n").alias("records"), F.count("*").alias("keys"), F.max("n").alias("largest_key")
    )
    grid = log.sparkSession.createDataFrame([(name, i) for name in KEY_FIELDS for i in range(partitions)], "key_field string, partition int")
    return grid.join(found, ["key_field", "partition"], "left").fillna(0, ["records", "keys", "largest_key"])


def _families(links: DataFrame) -> DataFrame:
    """(repo, family): the first repository by name that each one reaches over links (repo, other).

    Each round passes the first known name to all neighbours, then on to what that one
    knows itself, so even long chains take few rounds.
    """
    both = _stored(links.union(links.select("other", "repo")).distinct(), "repository-links")
    known = _stored(both.groupBy("repo").agg(F.least("repo", F.min("other")).alias("family")), "families")
    while True:
        near = both.join(known.select(F.col("repo").alias("other"), "family"), "other").groupBy("repo").agg(F.min("family").alias("near"))
        better = known.join(near, "repo").select("repo", "family", F.least("family", "near").alias("near"))
        onward = known.select(F.col("repo").alias("near"), F.col("family").alias("far"))
        after = _stored(better.join(onward, "near", "left").select("repo", F.least("near", "far").alias("family"), F.col("family").alias("before")), "families")
        if after.where("family != before").isEmpty():
            return after.drop("before")
        known = after.drop("before")


def fork_families(history: DataFrame) -> DataFrame:
    """Repositories that share commits, directly or over others, as families.

    Columns: repo_full_name, family (its first member by name), repositories (members),
    commits (the repository's distinct shas) and own_commits (those in no other one).
    """
    found = _stored(history.select("sha", F.col("repo_full_name").alias("repo")).distinct(), "repository-commits")
    shared = found.groupBy("sha").agg(F.count("*").alias("n"), F.min("repo").alias("first")).where("n > 1").select("sha", "first")
    within = found.join(shared, "sha", "left").withColumn("own", F.col("first").isNull())
    counts = within.groupBy("repo").agg(F.count("*").alias("commits"), F.count_if("own").alias("own_commits"))
    links = within.where("first is not null and first != repo").select("repo", F.col("first").alias("other")).distinct()
    named = counts.join(_families(links), "repo", "left").withColumn("family", F.coalesce("family", "repo"))
    sizes = named.groupBy("family").agg(F.count("*").alias("repositories"))
    return named.join(sizes, "family").select(F.col("repo").alias("repo_full_name"), "family", "repositories", "commits", "own_commits")
