"""Running metric values, one per accepted record, in log order.

The record-driven metrics emit a new value after every record they accept:
1, 2, 3, ... commits; a new committer count when an author first appears;
the new count of the one language that changed; the whole leaderboard after
every accepted commit.  Over a stored log these are running aggregates in
``seq`` order.

A plain ``row_number()`` over the whole log would sort everything in one
task.  Instead positions are computed as a bucketed prefix sum:

1. cut ``seq`` into at most ``max_buckets`` ranges of equal width;
2. count rows per (group, bucket) with a map-side combined aggregate;
3. turn those counts into offsets with a window over the small count table;
4. add each row's ``row_number`` inside its (group, bucket).

Step 4 sorts one bucket per task and a bucket holds at most ``width``
distinct ``seq`` values, so a hot group (a language or an author with a third
of all commits) is spread over many tasks.  Bucket bounds come from the
``seq`` range of the raw log as scalar subqueries, so nothing is collected.

The leaderboard is replayed per bucket in parallel: each
bucket starts from the top k as of its first record.  Counts only grow, so an
author who is not in the top k at the end of the last bucket in which it was
active can never re-enter without a new record; the top k as of a bucket's
start is therefore the top k over the per-bucket top-k summaries of all
earlier buckets.  Those summaries hold at most k rows per bucket and are
walked in two levels (``bucket_standings``), so no step gathers more than a
few thousand rows in one place, whatever the log size.  Only events that reach
the last place as of their bucket's start can change the line; the replay
(``applyInPandas``) sees those alone, and every other event repeats the line
before it.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions import lines as L
from commitscope.functions.json_codec import evaluated_once
from commitscope.operators import metrics as M
from commitscope.operators.records import decoded_field, with_decoded

# The per-bucket replay runs in Python workers; ship this module's code with
# the tasks so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of seq buckets for a log.
MAX_BUCKETS = 4096
# Lower bound on a bucket's width in seq units, so small logs use few buckets.
MIN_WIDTH = 4096
# Upper bound on a bucket's width, so one bucket (one task, one Python group
# in the leaderboard replay) never holds more than this many records; very
# large logs get more buckets instead.
MAX_WIDTH = 1 << 20
# Buckets per super-bucket in the two-level leaderboard seeding.
SEED_GROUP = 1024


@dataclass(frozen=True)
class Buckets:
    """Equal-width ranges of ``seq``: bucket = floor((seq - lo) / width)."""

    lo: Column
    width: Column

    def of(self, seq: Column) -> Column:
        return F.floor((seq - self.lo) / self.width).cast("long")


def seq_buckets(
    log: DataFrame, max_buckets: int = MAX_BUCKETS, min_width: int = MIN_WIDTH, max_width: int = MAX_WIDTH
) -> Buckets:
    """Buckets over the ``seq`` range of ``log`` (evaluated as scalar subqueries)."""
    return buckets_between(log.select(F.min("seq")).scalar(), log.select(F.max("seq")).scalar(), max_buckets, min_width, max_width)


def buckets_between(
    lo: Column, hi: Column, max_buckets: int = MAX_BUCKETS, min_width: int = MIN_WIDTH, max_width: int = MAX_WIDTH
) -> Buckets:
    """Buckets over the range from ``lo`` to ``hi`` (null: there are no rows).

    The width aims at ``max_buckets`` buckets, but stays between
    ``min_width`` and ``max_width`` seq units.
    """
    aimed = F.ceil((hi - lo + F.lit(1)) / F.lit(max_buckets))
    width = F.least(F.greatest(aimed, F.lit(min_width)), F.lit(max(max_width, min_width))).cast("long")
    return Buckets(F.coalesce(lo, F.lit(0)), width)


def running_count(rows: DataFrame, groups: list[str], buckets: Buckets, out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in seq order."""
    b = rows.withColumn("_b", buckets.of(F.col("seq")))
    counts = b.groupBy(*groups, "_b").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (group, bucket): AQE broadcasts it when it turns out small.
    offsets = counts.select(*groups, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*groups, "_b").orderBy("seq")
    return (
        b.join(offsets, [*groups, "_b"])
        .withColumn(out, (F.col("_off") + F.row_number().over(within)).cast("bigint"))
        .drop("_b", "_off")
    )


def accepted_commits(log: DataFrame) -> DataFrame:
    """(seq) of each key's first record among records with a value."""
    return M.dedup_by_key(log).select("seq")


def running_total_commits(log: DataFrame, max_buckets: int = MAX_BUCKETS, min_width: int = MIN_WIDTH) -> DataFrame:
    """(seq, total_commits) at each newly seen key, in log order."""
    return running_count(accepted_commits(log), [], seq_buckets(log, max_buckets, min_width), "total_commits")


def running_total_committers(log: DataFrame, max_buckets: int = MAX_BUCKETS, min_width: int = MIN_WIDTH) -> DataFrame:
    """(seq, author, total_committers) where an author first appears."""
    firsts = M.decodable_authors(log).groupBy("author").agg(F.min("seq").alias("seq"))
    return running_count(firsts, [], seq_buckets(log, max_buckets, min_width), "total_committers").select(
        "seq", "author", "total_committers"
    )


def language_firsts(log: DataFrame) -> DataFrame:
    """(seq, language) of each key's earliest record that decodes with a language."""
    lang_ok = F.col("commit.ok") & F.col("commit.language").isNotNull()
    return (
        with_decoded(log.where(F.col("key").isNotNull()))
        .where(lang_ok)
        .groupBy("key")
        .agg(F.min(F.struct("seq", F.col("commit.language").alias("language"))).alias("f"))
        .select("f.seq", "f.language")
    )


def running_language_counts(log: DataFrame, max_buckets: int = MAX_BUCKETS, min_width: int = MIN_WIDTH) -> DataFrame:
    """(seq, language, commits): the new count of the language of each accepted commit."""
    return running_count(language_firsts(log), ["language"], seq_buckets(log, max_buckets, min_width), "commits").select(
        "seq", "language", "commits"
    )


def author_firsts(log: DataFrame) -> DataFrame:
    """(seq, author) of each key's first record with a value, when it decodes
    with an author (a key whose first record does not is used up)."""
    present = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return (
        with_decoded(present)
        .groupBy("key")
        .agg(F.min(F.struct("seq", decoded_field("author").alias("author"))).alias("f"))
        .where(F.col("f.author").isNotNull())
        .select("f.seq", "f.author")
    )


def identity_firsts(log: DataFrame) -> DataFrame:
    """Every first-wins choice the running metrics need, from one decode and
    one shuffle of the log.

    Returns (kind, id, seq, grp) rows:

    * ``key``: a key's first record with a value; ``grp`` its author when it
      decodes with one (else null);
    * ``lang``: a key's earliest record that decodes with a language; ``grp``
      that language;
    * ``author``: an author's first decodable record.

    The output is guarded so that each consumer's filter stays above it and
    Spark computes the shuffle once for all of them.
    """
    decoded = with_decoded(log)
    present = F.col("key").isNotNull() & F.col("value").isNotNull()
    author = decoded_field("author")
    language = F.when(F.col("commit.ok"), F.col("commit.language"))
    ids = F.array(
        F.struct(F.lit("key").alias("kind"), F.when(present, F.col("key")).alias("id"), author.alias("grp")),
        F.struct(F.lit("lang").alias("kind"), F.when(language.isNotNull(), F.col("key")).alias("id"),
                 language.alias("grp")),
        F.struct(F.lit("author").alias("kind"), author.alias("id"), F.lit(None).cast("string").alias("grp")),
    )
    firsts = (
        decoded.select("seq", F.explode(ids).alias("r"))
        .where(F.col("r.id").isNotNull())
        .groupBy(F.col("r.kind").alias("kind"), F.col("r.id").alias("id"))
        .agg(F.min(F.struct("seq", F.col("r.grp").alias("grp"))).alias("f"))
        .select("kind", "id", "f.seq", "f.grp")
    )
    return firsts.select(evaluated_once(F.struct(*firsts.columns)).alias("c")).select("c.*")


def running_from_firsts(firsts: DataFrame, buckets: Buckets, k: int = 5) -> dict[str, DataFrame]:
    """The four running metrics from ``identity_firsts``."""
    def kind(name):
        return firsts.where(F.col("kind") == name)

    commits = running_count(kind("key").select("seq"), [], buckets, "total_commits")
    committers = running_count(kind("author").select("seq", F.col("id").alias("author")), [], buckets,
                               "total_committers")
    languages = running_count(kind("lang").select("seq", F.col("grp").alias("language")), ["language"], buckets,
                              "commits")
    events = running_count(
        kind("key").where(F.col("grp").isNotNull()).select("seq", F.col("grp").alias("author")), ["author"],
        buckets, "n",
    )
    return {
        "commits": commits,
        "committers": committers,
        "languages": languages,
        "leaders": leaderboard_lines(events, buckets, k),
    }


def _rank_key(author: str, n: int):
    # More commits first, then the author whose UTF-8 bytes sort first; for
    # Python strings code-point order is the same as UTF-8 byte order.
    return (-n, author)


def _top(state: dict, k: int) -> list:
    return sorted(state.items(), key=lambda kv: _rank_key(kv[0], kv[1]))[:k]


def _replay_bucket(k: int):
    label = L.TOP_COMMITTERS_LABEL + ": "

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        seeds = pdf[pdf["_seed"]]
        state = {a: int(n) for a, n in zip(seeds["author"], seeds["n"])}
        events = pdf[~pdf["_seed"]].sort_values("seq", ignore_index=True)
        found = []
        for author, n in zip(events["author"], events["n"]):
            state[author] = int(n)
            top = _top(state, k)
            state = dict(top)
            found.append(label + ", ".join(f"{a} ({c})" for a, c in top))
        return pd.DataFrame({"_b": events["_b"], "seq": events["seq"], "line": pd.Series(found, dtype="object")})

    return replay


def _top_k_per(df: DataFrame, part: str, k: int) -> DataFrame:
    best = df.groupBy(part, "author").agg(F.max("n").alias("n"))
    order = Window.partitionBy(part).orderBy(F.desc("n"), F.asc("author"))
    return best.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).drop("_r")


# A standing: its authors from the first place down; ``behind`` is minus the count, so that
# the natural order of the entries is that of the places.
STANDING = "array<struct<behind: bigint, author: string>>"


def _standing() -> Column:
    return F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("behind"), "author"))).cast(STANDING)


def _walked(parts: Column, first: Column, k: int) -> Column:
    """The standing before each of ``parts``, an array of (_b, top) in order of ``_b``, from the standing ``first``."""

    def step(done: Column, part: Column) -> Column:
        # Counts only grow: an author's newer entry replaces the older one.
        newer = F.transform(part["top"], lambda entry: entry["author"])
        kept = F.filter(done["now"], lambda entry: ~F.array_contains(newer, entry["author"]))
        return F.struct(
            F.slice(F.array_sort(F.concat(kept, part["top"])), 1, k).alias("now"),
            F.concat(done["found"], F.array(F.struct(part["_b"].alias("_b"), done["now"].alias("standing")))).alias("found"),
        )

    none = F.array().cast(f"array<struct<_b: bigint, standing: {STANDING}>>")
    return F.aggregate(parts, F.struct(first.alias("now"), none.alias("found")), step, lambda done: done["found"])


def bucket_standings(summaries: DataFrame, k: int = 5, seed_group: int = SEED_GROUP) -> DataFrame:
    """The top k as of each bucket's start, as (_b, standing).

    ``summaries`` holds each bucket's top k at its end.  Buckets are grouped
    into super-buckets of ``seed_group``; one small group walks the
    super-buckets' top-k summaries (k rows per super-bucket) to find each
    super-bucket's starting standing, then every super-bucket walks its own
    buckets in parallel from there.  No group holds more than
    k * (seed_group + 1) rows, or k rows per super-bucket.
    """
    with_g = summaries.withColumn("_g", F.floor(F.col("_b") / F.lit(seed_group)).cast("long"))
    parts = F.array_sort(F.collect_list(F.struct("_b", "top"))).alias("parts")
    supers = _top_k_per(with_g, "_g", k).groupBy(F.col("_g").alias("_b")).agg(_standing().alias("top"))
    starts = supers.agg(parts).select(F.inline(_walked(F.col("parts"), F.array().cast(STANDING), k))).select(
        F.col("_b").alias("_g"), F.col("standing").alias("first")
    )
    buckets = with_g.groupBy("_g", "_b").agg(_standing().alias("top")).groupBy("_g").agg(parts)
    return buckets.join(starts, "_g").select(F.inline(_walked(F.col("parts"), F.col("first"), k)))


def leaderboard_lines(
    events: DataFrame, buckets: Buckets, k: int = 5, initial: DataFrame | None = None, seed_group: int = SEED_GROUP
) -> DataFrame:
    """(seq, line) after every event (seq, author, n), where ``n`` is the
    author's count after the event.

    ``initial`` (author, n) is the standing before the first event (for a log
    that continues an earlier one); without it the standing starts empty.
    """
    events = events.withColumn("_b", buckets.of(F.col("seq")))
    summaries = _top_k_per(events, "_b", k).select("_b", "author", "n")
    if initial is not None:
        # Bucket ids start at 0, so the earlier standing sorts first.
        summaries = summaries.unionByName(initial.select(F.lit(-1).cast("long").alias("_b"), "author", "n"))
    standings = bucket_standings(summaries, k, seed_group)
    # The last place only rises, so an event below it changes nothing.
    least = F.when(F.size("standing") == k, -F.element_at("standing", -1)["behind"]).otherwise(0)
    contenders = events.join(standings.select("_b", least.alias("least")), "_b").where("n >= least")
    # Seeds have a number for seq too: a null would turn the column, and large positions, into floats.
    seeds = standings.select("_b", F.inline("standing")).select(
        "_b", F.lit(0).cast("long").alias("seq"), "author", (-F.col("behind")).alias("n"), F.lit(True).alias("_seed")
    )
    tagged = contenders.select("_b", "seq", "author", "n", F.lit(False).alias("_seed")).unionByName(seeds)
    changes = tagged.groupBy("_b").applyInPandas(_replay_bucket(k), "_b long, seq long, line string")

    entries = F.transform("standing", lambda entry: F.concat(entry["author"], F.lit(" ("), -entry["behind"], F.lit(")")))
    first = F.concat(F.lit(L.TOP_COMMITTERS_LABEL + ": "), F.concat_ws(", ", entries))
    # In each bucket: the line at its start, then at each place the line that an event made before the event itself.
    steps = (
        standings.select("_b", F.lit(0).alias("_step"), F.lit(None).cast("long").alias("seq"), first.alias("line"))
        .unionByName(changes.withColumn("_step", F.lit(1)))
        .unionByName(events.select("_b", F.lit(2).alias("_step"), "seq", F.lit(None).cast("string").alias("line")))
    )
    so_far = Window.partitionBy("_b").orderBy(F.asc_nulls_first("seq"), "_step").rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumn("line", F.last("line", ignorenulls=True).over(so_far)).where("_step = 2").select("seq", "line")


def running_top_committers(
    log: DataFrame, k: int = 5, max_buckets: int = MAX_BUCKETS, min_width: int = MIN_WIDTH,
    max_width: int = MAX_WIDTH, seed_group: int = SEED_GROUP,
) -> DataFrame:
    """(seq, line): the whole top-k leaderboard line after every accepted commit."""
    buckets = seq_buckets(log, max_buckets, min_width, max_width)
    events = running_count(author_firsts(log), ["author"], buckets, "n")
    return leaderboard_lines(events, buckets, k, seed_group=seed_group)
