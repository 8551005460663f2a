"""How text filters interact: what each one removes, in every order in which they can run."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.llm.common import SPACE_SEPARATORS, stored, words

SYMBOLS = r"[#$%&*|]"


def text_filters(documents: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The documents as (row, doc_id, part), and for each filter the table of failing rows.

    A: under 100 words.  B: under 80 % distinct words.  C: over 10 % of the characters
    are A-Z.  D: holds one of ``SYMBOLS``.  E: the same text as a row with a smaller
    doc_id.  ``part`` is the language, an empty string for null.  Null text is empty.
    Every row is judged by itself, so doc_ids may repeat; a null one never makes a
    text a copy.
    """
    text = F.coalesce("text", F.lit(""))
    counted = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        words(text, SPACE_SEPARATORS).alias("words"),
        F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"),
        F.char_length(text).alias("chars"),
        text.rlike(SYMBOLS).alias("D"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    judged = stored(
        counted.select(
            "row", "doc_id", "part", "digest", "D",
            (F.size("words") < 100).alias("A"),
            (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
            (100 * F.col("capitals") > 10 * F.col("chars")).alias("C"),
        ),
        "judged-texts",
    )
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    failing = {name: judged.where(name) for name in "ABCD"} | {"E": judged.join(first, "digest").where("doc_id > first")}
    return judged.select("row", "doc_id", "part"), {name: stored(rows.select("row"), f"failing-{name}") for name, rows in failing.items()}


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """(row, part, good, toxic); a doc_id that ``labels`` repeats is good or toxic if one of its rows says so."""
    known = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return rows.join(known, "doc_id", "left").select("row", "part", *(F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")))


def survivors(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Every row once for each set of filters that it passes; ``applied`` names the set.

    Which rows are left depends on the filters that ran, not on their order, so all
    orders share these sets.
    """
    found = rows.withColumn("applied", F.lit(""))
    for name, ids in failing.items():
        passed = found.join(ids, "row", "left_anti").withColumn("applied", F.concat("applied", F.lit(name)))
        found = stored(found.union(passed), "survivors")
    return found


def audit(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What every filter does at every step of every order, by part.

    ``rows`` has row (unique), part, good and toxic; ``failing`` holds the failing
    rows' ids by the filter's name, one letter.  Columns: part, filter_order, step
    (from 1; its filter is that letter of the order), and the part's numbers of rows:
    kept after the step, removed by it, redundant (they fail its filter but were
    removed earlier), unique_fails (they fail no other filter), good_lost and
    toxic_lost (removed here), and shapley (removed by the filter, over all orders).
    Steps that remove nothing have zeros.  Without rows there are no parts.
    """
    names = sorted(failing)
    any_failing = None
    for ids in failing.values():
        any_failing = ids if any_failing is None else any_failing.union(ids)
    # Rows that fail nothing survive everything: they are counted, not joined again.
    touched = stored(rows.join(any_failing, "row", "left_semi"), "failing-rows")
    total = rows.groupBy("part").agg(F.count("*").alias("total"))
    clean = stored(total.join(touched.groupBy("part").agg(F.count("*").alias("touched")), "part", "left").select("part", (F.col("total") - F.coalesce("touched", F.lit(0))).alias("clean")), "clean-rows")
    left = survivors(touched, {name: failing[name] for name in names})

    removed = None
    for name in names:
        gone = left.where(~F.col("applied").contains(name)).join(failing[name], "row", "left_semi").withColumn("filter", F.lit(name))
        removed = gone if removed is None else removed.union(gone)
    removed = stored(
        removed.groupBy("part", "applied", "filter").agg(F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")),
        "removed-rows",
    )
    kept = left.groupBy("part", "applied").agg(F.count("*").alias("left"))

    orders = F.split(F.lit(" ".join(map("".join, permutations(names)))), " ")
    steps = clean.select("part", "clean", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))

    def as_set(last: F.Column) -> F.Column:
        """The first letters of the order, sorted."""
        return F.array_join(F.array_sort(F.split(F.substring("filter_order", 1, last), "")), "")

    steps = steps.withColumns({"filter": F.substring("filter_order", F.col("step"), 1), "before": as_set(F.col("step") - 1), "after": as_set(F.col("step"))})
    others = F.replace(F.lit("".join(names)), F.col("filter"), F.lit(""))
    return (
        steps.join(removed.withColumnRenamed("applied", "before"), ["part", "before", "filter"], "left")
        .join(kept.withColumnRenamed("applied", "after"), ["part", "after"], "left")
        .fillna(0)
        .withColumns({
            "fails": F.max(F.when(F.col("before") == "", F.col("removed"))).over(Window.partitionBy("part", "filter")),
            "unique_fails": F.max(F.when(F.col("before") == others, F.col("removed"))).over(Window.partitionBy("part", "filter")),
            "shapley": F.sum("removed").over(Window.partitionBy("part", "filter")),
        })
        .select(
            "part", "filter_order", "step", (F.col("clean") + F.col("left")).alias("kept"), "removed",
            (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley",
        )
    )
