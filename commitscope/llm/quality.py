"""Quality rules: fixed limits, then robust multivariate outliers by language and source."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitscope.llm.common import SPACE_SEPARATORS, stored, with_summary, words

SYMBOLS = r"[#*$%&|<>]"
RUN = 5  # words of a window that counts as repeated
MIN_WORDS = 10
MAX_REPEATED = 0.2

# What is held against other documents, each with the least standard deviation that
# counts: below it, differences are of no matter however alike most documents are.
# For repeated words it lets a text near MAX_REPEATED pass if nothing else is odd.
FEATURES = {
    "word_length": (lambda: F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1)) + 1), 0.15),
    "symbols": (lambda: F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))), 0.3),
    "same_lines": (lambda: F.log1p(100 * F.col("n_dup_lines") / F.greatest("n_words", F.lit(1))), 0.3),
    "repeated": (lambda: F.log1p(100 * F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))), 0.8),
}
KEPT_SHARE = 0.75  # of a group's documents that its estimate rests on
CHANCE = 1e-6  # of a regular document to be rejected, if features were normal
MIN_GROUP = 100
STEPS = 4


def text_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) over whole texts.

    Words stand between ASCII white space.  ``n_symbols`` counts characters of
    ``SYMBOLS``, ``n_dup_lines`` lines with a word that equal an earlier one, and
    ``n_repeat_words`` words inside a window of ``RUN`` words that the text has
    twice or more.  Null and empty texts count zero everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.slice(
        F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, RUN)))),
        1, F.greatest(F.size("words") - (RUN - 1), F.lit(0)),
    )
    counted = (
        documents.select("doc_id", "lang", "source", words(text, SPACE_SEPARATORS).alias("words"), F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"), filled.alias("lines"))
        .select(
            "doc_id", "lang", "source", "n_symbols",
            F.size("words").alias("n_words"),
            F.char_length(F.array_join("words", "")).alias("word_chars"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            windows.alias("windows"),
        )
        # Only texts that repeat a window need the places.
        .withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows")))
        .withColumn("windows", F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
        .withColumn("places", _repeated_places())
        .withColumn("n_repeat_words", _covered())
    )
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select("doc_id", "lang", "source", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names))


def _repeated_places() -> Column:
    """Where windows start whose hash comes twice or more, in order; ``windows`` is sorted by hash."""

    def again(window: Column, i: Column) -> Column:
        return (window["hash"] == F.get("windows", i - 1)["hash"]) | (window["hash"] == F.get("windows", i + 1)["hash"])

    return F.array_sort(F.transform(F.filter("windows", lambda w, i: F.coalesce(again(w, i), F.lit(False))), lambda w: w["at"]))


def _covered() -> Column:
    """Words in the windows that start at ``places``."""
    added = F.transform("places", lambda at, i: F.least(F.lit(RUN), F.coalesce(F.get("places", i + 1) - at, F.lit(RUN))))
    return F.aggregate(added, F.lit(0), lambda total, n: total + n)


def cutoff(chance: float, features: int) -> float:
    """The squared distance that a normal vector exceeds with this chance (Wilson and Hilferty's approximation)."""
    share = 2 / (9 * features)
    return features * (1 - share + NormalDist().inv_cdf(1 - chance) * share**0.5) ** 3


def consistency_factor(share: float, features: int) -> float:
    """How much larger a normal table's covariance is than that of its ``share`` of rows nearest to the centre."""
    spread = 2 / (9 * (features + 2))
    nearest = ((cutoff(1 - share, features) / (features + 2)) ** (1 / 3) - 1 + spread) / spread**0.5
    return share / NormalDist().cdf(nearest)


def _distance(rows: DataFrame) -> DataFrame:
    """Adds ``distance``, squared, from the group's centre ``m_`` and the lower triangle ``l_`` of its scatter's root."""
    names = list(FEATURES)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"y_{b}")
        rows = rows.withColumn(f"y_{a}", rest / F.col(f"l_{a}_{a}"))
    return rows.withColumn("distance", sum((F.col(f"y_{a}") ** 2 for a in names), F.lit(0.0))).drop(*(f"y_{a}" for a in names))


def _root(groups: DataFrame) -> DataFrame:
    """Adds the lower triangular root ``l_`` of each group's covariance ``c_`` (Cholesky)."""
    names = list(FEATURES)
    for i, a in enumerate(names):
        for b in names[: i + 1]:
            rest = F.col(f"c_{a}_{b}")
            for k in names[: names.index(b)]:
                rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            least = FEATURES[a][1]
            groups = groups.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(least**2))) if a == b else rest / F.col(f"l_{b}_{b}"))
    return groups


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre and scatter root of each group, from the ``KEPT_SHARE`` of its rows nearest to the centre."""
    names = list(FEATURES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    factor = consistency_factor(KEPT_SHARE, len(names))
    groups = rows.groupBy("group").agg(*(F.avg(a).alias(f"m_{a}") for a in names), *((factor * F.covar_pop(a, b)).alias(f"c_{a}_{b}") for a, b in pairs))
    return _root(groups).drop(*(f"c_{a}_{b}" for a, b in pairs))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of each ``group``: centre and scatter root.

    Starts from medians and median deviations, then again and again estimates from
    the ``KEPT_SHARE`` of rows nearest to the last estimate; no step enlarges the
    determinant.
    """
    names = list(FEATURES)
    medians = stored(rows.groupBy("group").agg(*(F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in names)), "medians")
    spread = rows.join(medians, "group").groupBy("group").agg(
        *(F.first(f"m_{a}").alias(f"m_{a}") for a in names),
        *(F.greatest(1.4826 * F.percentile_approx(F.abs(F.col(a) - F.col(f"m_{a}")), 0.5, 1000), F.lit(FEATURES[a][1])).alias(f"l_{a}_{a}") for a in names),
    )
    now = stored(spread.withColumns({f"l_{a}_{b}": F.lit(0.0) for i, a in enumerate(names) for b in names[:i]}), "estimates")
    for _ in range(STEPS):
        near = _distance(rows.join(now, "group")).select("group", *names, "distance")
        limits = stored(near.groupBy("group").agg(F.percentile_approx("distance", KEPT_SHARE, 1000).alias("limit")), "limits")
        now = stored(_estimates(near.join(limits, "group").where("distance <= limit")), "estimates")
    return now


def judge_quality(documents: DataFrame, chance: float = CHANCE) -> DataFrame:
    """The statistics of every document with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED`` of
    them in repeated windows.  Of the rest, those are rejected whose features lie
    further from the centre of their language and source than ``chance`` allows.
    Sources with under ``MIN_GROUP`` such documents are judged together within
    their language, languages with under ``MIN_GROUP`` in these together.  Null
    languages and sources are groups of their own.  Every repeated row counts and
    is judged.
    """
    rows = stored(text_statistics(documents), "statistics").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    )
    rows = rows.withColumns({name: feature() for name, (feature, _) in FEATURES.items()}).withColumn("group", F.struct("lang", "source"))
    regular = rows.where("not base_failed")
    for wider in (F.struct("lang", F.lit(None).cast("string").alias("source")), F.struct(F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"))):
        large = stored(regular.groupBy("group").agg(F.count("*").alias("n")), "group-sizes").withColumn("large", F.col("n") >= MIN_GROUP).drop("n")
        rows = with_summary(rows, large, "group").withColumn("group", F.when(F.col("large"), F.col("group")).otherwise(wider)).drop("large")
        regular = rows.where("not base_failed")
    rows = stored(rows, "grouped-statistics")
    judged = _distance(with_summary(rows, robust_estimates(rows.where("not base_failed")), "group"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff(chance, len(FEATURES)))
    return judged.withColumn("kept", kept).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
