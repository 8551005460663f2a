"""Benchmark passages in training documents, found through a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.llm.common import ALNUM_SEPARATORS, ascii_lower, stored, with_summary, without, words

# Index terms sent to all executors at once: some 10 MB.  A benchmark with more is
# looked up in as many passes over the documents.
TERMS_AT_ONCE = 200_000


def _tokens(text: str) -> F.Column:
    return words(ascii_lower(F.col(text)), ALNUM_SEPARATORS)


def windows(benchmark: DataFrame, width: int) -> DataFrame:
    """(item_id, phrase): every run of ``width`` words of an item; all of a shorter one's words."""
    last = F.greatest(F.size("words") - width, F.lit(0))
    return (
        benchmark.select("item_id", _tokens("text").alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, width))).alias("phrase"))
        .distinct()
    )


def term_counts(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, n): how often each of the terms occurs in all documents."""
    found = _with_terms(documents.select(F.explode(_tokens("text")).alias("term")), terms)
    return found.groupBy("term").agg(F.count("*").alias("n"))


def _with_terms(occurrences: DataFrame, terms: DataFrame) -> DataFrame:
    """The occurrences whose term is among the distinct ``terms``, in passes of a bounded size."""
    passes = -(-terms.count() // TERMS_AT_ONCE) or 1
    found = None
    for i in range(passes):
        part = terms.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == i)
        hits = occurrences.join(F.broadcast(part), "term", "left_semi")
        found = hits if found is None else found.union(hits)
    return found


def postings(documents: DataFrame, terms: DataFrame, width: int) -> DataFrame:
    """(term, doc_id, position, before, after): where the terms stand in the documents.

    ``before`` and ``after`` are the up to ``width - 1`` words around, so lists of
    other terms can be intersected at any offset without the documents.
    """
    found = documents.select("doc_id", _tokens("text").alias("words")).select("doc_id", "words", F.posexplode("words").alias("position", "term"))
    start = F.greatest(F.col("position") - (width - 1), F.lit(0))
    return _with_terms(found, terms).select(
        "term", "doc_id", "position",
        F.slice("words", start + 1, F.col("position") - start).alias("before"),
        F.slice("words", F.col("position") + 2, width - 1).alias("after"),
    )


def find_phrases(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> tuple[DataFrame, DataFrame]:
    """Where benchmark windows occur: (doc_id, phrase_id, start, length, exact), and (phrase_id, item_id).

    Each window is looked up by its rarest word in the documents.  The word's
    postings, moved by its offset in the window, are intersected with those of the
    other words: ``exact`` if all stand in their places, else a near match, where
    all of them stand within ``width - 1`` words of the rarest one, in any order.
    """
    listed = stored(windows(benchmark, width).withColumn("phrase_id", F.xxhash64("phrase")), "windows")
    phrases = listed.select("phrase_id", "phrase").distinct()
    terms = phrases.select("phrase_id", "phrase", F.posexplode("phrase").alias("offset", "term"))
    counts = stored(term_counts(documents, stored(terms.select("term").distinct(), "terms")), "term-counts")
    rarest = stored(
        terms.join(counts, "term", "left")
        .groupBy("phrase_id", "phrase")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")).alias("rarest"))
        .where("rarest.n > 0")
        .select("phrase_id", "phrase", "rarest.offset", "rarest.term"),
        "rarest-terms",
    )
    index = stored(postings(documents, stored(rarest.select("term").distinct(), "index-terms"), width), "postings")
    here = F.concat("before", F.array("term"), "after")
    found = index.join(rarest, "term").select(
        "doc_id", "phrase_id",
        (F.col("position") - F.col("offset")).alias("start"),
        F.size("phrase").alias("length"),
        (
            (F.size("before") >= F.col("offset"))
            & (F.slice(here, F.greatest(F.size("before") - F.col("offset"), F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
        ).alias("exact"),
        (F.size(F.array_except("phrase", here)) == 0).alias("near"),
    )
    return found.where("near").drop("near"), listed.select("phrase_id", "item_id")


def overlap_report(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """How much of every document occurs in the benchmark.

    Columns: doc_id, n_words, n_hit (words inside any exact occurrence of a
    window), n_items and items_sha256 (the benchmark items with such a window, as
    count and digest of their sorted ids), contaminated (n_hit > 0), and n_near
    (near matches).  Texts that are null or empty have no words and no hits.  Rows
    that repeat a doc_id count as one document; items may repeat.
    """
    found, items = find_phrases(documents, benchmark, width)
    found = stored(found, "phrases-found")
    exact = found.where("exact")
    # Hit words by document: each occurrence adds what lies beyond all before it.
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.col("start") + F.col("length")).over(before), F.lit(0))
    hit = (
        exact.select("doc_id", "start", "length").distinct()
        .select("doc_id", (F.col("start") + F.col("length") - F.greatest("start", covered)).alias("more"))
        .groupBy("doc_id").agg(F.sum(F.greatest("more", F.lit(0))).alias("n_hit"))
    )
    named = (
        exact.select("doc_id", "phrase_id").distinct().join(items, "phrase_id").select("doc_id", F.col("item_id").cast("string").alias("item")).distinct()
        .groupBy("doc_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    near = found.where("not exact").groupBy("doc_id").agg(F.count("*").alias("n_near"))
    report = documents.select("doc_id", F.size(_tokens("text")).cast("long").alias("n_words"))
    for summary in (hit, named, near):
        report = with_summary(report, summary, "doc_id")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return report.select(
        "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents that hold no benchmark window."""
    found, _ = find_phrases(documents, benchmark, width)
    return without(documents, stored(found.where("exact").select("doc_id").distinct(), "overlapping"), "doc_id")
