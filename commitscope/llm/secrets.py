"""Secrets in texts: strong patterns, and weak candidates that complete each other."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.llm.common import stored, with_summary


@dataclass(frozen=True)
class Part:
    """A kind of finding.  ``role`` is its part in a credential; the checked group must be ``least`` long."""

    kind: str
    role: str
    pattern: str
    group: int
    least: int
    strong: bool


# In the order in which findings with the same start are listed.
PARTS = (
    Part("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    Part("access", "identifier", r"AKIA[A-Z0-9]{14,}", 0, 18, True),
    # Most of these are digests of files or commits, which complete no credential.
    Part("hex", "digest", r"[0-9a-f]{16,}", 0, 16, True),
    Part("user", "identifier", r"""(?i)\b(?:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}""", 0, 0, False),
    Part("endpoint", "endpoint", r"""(?i)\b(?:[a-z]{2,10}\+)?(?:https?|s3|ftps?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|srv)://[^\s"'<>]+""", 0, 0, False),
    Part("opaque", "secret", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{24,}", 0, 0, False),
    # Values too short for "assign", with all characters that passwords have.  In prose
    # a colon precedes ordinary words, so there a value needs quotes or a digit and a letter.
    Part(
        "short", "secret",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*(?:=\x20*["']?|:\x20*["']|:\x20*(?=[^\s"'<>,;&]*[0-9])(?=[^\s"'<>,;&]*[a-z]))"""
        r"""(?![A-Za-z0-9+/_.=-]{12})[^\s"'<>,;&]+""",
        0, 0, False,
    ),
)
# Characters between two findings of one credential.
REACH = 300
MASK = "[secret]"


def _matches(part: Part) -> Column:
    """Every match of a pattern: characters since the last one, its length, and that of the checked group."""
    text, pattern = F.coalesce("text", F.lit("")), F.lit(part.pattern)
    gaps = F.split(text, part.pattern, -1)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length)
    checked = F.transform(F.regexp_extract_all(text, pattern, F.lit(part.group)), F.char_length) if part.group else lengths
    return F.when(text.rlike(part.pattern), F.arrays_zip(F.transform(gaps, F.char_length).alias("gap"), lengths.alias("length"), checked.alias("checked")))


def find_parts(documents: DataFrame) -> DataFrame:
    """(doc_id, kind, role, rank, strong, start, end) of all matches long enough; code points, end exclusive."""
    listed = F.array(*(
        F.struct(
            F.lit(rank).alias("rank"), F.lit(p.kind).alias("kind"), F.lit(p.role).alias("role"),
            F.lit(p.strong).alias("strong"), F.lit(p.least).alias("least"), F.col(p.kind).alias("matches"),
        )
        for rank, p in enumerate(PARTS)
    ))
    so_far = Window.partitionBy("doc_id", "rank").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    return (
        documents.select("doc_id", *(_matches(p).alias(p.kind) for p in PARTS))
        .select("doc_id", F.inline(listed))
        .where("matches is not null")
        .select("doc_id", "rank", "kind", "role", "strong", "least", F.posexplode("matches").alias("n", "match"))
        .where("match.length is not null")  # the gap after the last match
        .distinct()
        .withColumn("end", F.sum(F.col("match.gap") + F.col("match.length")).over(so_far))
        .where("match.checked >= least")
        .select("doc_id", "kind", "role", "rank", "strong", (F.col("end") - F.col("match.length")).alias("start"), "end")
    )


def link_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """The strong parts, and each weak one that completes a credential.

    A weak part counts if it overlaps no strong one and parts that complement it
    lie within ``reach`` characters: an identifier for a secret, a secret for an
    identifier, both for an endpoint.  The nearest part of each role before and
    after is looked up in one pass each way, so many parts in one place make no
    pairs.
    """
    before = Window.partitionBy("doc_id").orderBy("start", "end", "rank").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("doc_id").orderBy(F.desc("start"), F.desc("end"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)

    def gap(which: Column) -> Column:
        """Characters to the nearest of these parts; negative where one overlaps."""
        last, following = F.max(F.when(which, F.col("end"))).over(before), F.min(F.when(which, F.col("start"))).over(after)
        return F.least(F.col("start") - last, following - F.col("end"))

    near = {role: F.coalesce(gap(F.col("role") == role) <= reach, F.lit(False)) for role in ("identifier", "secret")}
    complete = (
        F.when(F.col("role") == "secret", near["identifier"]).when(F.col("role") == "identifier", near["secret"]).otherwise(near["identifier"] & near["secret"])
    )
    return (
        parts.withColumns({"complete": complete, "free": F.coalesce(gap(F.col("strong")) >= 0, F.lit(True))})
        .where("strong or (complete and free)")
        .drop("complete", "free")
    )


def secret_spans(documents: DataFrame, reach: int = REACH) -> DataFrame:
    """(doc_id, spans) of the documents with findings: structs (start, rank, end, kind, strong, role) in order.

    Null and empty texts have none.  Rows that repeat a doc_id count as one document.
    """
    return (
        link_parts(stored(find_parts(documents), "secret-parts"), reach)
        .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "strong", "role"))).alias("spans"))
    )


def secret_report(documents: DataFrame, reach: int = REACH) -> DataFrame:
    """Counts and places of the secrets of every document.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the strong
    findings as kind:start:end, joined by commas), spans (all findings as such text).
    """
    report = with_summary(documents.select("doc_id"), secret_spans(documents, reach), "doc_id")
    report = report.withColumn("spans", F.coalesce("spans", F.array().cast(report.schema["spans"].dataType)))
    strong = F.filter("spans", lambda s: s["strong"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return report.select(
        "doc_id",
        *(count(p.kind).alias(f"n_{p.kind}") for p in PARTS if p.strong),
        F.sha2(written(strong), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def mask_secrets(documents: DataFrame, reach: int = REACH) -> DataFrame:
    """The documents with every secret and access key replaced by ``MASK``.

    User names and addresses beside them stay.  Null and empty texts stay as they are,
    and rows that repeat a doc_id are masked alike.  Where there is a column n_chars, it
    is counted anew.
    """
    secret = F.filter("spans", lambda s: s["strong"] | (s["role"] == "secret"))
    hidden = "_spans"
    while hidden in documents.columns:
        hidden += "_"
    found = secret_spans(documents, reach).select("doc_id", secret.alias(hidden)).where(F.size(hidden) > 0)
    rows = with_summary(documents, stored(found, "secret-spans"), "doc_id")
    # Each span yields the clear text since the furthest end before it, and a mask if it reaches further.
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        clear = F.substring(F.col("text"), (done["end"] + 1).cast("int"), F.greatest(span["start"] - done["end"], F.lit(0)).cast("int"))
        return F.when(span["end"] <= done["end"], done).otherwise(
            F.struct(span["end"].alias("end"), F.concat(done["text"], clear, F.when(span["start"] >= done["end"], MASK).otherwise("")).alias("text"))
        )

    masked = F.aggregate(hidden, none, add, lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["end"] + 1).cast("int"), F.char_length("text"))))
    rows = rows.withColumn("text", F.when(F.col(hidden).isNotNull(), masked).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        rows = rows.withColumn("n_chars", F.when(F.col(hidden).isNotNull(), F.char_length("text").cast(kind)).otherwise(F.col("n_chars")))
    return rows.drop(hidden)
