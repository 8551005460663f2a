"""URL verdicts: written rules first, then rules mined from labelled URLs."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitscope.llm.common import ascii_lower, stored, with_summary

# (host, path, verdict): fits the host and its subdomains where the path starts so.
WRITTEN_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
MIN_CONFIDENCE = 0.8
# Unwanted URLs that a rule rests on at least, in a table of any size.
LEAST_URLS = 20
# Labelled URLs that combinations are mined from, on average, if a table has more.  It
# bounds the frequent tokens that FP-growth gathers.  Single tokens are counted in all.
COMBINED_URLS = 1_000_000
UNWANTED = "label=unwanted"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path; both empty for null or a text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def tokens(host: Column, path: Column) -> Column:
    """The parts of host and path, each once.  Numbers name single pages and are left out."""

    def parts(text: Column, separators: str, prefix: str) -> Column:
        found = F.filter(F.split(text, separators), lambda t: (t != "") & ~t.rlike(r"^\d+(\.\w+)?$"))
        return F.transform(found, lambda t: F.concat(F.lit(prefix), t))

    return F.array_distinct(F.concat(parts(host, r"\.", "host="), parts(path, "/", "path=")))


def mine_rules(labelled: DataFrame, min_confidence: float = MIN_CONFIDENCE, combined_urls: int = COMBINED_URLS) -> DataFrame:
    """(antecedent, confidence): tokens and token combinations whose URLs are mostly unwanted.

    ``labelled`` has url and a boolean unwanted; rows with a null are left out.  A
    rule holds for at least ``LEAST_URLS`` unwanted URLs.  ``antecedent`` lists what
    a URL must hold, each part as the tokens of which any one will do: tokens that
    always occur together, such as the folders of a deep path, are one part.  Parts
    are judged alone first; FP-growth then finds combinations of the others, in
    ``combined_urls`` URLs or all if there are fewer.  The work can double with each
    further such part that ``LEAST_URLS`` URLs share.
    """
    known = labelled.where(F.col("unwanted").isNotNull() & F.col("url").isNotNull())
    known = stored(known.select(F.monotonically_increasing_id().alias("row"), tokens(*host_and_path(F.col("url"))).alias("tokens"), "unwanted"), "labelled-urls")
    each = known.select("row", "unwanted", F.explode("tokens").alias("token"))
    # Two sums over the hashes of a token's URLs tell whether two tokens have the same.
    urls = [F.bit_xor(F.xxhash64("row", F.lit(seed))).alias(f"urls{seed}") for seed in (1, 2)]
    counts = each.groupBy("token").agg(F.count_if("unwanted").alias("hits"), F.count("*").alias("urls"), *urls).where(F.col("hits") >= LEAST_URLS)
    parts = stored(
        counts.groupBy("hits", "urls", "urls1", "urls2").agg(F.array_sort(F.collect_list("token")).alias("part"))
        .select("part", F.col("part")[0].alias("name"), (F.col("hits") / F.col("urls")).alias("confidence")),
        "url-parts",
    )
    single = parts.where(F.col("confidence") >= min_confidence).select(F.array("part").alias("antecedent"), "confidence")
    unsure = parts.where(F.col("confidence") < min_confidence).select("name", "part")

    chosen = F.pmod(F.xxhash64("row"), F.lit(1 << 40)) / (1 << 40) * max(known.count(), 1) < combined_urls
    baskets = stored(
        each.where(chosen).join(unsure.select(F.col("name").alias("token")), "token")
        .groupBy("row").agg(F.collect_list("token").alias("items"), F.bool_or("unwanted").alias("unwanted"))
        .where(F.size("items") > 1)
        .select(F.when(F.col("unwanted"), F.array_append("items", F.lit(UNWANTED))).otherwise(F.col("items")).alias("items")),
        "baskets",
    )
    # FP-growth rounds the count up; half a URL less keeps it exact.
    support = min(1.0, (LEAST_URLS - 0.5) / max(baskets.count(), 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where((F.col("consequent") == F.array(F.lit(UNWANTED))) & (F.size("antecedent") > 1))
    combined = (
        found.select(F.array_sort("antecedent").alias("names"), "confidence", F.explode("antecedent").alias("name")).join(unsure, "name")
        .groupBy("names", "confidence").agg(F.array_sort(F.collect_list("part")).alias("antecedent"))
    )
    return single.unionByName(combined.select("antecedent", "confidence"))


def matched(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, confidence): the sets that hold all parts of a rule, with the surest rule's confidence.

    Each rule is indexed under the one of its parts that the fewest rules have, so
    a common token such as a top-level domain brings few candidates.
    """
    listed = rules.select("antecedent", "confidence", F.explode("antecedent").alias("part"))
    index = (
        listed.join(listed.groupBy("part").agg(F.count("*").alias("rules")), "part")
        .groupBy("antecedent").agg(F.min_by("part", F.struct("rules", "part")).alias("part"), F.max("confidence").alias("confidence"))
        .select("antecedent", "confidence", F.explode("part").alias("token"))
    )
    return (
        token_sets.select("tokens", F.explode("tokens").alias("token"))
        .join(stored(index, "url-rules"), "token")
        .where(F.forall("antecedent", lambda part: F.arrays_overlap(part, F.col("tokens"))))
        .groupBy("tokens").agg(F.max("confidence").alias("confidence"))
    )


def judge(pages: DataFrame, rules: DataFrame, written: tuple[tuple[str, str, str], ...] = WRITTEN_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, confidence) of every page, by its ``url``.

    The longest written rule that fits decides.  Where none does, ``rule`` is null
    and a URL that holds all parts of a mined rule is blocked with that rule's
    confidence, any other allowed.  A null url has neither host nor path and is
    allowed.  Repeated rows are each judged.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(written, key=lambda r: len(r[0] + r[1])):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + rule_host) & F.col("path").startswith(rule_path)
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(rule_verdict)).otherwise(verdict)
    judged = stored(
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumns({"rule": rule, "written": verdict})
        .withColumn("tokens", F.when(F.col("rule").isNull(), F.array_sort(tokens(F.col("host"), F.col("path"))))),
        "urls",
    )
    unwanted = matched(judged.where("tokens is not null").select("tokens").distinct(), rules)
    mined = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return with_summary(judged, unwanted, "tokens").select(
        "page_id", "host", "path", "rule", F.coalesce("written", mined).alias("verdict"), "confidence"
    )
