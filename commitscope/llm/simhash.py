"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from commitscope.llm.common import stored, without
from commitscope.llm.components import components

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at once; bounds memory for very long texts.
COUNTED_AT_ONCE = 1 << 16
# Up to so many fingerprints of a bucket are compared pair by pair.
PAIRWISE = 150


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at : at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every document, over its whole text."""

    @F.pandas_udf(LongType())
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Bit masks, one for each choice of ``blocks - max_bits`` blocks.

    Bits that differ lie in at most ``max_bits`` blocks, so two close fingerprints
    agree under at least one mask.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def close_links(fingerprints: DataFrame, max_bits: int, blocks: int = 8) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Fingerprints that agree on a choice of blocks meet in one bucket and are held
    against each other there.  A bucket leaves ``max_bits`` blocks free, so it has
    at most 2 ** (max_bits * 64 / blocks) fingerprints however large a group of
    copies is.  It yields a link from each fingerprint to the smallest one that it
    reaches in the bucket, not all close pairs.
    """
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in block_masks(max_bits, blocks)]

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(choices: pd.Series, members: pd.Series) -> pd.Series:
        return pd.Series([bucket_links(np.asarray(m), ~masks[c] & ((1 << BITS) - 1), max_bits) for c, m in zip(choices, members, strict=True)])

    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))
    return (
        fingerprints.select("fingerprint").distinct()
        .select("fingerprint", F.inline(keys))
        .groupBy("choice", "bits").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select(F.inline(linked("choice", "members")))
        .distinct()
    )


def bucket_links(members: np.ndarray, free: int, max_bits: int) -> list[tuple[int, int]]:
    """Links from each member to the smallest that it reaches by steps of ``max_bits`` or fewer.

    Members are distinct and differ only in the ``free`` bits.
    """
    members = np.sort(members.astype(np.int64))
    if len(members) <= PAIRWISE:
        near = np.bitwise_count((members[:, None] ^ members[None, :]).view(np.uint64)) <= max_bits
        left, right = np.nonzero(np.triu(near, 1))
    else:
        bits = [1 << i for i in range(BITS) if free >> i & 1]
        flips = [sum(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)]
        pairs = []
        for flip in np.array(flips, dtype=np.uint64).view(np.int64):
            other = members ^ flip
            at = np.minimum(np.searchsorted(members, other), len(members) - 1)
            found = np.nonzero((members[at] == other) & (at > np.arange(len(members))))[0]
            pairs.append((found, at[found]))
        left, right = (np.concatenate(side) for side in zip(*pairs, strict=True))
    reach = np.arange(len(members))
    while True:
        low = np.minimum(reach[left], reach[right])
        after = reach.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        after = after[after]
        if (after == reach).all():
            break
        reach = after
    moved = np.nonzero(reach != np.arange(len(members)))[0]
    return list(zip(members[moved].tolist(), members[reach[moved]].tolist(), strict=True))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents belong together when a chain of fingerprints, each within
    ``max_bits`` of the next, joins them; ``component_id`` is the smallest doc_id
    among them.  Texts that are null, empty or only white space share the
    fingerprint zero.  Other columns are ignored.
    """
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    roots = components(close_links(marked, max_bits))
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def one_per_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-copies: of each group the one with the smallest doc_id stays."""
    copies = near_duplicates(documents, shingle_words, max_bits).where(F.col("doc_id") != F.col("component_id"))
    return without(documents, stored(copies.select("doc_id"), "copies"), "doc_id")
