"""Packs tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from commitscope.llm.common import stored

# Pieces that one task packs together.  A few sequences in each such group end
# partly filled: under one in a thousand.
GROUP_PIECES = 20_000
# Texts tokenized at once.
TEXTS_AT_ONCE = 256
PIECE = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()})
# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder's time grows with the square of a run without a split.
LONG_RUN = 2000


@functools.cache
def _encoders(path: str) -> tuple[tiktoken.Encoding, Tokenizer, tuple[str, ...]]:
    """Two encoders of one byte-level BPE vocabulary, a fast one and one for any text, and its special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, special = content["model"]["vocab"], tuple(token["content"] for token in content["added_tokens"])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token) and token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), Tokenizer.from_file(path), special


def token_ids(texts: list[str], tokenizer: str) -> list[list[int]]:
    """The ids of each text, as the tokenizer file gives them: a special token's name inside a text is that token."""
    fast, any_text, special = _encoders(tokenizer)

    def ids(text: str) -> list[int]:
        if _has_long_run(text) or any(name in text for name in special):
            return any_text.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return [ids(text) for text in texts]


def _has_long_run(text: str) -> bool:
    """Whether a run of LONG_RUN characters without a space, or of as many spaces, may be there."""
    words = [*map(len, text.split())]
    return max(words, default=0) >= LONG_RUN or len(text) - sum(words) - len(words) >= LONG_RUN


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's token ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Only a document longer than that is cut: its first piece takes the odd rest,
    all others are full.  ``ids`` holds little-endian unsigned 32-bit numbers and
    ``start`` counts the document's ids before the piece.  Null text is empty.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                doc_ids, texts = batch.slice(at, TEXTS_AT_ONCE).to_pydict().values()
                rows = []
                for doc_id, ids in zip(doc_ids, token_ids([t or "" for t in texts], tokenizer), strict=True):
                    ids = np.array([*ids, end_id], dtype="<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for n, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((doc_id, n, start, end - start, ids[start:end].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE.types, strict=True)], schema=PIECE)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, from_arrow_schema(PIECE))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each piece, placed in the given order.

    Each piece goes where the sum, over all residual gaps, of the squared number of
    open bins with that gap becomes smallest, and into a new bin only if it fits in
    no open one.
    """
    open_bins = np.zeros(capacity + 1, dtype=np.int64)  # by gap; full and new bins don't count
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    never = np.iinfo(np.int64).max
    for i, length in enumerate(lengths.tolist()):
        gain = 2 * open_bins[: capacity + 1 - length] + 1  # by the gap that stays
        gain[0] = 0
        change = gain - 2 * open_bins[length:] + 1
        change[open_bins[length:] == 0] = never
        change[-1] = never - 1  # a new bin
        gap = length + int(change.argmin())
        if gap == capacity:
            bins[i], used = used, used + 1
        else:
            bins[i] = by_gap[gap].pop()
            open_bins[gap] -= 1
        offsets[i] = capacity - gap
        if gap > length:
            by_gap[gap - length].append(int(bins[i]))
            open_bins[gap - length] += 1
    return bins, offsets


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: where each lies in which sequence.

    Only doc_id, piece and length decide.  The pieces are dealt at random into
    groups of about ``GROUP_PIECES``, each packed by itself from its longest piece
    on, so the work is spread evenly whatever the documents are.
    """
    pieces = stored(pieces, "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = sum_of_squares(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(group["lot"].to_numpy() << 32) + bins, offset=offsets).drop(columns="lot")

    lot = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long", "offset long"])
    return pieces.withColumn("lot", lot).groupBy("lot").applyInPandas(pack, schema)


def packed_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The documents' token pieces (see ``token_pieces``), each with its place (see ``place``)."""
    return place(token_pieces(documents, tokenizer, end_id, capacity), capacity)
