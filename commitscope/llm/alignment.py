"""Which tokens of one tokenizer match which of another, over the same texts.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the
text falls into groups; the tokens of a group are linked with each other.
"""

from __future__ import annotations

import functools
import gc
import hashlib
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from commitscope.llm.common import stored
from commitscope.llm.packing import token_ids

TEXTS_AT_ONCE = 256
# Token ids that remembered windows hold before they are forgotten; bounds a task's memory.
REMEMBERED_IDS = 3_000_000
# Pairs whose counts are sent to all executors, the most frequent ones: some 10 MB.
FREQUENT_PAIRS = 250_000
PAIR_BITS = 32
ALIGNED = pa.schema({
    "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(),
    "links": pa.list_(pa.struct({"pair": pa.int64(), "times": pa.int64()})),
})


class ByteLevel:
    """A tokenizer over bytes, each written as one printable character in its vocabulary."""

    def __init__(self, path: str):
        self.path, self.plain = path, Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.special = [token.content for token in self.plain.get_added_tokens_decoder().values()]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        tokens = (self.plain.id_to_token(i) for i in range(self.plain.get_vocab_size()))
        self.pieces = [bytes(byte_of[c] for c in t) if t not in self.special and all(c in byte_of for c in t) else b"" for t in tokens]

    def ids(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; a special token's name inside one is plain text."""
        named = [any(name in text for name in self.special) for text in texts]
        found = iter(token_ids([t for t, n in zip(texts, named, strict=True) if not n], self.path))
        return [self.plain.encode(t, add_special_tokens=False).ids if n else next(found) for t, n in zip(texts, named, strict=True)]


class Pieces:
    """A tokenizer over word pieces that puts a space before each text and writes unknown characters as bytes."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.pieces = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(self.model.id_to_piece, range(size)))]

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Windows:
    """Alignments of token windows, each worked out once and then looked up by its ids."""

    def __init__(self, length_a: np.ndarray, length_b: np.ndarray):
        self.lengths = length_a, length_b
        numbers = np.array([str(i).encode() for i in range(max(len(length_a), len(length_b)))])
        self.digits = numbers.view(np.uint8).reshape(len(numbers), -1)
        self.forget()

    def forget(self) -> None:
        self.known: dict[tuple, int] = {}
        self.held = 0
        self.written: list[bytes] = []  # each group of a window as a1,a2|b1;
        self.groups, self.links = array("q"), array("q")  # how many a window has
        self.ends, self.pair, self.times = array("q", [0]), array("q"), array("q")  # its id pairs

    def numbers(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> np.ndarray:
        """The number of every window of the ids ``a`` and ``b``, which end before ``to_a`` and ``to_b``; new ones are aligned."""
        from_a, from_b = np.r_[0, to_a[:-1]], np.r_[0, to_b[:-1]]
        first, same = _distinct((a, from_a, to_a - from_a), (b, from_b, to_b - from_b))
        ids_a, ids_b, found, new = a.tolist(), b.tolist(), [], []
        for k, (i, j, m, n) in enumerate(zip(*(x[first].tolist() for x in (from_a, to_a, from_b, to_b)), strict=True)):
            window = tuple(ids_a[i:j]), tuple(ids_b[m:n])
            number = self.known.get(window)
            if number is None:
                number = self.known[window] = len(self.known)
                new.append(k)
            found.append(number)
        if new:
            new = first[new]
            size_a, size_b = (to_a - from_a)[new], (to_b - from_b)[new]
            self._align(a[_spread(from_a[new], size_a)], b[_spread(from_b[new], size_b)], np.cumsum(size_a))
        return np.array(found, np.int64)[same]

    def _align(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> None:
        """Align new windows, whose ids follow each other; a window's ids of ``a`` end before its entry of ``ends``."""
        bytes_a, bytes_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        place = np.searchsorted(bytes_b, bytes_a)
        shared = np.nonzero(bytes_b[place] == bytes_a)[0]
        to_a, to_b = shared + 1, place[shared] + 1
        from_a, from_b = np.r_[0, to_a[:-1]], np.r_[0, to_b[:-1]]
        size_a, size_b = to_a - from_a, to_b - from_b
        last = np.searchsorted(to_a, ends, "right")  # a window's groups end before this one
        groups = np.diff(last, prepend=0)

        # Ids that a long group repeats are multiplied, not paired one by one.
        links = size_a * size_b
        short = np.where(links < 100, links, 0)
        group = np.repeat(np.arange(len(links)), short)
        i, j = np.divmod(_spread(np.zeros(len(short), np.int64), short), size_b[group])
        pair, times = a[from_a[group] + i] << PAIR_BITS | b[from_b[group] + j], np.ones(len(group), np.int64)
        for g in np.nonzero(links >= 100)[0]:
            ids_a, times_a = np.unique(a[from_a[g] : to_a[g]], return_counts=True)
            ids_b, times_b = np.unique(b[from_b[g] : to_b[g]], return_counts=True)
            pair = np.r_[pair, (ids_a[:, None] << PAIR_BITS | ids_b).ravel()]
            times, group = np.r_[times, np.outer(times_a, times_b).ravel()], np.r_[group, np.full(len(ids_a) * len(ids_b), g)]
        order = np.argsort(group, kind="stable")
        held = np.searchsorted(group[order], last)

        # All ids in written order, each followed by its separator.
        ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[np.arange(len(a)) + np.repeat(from_b, size_a)] = a
        ids[np.arange(len(b)) + np.repeat(to_a, size_b)] = b
        marks[to_a + from_b - 1], marks[to_a + to_b - 1] = ord("|"), ord(";")
        text = np.c_[self.digits[ids], marks]
        filled = text != 0
        written = text[filled].tobytes()
        stops = np.cumsum(filled.sum(axis=1))[(to_a + to_b - 1)[last - 1]].tolist()
        self.written.extend(written[i:j] for i, j in zip([0, *stops], stops, strict=False))

        self.held += len(ids)
        self.ends.frombytes((held + self.ends[-1]).tobytes())
        for column, values in ((self.groups, groups), (self.links, np.diff(np.cumsum(links)[last - 1], prepend=0)), (self.pair, pair[order]), (self.times, times[order])):
            column.frombytes(values.astype(np.int64).tobytes())


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size says."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _distinct(*sides: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first of each distinct window, and for every window which of these it equals.

    A side is (ids, where its part of each window starts, how many ids that has).
    """
    key, factor = np.zeros(len(sides[0][1]), np.uint64), np.uint64(0x9E3779B97F4A7C15)
    for ids, start, size in sides:
        powers = np.cumprod(np.full(size.max(initial=0) + 1, factor))
        mixed = (ids.astype(np.uint64) + np.uint64(1)) * factor
        mixed = (mixed ^ mixed >> np.uint64(29)) * powers[_spread(np.zeros(len(size), np.int64), size)]
        key = (key ^ key >> np.uint64(31)) * factor + np.add.reduceat(mixed, start)
    _, first, same = np.unique(key, return_index=True, return_inverse=True)
    for ids, start, size in sides:  # equal hashes are held against the ids
        twin = first[same]
        if (size != size[twin]).any() or (ids != ids[_spread(start[twin], size)]).any():
            return np.arange(len(key)), np.arange(len(key))
    return first, same


def _anchors(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, tables: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Before which ids windows end: at ends that both sides share before tokens that begin with a space, and at each text's last token."""
    length_a, spaced_a, length_b, spaced_b = tables
    ends = []
    for ids, last, length, spaced in ((a, last_a, length_a, spaced_a), (b, last_b, length_b, spaced_b)):
        before = np.r_[spaced[ids[1:]], True]
        before[last] = True
        at = np.nonzero(before)[0]
        ends.append((at + 1, np.cumsum(length[ids])[at]))
    (to_a, bytes_a), (to_b, bytes_b) = ends
    place = np.searchsorted(bytes_b, bytes_a)
    both = np.nonzero(bytes_b[place] == bytes_a)[0]
    return to_a[both], to_b[place[both]]


@functools.cache
def _tools(byte_level: str, pieces: str) -> tuple[ByteLevel, Pieces, tuple[np.ndarray, ...], Windows]:
    """Both tokenizers, their tokens' lengths and leading spaces, and the known windows, for all tasks of a worker."""
    one, other = ByteLevel(byte_level), Pieces(pieces)
    tables = tuple(np.array(t) for side in (one, other) for t in ([*map(len, side.pieces)], [p[:1] == b" " for p in side.pieces]))
    return one, other, tables, Windows(tables[0], tables[2])


def aligned_texts(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Every document's tokens, groups and links (see ``ALIGNED``).

    ``links`` holds each pair of linked ids once, with the number of its links.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other, tables, windows = _tools(byte_level, pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                doc_ids, texts = batch.slice(at, TEXTS_AT_ONCE).to_pydict().values()
                filled = [t or "" for t in texts]
                spaced = [" " + t for t in filled]
                ids_a, ids_b = [], []
                for text, a, b in zip(spaced, one.ids(spaced), other.ids(filled), strict=True):
                    full, a = text.encode(), np.array(a, np.int64)
                    # A byte-level tokenizer only cuts the text, so its length tells.
                    whole = len(text) > 1 and tables[0][a].sum() == len(full) and b"".join(map(other.pieces.__getitem__, b)) == full
                    ids_a.append(a if whole else a[:0])
                    ids_b.append(np.array(b if whole else [], np.int64))
                yield _batch(doc_ids, ids_a, ids_b, tables, windows)
                if windows.held > REMEMBERED_IDS:
                    windows.forget()
                gc.freeze()  # or each search for cycles goes through all known windows

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, from_arrow_schema(ALIGNED))


def _batch(doc_ids: list[int | None], ids_a: list[np.ndarray], ids_b: list[np.ndarray], tables: tuple[np.ndarray, ...], windows: Windows) -> pa.RecordBatch:
    """The texts' windows, and their groups and links, added up by document and pair."""
    n_a, n_b = (np.array([*map(len, ids)]) for ids in (ids_a, ids_b))
    a, b, window, used = np.concatenate(ids_a), np.concatenate(ids_b), np.zeros(0, np.int64), np.zeros(len(doc_ids), np.int64)
    if len(a):
        to_a, to_b = _anchors(a, b, np.cumsum(n_a)[n_a > 0] - 1, np.cumsum(n_b)[n_b > 0] - 1, tables)
        window, used = windows.numbers(a, b, to_a, to_b), np.diff(np.searchsorted(to_a, np.cumsum(n_a), "right"), prepend=0)
    written = map(windows.written.__getitem__, window.tolist())
    digests = [hashlib.sha256(b"".join(islice(written, n))[:-1]).hexdigest() if n else "" for n in used.tolist()]
    groups, links, ends, pair, times = (np.frombuffer(x, np.int64) for x in (windows.groups, windows.links, windows.ends, windows.pair, windows.times))
    owner = np.repeat(np.arange(len(used)), used)
    n_groups, n_links = (np.bincount(owner, x[window], len(used)).astype(np.int64) if len(window) else np.zeros(len(used), np.int64) for x in (groups, links))
    # Each document's distinct windows, then their pairs, then its distinct pairs.
    key, repeated = np.unique(owner * len(ends) + window, return_counts=True)
    owner, window = np.divmod(key, len(ends))
    size = ends[window + 1] - ends[window]
    place = np.repeat(ends[window] - np.cumsum(size) + size, size) + np.arange(size.sum())
    owner, pair, times = np.repeat(owner, size), pair[place], times[place] * np.repeat(repeated, size)
    order = np.lexsort((pair, owner))
    owner, pair, times = owner[order], pair[order], times[order]
    new = np.nonzero(np.r_[True, (owner[1:] != owner[:-1]) | (pair[1:] != pair[:-1])][: len(pair)])[0]
    times = np.add.reduceat(times, new) if len(new) else times
    bounds = np.searchsorted(owner[new], np.arange(len(used) + 1))
    found = pa.StructArray.from_arrays([pa.array(pair[new]), pa.array(times)], ["pair", "times"])
    columns = [doc_ids, n_a, n_b, n_groups, n_links, digests]
    arrays = [pa.array(c, t) for c, t in zip(columns, ALIGNED.types, strict=False)]
    return pa.RecordBatch.from_arrays([*arrays, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)], names=ALIGNED.names)


def alignment_report(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How well every document's tokens match between two tokenizers.

    ``byte_level`` is the file of tokenizer A, which reads a space and the text, and
    ``pieces`` that of B, which adds the space itself.  Columns: doc_id, n_a and n_b
    (tokens), n_groups, n_links (A-B pairs of tokens in the same group), n_best (links
    whose id pair is linked in as many documents as any pair of its A id), count_sum
    (over the links, the number of documents that link their id pair), groups_sha256
    (digest of the groups' ids).  Null and empty texts, and those that a tokenizer does
    not give back byte for byte, have no tokens, zeros and an empty digest.  Rows that
    repeat a doc_id are documents of their own.
    """
    aligned = stored(aligned_texts(documents, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = aligned.select("row", F.inline("links"))
    counts = links.groupBy("pair").agg(F.count("*").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", PAIR_BITS)))
    counts = stored(counts.withColumn("best", F.col("documents") == most), "pair-counts")
    frequent = stored(counts.orderBy(F.desc("documents"), "pair").limit(FREQUENT_PAIRS), "frequent-pairs")
    rare = stored(counts.join(frequent, "pair", "left_anti"), "rare-pairs")

    # Nearly all links are of frequent pairs and need no shuffle; the others meet their counts in a join.
    near = links.join(F.broadcast(frequent), "pair")
    far = links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(rare, "pair")
    sums = near.unionByName(far).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    return aligned.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups_sha256"
    )
