"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDER = 3  # bytes of context
# Documents whose bytes are counted for each language, on average: those whose hash is
# below a limit, so the choice does not depend on how the table is laid out.
TRAINING_DOCUMENTS = 1000
# Longer contexts seen less often are left out of the trees.
LEAST_SEEN = 5
SEGMENT_BYTES = 1 << 20
PAD = b" " * ORDER
_ASCII_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letters(text: str) -> bytes:
    """The lower-cased text as UTF-8, with one space for each run of ASCII that isn't letters."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_ASCII_LETTERS_ONLY).split()) + b" "


@dataclass
class ContextTrees:
    """Context trees of all languages, laid out as tables.

    ``node`` gives the deepest context in the trees that the last bytes end in;
    ``cost[language][node, symbol]`` is the code length of the next byte there, in
    nats.  The symbol 0 stands for bytes that training never saw.
    """

    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    cost: np.ndarray

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> ContextTrees:
        """``counts``: (lang, gram, n); a gram is the context and its next byte as one number."""
        languages = sorted(counts["lang"].unique())
        grams = counts["gram"].to_numpy(np.uint32).astype(">u4").view(np.uint8).reshape(-1, ORDER + 1)
        symbol = np.zeros(256, np.int64)
        seen = np.unique(grams)
        symbol[seen] = np.arange(1, len(seen) + 1)
        size = len(seen) + 1
        grams, language, n = symbol[grams], np.searchsorted(languages, counts["lang"]), counts["n"].to_numpy()
        node = np.zeros((size,) * ORDER, np.int32)
        cost: list[np.ndarray] = []
        chance = np.full((len(languages), 1, size), 1 / 256)
        above = np.zeros(1, np.int64)  # each context's row in the tables of the next shorter ones
        rows = 0
        for order in range(ORDER + 1):
            context = np.zeros(len(grams), np.int64)
            for i in range(ORDER - order, ORDER):
                context = context * size + grams[:, i]
            known, row = np.unique(context, return_inverse=True)
            kept = np.bincount(row, n) >= (LEAST_SEEN if order > 1 else 1)
            known, used, row = known[kept], kept[row], (np.cumsum(kept) - 1)[row]
            if order:
                above = np.searchsorted(shorter, known % size ** (order - 1))
            shorter = known
            found = np.zeros((len(languages), len(known), size))
            np.add.at(found, (language[used], row[used], grams[used, -1]), n[used])
            total, kinds = found.sum(axis=2, keepdims=True), (found > 0).sum(axis=2, keepdims=True)
            # A byte seen in the context has its share of all bytes there and of one
            # escape for each kind; any other byte costs the escape and its code in
            # the next shorter context.
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            chance = np.where(found > 0, found / np.maximum(total + kinds, 1), escape * chance[:, above])
            cost.append(-np.log(chance).astype(np.float32))
            at = tuple(known // size ** (order - 1 - i) % size for i in range(order))
            node[(..., *at)] = rows + np.arange(len(known))
            rows += len(known)
        return cls(languages, symbol, node.reshape(-1), np.concatenate(cost, axis=1))

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Nats to code each text in each language, one row per text."""
        sums = np.zeros((len(texts), len(self.languages)))
        waiting, held = [], 0
        for i, text in enumerate(texts):
            for at in range(0, len(text), SEGMENT_BYTES):
                waiting.append((i, (PAD + text[:SEGMENT_BYTES]) if not at else text[at - ORDER : at + SEGMENT_BYTES]))
                held += len(waiting[-1][1])
                if held >= SEGMENT_BYTES:
                    self._add(sums, waiting)
                    waiting, held = [], 0
        if waiting:
            self._add(sums, waiting)
        return sums

    def _add(self, sums: np.ndarray, segments: list[tuple[int, bytes]]) -> None:
        size = self.cost.shape[2]
        symbols = self.symbol[np.frombuffer(b"".join(s for _, s in segments), np.uint8)]
        context = np.zeros(len(symbols) - ORDER, np.int64)
        for i in range(ORDER):
            context = context * size + symbols[i : i - ORDER]
        entry = self.node[context] * np.int64(size) + symbols[ORDER:]
        ends = np.cumsum([len(s) for _, s in segments])
        # A segment's first bytes are context only; its costs end where the next one's context begins.
        bounds = np.stack([np.r_[0, ends[:-1]], ends - ORDER], axis=1).reshape(-1)[:-1]
        owners = [i for i, _ in segments]
        for k in range(len(self.languages)):
            np.add.at(sums[:, k], owners, np.add.reduceat(self.cost[k].reshape(-1)[entry], bounds, dtype=np.float64)[::2])


def gram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each run of bytes, a context and the next byte, occurs by language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                data = np.frombuffer(b"".join(PAD + letters(t) for t in group["text"]), np.uint8).astype(np.uint32)
                gram = np.zeros(len(data) - ORDER, np.uint32)
                for i in range(ORDER + 1):
                    gram = (gram << np.uint32(8)) | data[i : len(data) - ORDER + i]
                grams, n = np.unique(gram, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    return labelled.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def training_documents(labelled: DataFrame, per_language: int) -> DataFrame:
    """(text, lang): all documents of a language with at most ``per_language``, else about that many.

    A hash of doc_id and text chooses them.  Rows without text or lang are left out.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / (1 << 40)
    return labelled.join(sizes, "lang").where(place * F.col("documents") < per_language).select("text", "lang")


def train(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS) -> ContextTrees | None:
    """Context trees from (doc_id, text, lang), with about ``documents_per_language`` documents of each at most.

    None if there are no documents with text and lang.
    """
    counts = gram_counts(training_documents(labelled, documents_per_language)).toPandas()
    return ContextTrees.from_counts(counts) if len(counts) else None


def identify(documents: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``; columns of these names are replaced.

    The language is the one whose trees give the whole text the shortest code, the
    first by name among equals; the score is its probability if all were equally
    likely before.  Text that is null or has no letter is ``und`` with score 0,
    and so is every text if ``trees`` is None.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = shared.value
        for texts in batches:
            known = [i for i, t in enumerate(texts) if trees and t and any(map(str.isalpha, t))]
            languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                lengths = trees.code_lengths([letters(texts.iloc[i]) for i in known])
                best = lengths.argmin(axis=1)
                sure = 1 / np.exp(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
                for i, k, s in zip(known, best, sure, strict=True):
                    languages[i], scores[i] = trees.languages[k], float(s)
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return documents.withColumn("_language", predict("text")).withColumns(
        {"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}
    ).drop("_language")


def held_out() -> F.Column:
    """Whether a document is kept from training: one in four, by a checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
