"""Aligned tokens against groups found by comparing all byte offsets, on made-up texts."""

from __future__ import annotations

import os
from collections import Counter
from itertools import pairwise

import numpy as np
import plain_python as plain
from pyspark.sql import functions as F

from commitscope.llm import alignment

TEXTS = [
    None, "", " ", "one", "The quick brown fox jumps over the lazy dog.", "The quick brown fox!", " two  spaces\n\nnew line\ttab", "one <|endoftext|> two <s> x </s>",
    "a▁b", "日本語テキスト 🙂🙂 naïve ÉÀ", "x" * 3000, "0123456789abcdef 3.14159 foo_bar(baz)", "the the the the", "unbelievably " * 300,
]


def test_tokens_groups_and_links(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 5)  # most pairs meet their counts in the join
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = [*enumerate(TEXTS), (4, TEXTS[4]), (None, TEXTS[5])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumns({n: F.lit("x") for n in ("row", "links", "pair")})
    found = sorted((tuple(r) for r in alignment.alignment_report(documents, *paths).collect()), key=str)

    sides = alignment.ByteLevel(paths[0]), alignment.Pieces(paths[1])
    groups = [plain.token_groups(text, *sides) for _, text in rows]
    links = [[(i, k) for a, b in own for i in a for k in b] for own in groups]
    documents_with = Counter(pair for own in links for pair in set(own))
    most = {}
    for (a, _), n in documents_with.items():
        most[a] = max(most.get(a, 0), n)
    expected = [
        (
            doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(linked),
            sum(documents_with[p] == most[p[0]] for p in linked), sum(documents_with[p] for p in linked),
            plain.sha(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)) if own else "",
        )
        for (doc_id, _), own, linked in zip(rows, groups, links, strict=True)
    ]
    assert found == sorted(expected, key=str)
    assert {r[0] for r in expected if not r[1]} == {0, 1, 8}


def numbers(windows, *given):
    """The numbers that windows, each (ids of one side, ids of the other), get when they follow each other."""
    a, b = ([ids for w in given for ids in w[side]] for side in (0, 1))
    ends = (np.cumsum([len(w[side]) for w in given]) for side in (0, 1))
    return windows.numbers(np.array(a), np.array(b), *ends).tolist()


def test_long_group_counts_repeated_ids():
    """Tokens of 3 bytes against tokens of 2 with one of 1 in front share few ends."""
    lengths = np.array([1, 2, 3])
    windows = alignment.Windows(lengths, lengths)
    shifted = (0, *(1,) * 60, 0), (1,) * 61
    mixed, far, one, again = numbers(windows, ((2,) * 81 + (0,), (1,) * 122), shifted, ((0,), (0,)), shifted)
    assert far == again and [windows.links[n] for n in (mixed, far, one)] == [40 * 2 * 3 + 2 * 2, 62 * 61, 1]
    assert [sum(windows.times[i:j]) for i, j in pairwise(windows.ends)] == list(windows.links)
    assert windows.ends[far + 1] - windows.ends[far] == 2


def test_forgotten_windows_are_worked_out_again():
    lengths = np.array([1, 2, 3])
    windows = alignment.Windows(lengths, lengths)
    assert numbers(windows, ((0, 1), (2,))) == [0] and windows.known == {((0, 1), (2,)): 0}
    assert windows.written == [b"0,1|2;"] and list(windows.links) == [2]
    windows.forget()
    assert [windows.written[n] for n in numbers(windows, ((1,), (0, 0)), ((0, 1), (2,)))] == [b"1|0,0;", b"0,1|2;"]


def test_windows_are_told_apart_by_order_and_length():
    ids, start, size = np.array([1, 2, 2, 1, 1, 2, 1]), np.array([0, 2, 4, 6]), np.array([2, 2, 2, 1])
    first, same = alignment._distinct((ids, start, size), (ids, start, size))
    assert first[same].tolist() == [0, 1, 0, 3]
