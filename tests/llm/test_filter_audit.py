"""The audit of text filters against running them one after another, on made-up texts."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from commitscope.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(120))
TEXTS = [LONG, LONG, LONG, LONG.upper(), LONG + " #", "short", "short", "SHORT", None, "", "a a a a #", "word " * 150, LONG.upper() + " %", LONG + " same", None]
ROWS = [(i, t, ("en", "de", None)[i % 3]) for i, t in enumerate(TEXTS)] + [(0, LONG, "en"), (None, LONG, "en"), (None, "only here", None)]
LABELS = [(i, i % 2, int(i % 5 == 0)) for i in range(10)] + [(1, 0, 1), (None, 1, 1), (3, None, None)]


def fails(name: str, doc_id: int | None, text: str | None) -> bool:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in ROWS),
    }[name]


def test_every_order_step_by_step(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, lang string").repartition(3).withColumns({n: F.lit("x") for n in ("row", "part", "A", "words")})
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows, failing = filter_audit.text_filters(documents)
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(filter_audit.with_labels(rows, labels), failing).collect()}

    good, toxic = ({i for i, *values in LABELS if i is not None and values[k] == 1} for k in (0, 1))
    expected, shapley = {}, {}
    for part in ("en", "de", ""):
        own = [(n, doc_id, {f for f in "ABCDE" if fails(f, doc_id, text)}) for n, (doc_id, text, lang) in enumerate(ROWS) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[2]]
                redundant = sum(name in x[2] for x in own) - len(gone)
                left = [x for x in left if name not in x[2]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), redundant, sum(x[2] == {name} for x in own), sum(x[1] in good for x in gone), sum(x[1] in toxic for x in gone),
                )
    assert found == {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}
