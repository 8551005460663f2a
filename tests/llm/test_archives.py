"""Web archives: what is written comes back, also where payloads look like records."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from commitscope.llm import warc

MARK = warc.VERSION
# Made-up pages, some with text that could start a record.
RECORD = f"x {MARK}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n{MARK}junk"
PAGES = [
    (1, "http://a/1", "<p>" + "é" * 80), (2, "http://a/2\r\nWARC-Type: x", "<p>" + "é" * 80), (3, None, None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
    (7, "u", RECORD), (8, "u", RECORD * 30), (9, "u", RECORD * 30), (None, "u", RECORD * 30), (10, "u", MARK * 700), (11, "u", MARK), (12, "u", "end\r\n\r\n"),
    (1, "http://a/1", "<p>" + "é" * 80), (13, "u", f"{MARK}Content-Length: 99999999999999999999\r\n\r\n{MARK}Content-Length: -40\r\n\r\n"),
]


def expected(page_id, html):
    same = [i for i, _, other in PAGES if i is not None and (other or "") == (html or "")]
    payload = (html or "").encode()
    revisit = len(payload) >= 100 and page_id != min(same)
    return page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", min(same) if revisit else None


@pytest.fixture
def small_stretches(spark):
    """Files are read in stretches that cut records and marks."""
    names = {"spark.sql.files.maxPartitionBytes": "1501", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("archives", [1, 4])
def test_pages_come_back(spark, tmp_path, small_stretches, archives):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumns({"content": F.lit("x"), "digest": F.lit("x")})
    warc.write_archive(pages.repartition(archives), f"{tmp_path}/archive")
    found = warc.read_archive(spark, f"{tmp_path}/archive").collect()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=str) == sorted((expected(i, html) for i, _, html in PAGES), key=str)
    assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in found if r.record_type == "response")
    assert {r.url for r in found if r.page_id in (2, 3)} == {"http://a/2%0D%0AWARC-Type: x", None}


def test_archive_cut_short(spark, tmp_path):
    """Records before the damage are kept; the made-up file ends inside its third one."""
    warc.write_archive(spark.createDataFrame([(i, "u", f"page {i}") for i in range(3)], "page_id long, url string, html string").coalesce(1), f"{tmp_path}/whole")
    text = "".join(r.value for r in spark.read.text(f"{tmp_path}/whole", wholetext=True).collect())
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc").write_bytes(text.encode()[:-9])
    kept = warc.read_archive(spark, f"{tmp_path}/cut")
    assert kept.count() == 2
