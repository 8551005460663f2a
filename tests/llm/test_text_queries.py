"""The queries and the pipeline over whole tables: empty ones and small ones."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

from commitscope.llm import queries

NAMES = """near_duplicate_groups url_verdicts benchmark_overlap packed_sequences secret_findings document_languages license_notices
page_texts quality_verdicts archived_pages filter_interactions token_alignment""".split()
TABLES = ("documents", "pages", "benchmark", "labels")


def small(name: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{small()}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_empty_tables(spark, empty_tables, name):
    assert getattr(queries, name)(spark, empty_tables).collect() == []


def test_pipeline_over_an_empty_table(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).collect() == []


@pytest.mark.parametrize("name", [n for n in NAMES if n != "filter_interactions"])
def test_one_row_for_each_row_of_odd_tables(spark, name):
    """Nulls and repeated rows are answered like any others."""
    table = "pages" if name in ("url_verdicts", "page_texts", "archived_pages") else "documents"
    found = getattr(queries, name)(spark, small("odd"))
    rows = spark.read.parquet(f"{small('odd')}/{table}.parquet").count()
    assert found.count() == rows if name != "packed_sequences" else found.where("piece = 0").count() == rows


def test_pipeline_keeps_columns_and_shrinks(spark):
    docs = spark.read.parquet(f"{small()}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, small())
        assert docs_after.columns == docs.columns
        docs = docs_after
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0
