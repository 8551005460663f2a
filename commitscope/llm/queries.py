"""The text operators applied to a folder of tables, whole, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.llm import alignment, filter_audit, html_text, language, licenses, overlap, packing, quality, secrets, simhash, urls, warc
from commitscope.session import new_work_dir

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-copies."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL may be crawled.

    A page belongs to the document whose number its path ends in, and is unwanted
    if that one is labelled as of low quality.
    """
    pages, labels = _table(spark, tables, "pages"), _table(spark, tables, "labels")
    number = F.expr("try_cast(regexp_extract(url, '://[^/?#]*[^?#]*/([0-9]+)', 1) as bigint)")
    labelled = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", (F.col("quality") == 0).alias("unwanted"))
    return urls.judge(pages, urls.mine_rules(labelled))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document occurs in the benchmark."""
    return overlap.overlap_report(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document's tokens lie in training sequences, with a checksum of their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_table(spark, tables, "documents"), tokenizer, END_OF_TEXT, SEQUENCE_TOKENS)
    return packing.place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """The places of secrets in every document."""
    return secrets.secret_report(_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from three documents in four."""
    documents = _table(spark, tables, "documents")
    trees = language.train(documents.where(~language.held_out()))
    return language.identify(documents, trees).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The license notices of every document."""
    return licenses.license_report(_table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(_table(spark, tables, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept for training."""
    return quality.judge_quality(_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as web archives give it back: its payload's size and digest, and whether it is stored there."""
    path = new_work_dir(spark, "archives")
    warc.write_archive(_table(spark, tables, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five text filters removes, in every order in which they can run."""
    rows, failing = filter_audit.text_filters(_table(spark, tables, "documents"))
    return filter_audit.audit(filter_audit.with_labels(rows, _table(spark, tables, "labels")), failing)


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How well every document's tokens match between a byte-level tokenizer and one of word pieces."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.alignment_report(_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
