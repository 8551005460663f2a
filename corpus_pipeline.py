"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes (spark, documents, folder of tables) and returns what the next
one reads.  ``run`` writes every stage's result to the shared work folder, so a
lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.llm import language, overlap, packing, secrets, simhash
from commitscope.llm.common import stored
from commitscope.llm.queries import END_OF_TEXT, SEQUENCE_TOKENS


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; text without letters goes."""
    judged = language.identify(docs, language.train(docs))
    return judged.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return overlap.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secrets.mask_secrets(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.packed_pieces(docs, tokenizer, END_OF_TEXT, SEQUENCE_TOKENS)


STAGES = [
    ("languages", known_language),
    ("near-copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
