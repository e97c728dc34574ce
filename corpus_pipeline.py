"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the
last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.llm import language_id, repeated_lines, simhash, source_mixing, token_packing
from staysense.llm.common import documents, stage

MIN_RECOGNISED = 0.5
"""Share of a text's words that must look like a known language, whichever it is."""


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows whose words are mostly recognised. Null texts and texts without a letter go."""
    return language_id.recognised_rows(docs, language_id.train(docs), MIN_RECOGNISED)


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All rows, their texts without the lines that many documents share; one document keeps each such line."""
    text = F.col("remaining.text")
    found = repeated_lines.without_repeated_lines(docs)
    return found.select(F.col("row").withField("text", text).withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)).alias("row")).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return simhash.without_near_duplicates(docs).select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of small sources repeated so that sources reach their weights."""
    return source_mixing.mix_sources(docs)


def packed_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens as pieces with their places in sequences of 1,024 tokens."""
    return token_packing.pack(token_packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language_id", known_language),
    ("line_dedup", unique_lines),
    ("simhash_near_dedup", distinct_documents),
    ("source_mixing", weighted_sources),
    ("best_fit_packing", packed_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents; every stage's result is written before the next reads it."""
    docs = documents(spark, data_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
