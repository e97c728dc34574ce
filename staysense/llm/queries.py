"""Each document operator applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.llm import (
    chat_format,
    exact_copies,
    language_id,
    line_quality,
    markov_lm,
    personal_data,
    repeated_lines,
    simhash,
    source_divergence,
    source_mixing,
    token_packing,
    vector_codes,
)
from staysense.llm.common import documents, in_fold, stage


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (hex) and near-duplicate component of every document."""
    found = simhash.near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy group of every document, and which document of it stays."""
    return exact_copies.exact_copies(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, judged line by line."""
    return line_quality.line_quality(documents(spark, data_dir), with_text=False)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; one fold of seven is held out of training."""
    return markov_lm.score_documents(documents(spark, data_dir), in_fold("doc_id", 7, 2))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of three is held out of training."""
    docs, held_out = documents(spark, data_dir), in_fold("doc_id", 3, 1)
    model = language_id.train(docs.where(~held_out))
    found = language_id.with_language(docs, model, keep=("doc_id", held_out.alias("held_out")))
    return found.select("row.*", "lang_pred", "score")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them others hold too, and the digest of what remains."""
    found = repeated_lines.without_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("row.doc_id", "remaining.n_lines", "remaining.n_dropped", F.col("remaining.text_sha256").alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts of the fixed formats."""
    found = personal_data.personal_data(documents(spark, data_dir))
    counts = (F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.spelled("base"), 256).alias("base_sha256"), personal_data.spelled("concat(base, added)").alias("spans")
    )


def byte_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    return token_packing.pack(token_packing.pieces(documents(spark, data_dir), tokenizer or byte_vocabulary(), with_ids=False))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document once per pass over its source, with its place in the mixed order."""
    docs = documents(spark, data_dir)
    plan, blocks = source_mixing.mixing_plan(docs)
    mixed = source_mixing.mix_by_plan(docs.select("doc_id", "source"), plan, blocks)
    return mixed.select("row.doc_id", "source", "weight", "pass", "block_order", "place")


def source_token_shares(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every source before and after mixing, beside the weight it was meant to get."""
    docs = documents(spark, data_dir)
    sizes = stage(token_packing.token_counts(docs, tokenizer or byte_vocabulary()).select("row.doc_id", "row.source", "tokens"), "token-counts")
    return source_mixing.source_shares(sizes, *source_mixing.mixing_plan(docs))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ, and the words each one over-uses."""
    return source_divergence.source_divergence(documents(spark, data_dir))


def conversation_digests(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Turns and learnt texts of every conversation as digests, read back from its token ids and mask."""
    tokenizer = tokenizer or byte_vocabulary()
    formatted = chat_format.format_conversations(turns, tokenizer)
    learnt = F.array_join("learnt", "")
    return chat_format.read_conversations(formatted, tokenizer).select(
        "conv_id",
        (F.size("parts") / 2).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("parts", lambda p: F.concat(p, F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"),
        F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of its label, and the digest of the codebooks."""
    coded, codebooks = vector_codes.compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c.cast("bigint"))), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
