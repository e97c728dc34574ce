"""Exact duplicates, with texts that have very many copies handled apart.

A Misra-Gries summary finds the digests that fill a large share of the table.
Their winners are few, so they are broadcast and matched where the rows lie;
only the other digests are shuffled, and none of their groups is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysense.llm.common import map_batches, stage

COUNTERS = 2048
"""Counters of a Misra-Gries summary: the most digests that can be broadcast."""


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space made one space; null counts as empty.

    A single space matches neither branch, so ordinary prose is left in place.
    """
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++", " ")


def misra_gries(batches: Iterator[pd.Series], counters: int) -> pd.Series:
    """Counts by value, each at most (rows / (counters + 1)) below the true count; at most ``counters`` values."""
    summary = pd.Series(dtype="int64")
    for values in batches:
        summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
        if len(summary) > counters:
            summary = summary - summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > 0]
    return summary


def frequent(rows: DataFrame, column: str, counters: int = COUNTERS) -> DataFrame:
    """Values of a binary ``column`` that may fill over 2 / (counters + 1) of ``rows``.

    Every such value is included and at most ``counters`` are returned: the
    summaries' counts add up to no more than the number of rows, and they
    understate a value by no more than rows / (counters + 1) in all.
    """
    total = rows.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        found = misra_gries((b.column(0).to_pandas() for b in batches), counters)
        yield {"value": found.index.tolist(), "n": found.tolist()}

    counts = map_batches(rows.select(column), run, "value binary, n bigint").groupBy("value").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") * (counters + 1) > total).select(F.col("value").alias(column))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are copies when they are equal after ``normalized``; the row with
    the smallest id stays. Null and empty texts are copies of each other.
    Rows that repeat an id count as rows of the group and share that id's
    fate. Null ids never win over others; a group of null ids only has a null
    ``keep_id`` and is kept.
    """
    digests = stage(
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.unhex(F.sha2(normalized(F.col(text_col)), 256)).alias("digest")), "text-digests"
    )
    winner = (F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    hot = digests.join(F.broadcast(frequent(digests, "digest", counters)), "digest").groupBy("digest").agg(*winner)
    hot = stage(hot.withColumn("hot", F.lit(True)), "frequent-texts")

    marked = digests.join(F.broadcast(hot), "digest", "left")
    group = Window.partitionBy("digest")
    rest = marked.where("hot is null").select(
        "doc_id", "digest", F.min("doc_id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size")
    )
    return (
        marked.where("hot").select("doc_id", "digest", "keep_id", "group_size")
        .unionByName(rest)
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
    )
