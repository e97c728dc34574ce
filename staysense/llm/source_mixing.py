"""Mixing sources to target weights by temperature.

Each source's share of the words is raised to an exponent between 0 (all
sources alike) and 1 (as they come). Bisection finds the exponent at which no
source is repeated more often than allowed, or at which the weights reach a
given entropy. The weights are then met by reading each source's blocks of
documents in a new random order per pass until its budget is spent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysense.llm.common import WHITESPACE, stage
from staysense.session import attach_scalars

MAX_PASSES = 1.5
BISECTION_STEPS = 20
BLOCK_WORDS = 1_000_000
SEED = 17


def word_count(text: Column) -> Column:
    """Words of a text, as the measure of its size; 1 for a null or blank text."""
    return F.size(F.split(F.trim(F.coalesce(text.cast("string"), F.lit(""))), f"{WHITESPACE}+")).cast("bigint")


def bisect(holds: Callable[[float], bool], good: float, bad: float) -> float:
    """The exponent nearest to ``bad`` at which ``holds`` is still true, coming from ``good``."""
    if holds(bad):
        return bad
    for _ in range(BISECTION_STEPS):
        middle = (good + bad) / 2
        good, bad = (middle, bad) if holds(middle) else (good, middle)
    return good


def temperature(sources: DataFrame, max_passes: float = MAX_PASSES, target_entropy: float | None = None) -> float:
    """The exponent for ``sources`` (source, words).

    Without a target, the smallest one at which the smallest source is read at
    most ``max_passes`` times for each time the largest is. With one, the
    largest at which the weights' entropy in nats reaches ``target_entropy``,
    or 0 where even equal weights fall short. 1 if there is no source.
    """
    total, top, least = sources.agg(F.sum("words"), F.max("words"), F.min("words")).first()
    if total is None:
        return 1.0
    if target_entropy is None:
        return bisect(lambda e: math.pow(top / least, 1 - e) <= max_passes, 1.0, 0.0)

    def reached(exponent: float) -> bool:
        powered = F.pow(F.col("words") / total, F.lit(exponent))
        return sources.agg(F.log(F.sum(powered)) - F.sum(powered * F.log(powered)) / F.sum(powered)).first()[0] >= target_entropy

    return bisect(reached, 0.0, 1.0)


def with_block(docs: DataFrame, blocks: int, id_col: str, source_col: str) -> DataFrame:
    """Packs each row as ``row`` beside its source, block and random place, so no column can clash."""
    place = F.xxhash64(F.col(id_col), F.lit(SEED))
    return docs.select(
        F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"), F.pmod(place, F.lit(blocks)).alias("block"), F.xxhash64(place).alias("place")
    )


def mixing_plan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_passes: float = MAX_PASSES, target_entropy: float | None = None
) -> tuple[DataFrame, int]:
    """How often to read each block of each source, and the number of blocks per source.

    The largest source is read exactly once, and each other one as often as
    its weight asks, so no document is left out. The last, partial pass takes
    whole blocks in random order; the block in which the budget ends is cut at
    ``until``, a random place. Plan columns: source, block, weight, passes
    (whole ones), block_order, until (null: the last pass leaves the block out).
    """
    sized = docs.select(F.col(id_col), F.col(source_col), word_count(F.col(text_col)).alias("words"))
    sized = stage(sized.toDF("id", "source", "words"), "document-sizes")
    sources = stage(sized.groupBy(F.col("source").cast("string").alias("source")).agg(F.sum("words").alias("words")), "source-sizes")
    exponent = temperature(sources, max_passes, target_entropy)
    total, top = sources.agg(F.coalesce(F.sum("words"), F.lit(0)), F.max("words").alias("top")).first()
    blocks = total // BLOCK_WORDS + 1

    power = F.pow(F.col("words") / F.lit(max(total, 1)), F.lit(exponent))
    budgets = attach_scalars(sources.withColumn("power", power), sources.agg(F.sum(power).alias("powers"))).select(
        F.col("source").alias("of"), (F.col("power") / F.col("powers")).alias("weight"), F.col("words").alias("source_words"), F.pow(F.lit(top) / F.col("words"), F.lit(1 - exponent)).alias("times")
    )
    placed = with_block(sized, blocks, "id", "source")
    in_order = Window.partitionBy("source").orderBy("block_order").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        placed.groupBy("source", "block").agg(F.sum("row.words").alias("words"))
        .withColumn("block_order", F.xxhash64("source", "block", F.lit(SEED)))
        .withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .join(budgets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("passes", F.floor("times").cast("int"))
        .withColumn("left", (F.col("times") - F.col("passes")) * F.col("source_words") - F.col("before"))
        .select("source", "block", "weight", "passes", "block_order", "words", "left")
    )
    plan = stage(plan, "block-plan")
    # Where a source's budget ends inside a block, find the place in it.
    cut = plan.where("left > 0 and left < words").select(F.col("source").alias("of"), F.col("block").alias("at"), "left")
    inside = placed.join(cut, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    so_far = F.sum("row.words").over(Window.partitionBy("of", "at").orderBy("place"))
    ends = inside.withColumn("so_far", so_far).where("so_far <= left").groupBy("of", "at").agg(F.max("place").alias("end"))
    everything = F.lit((1 << 63) - 1)
    until = F.when(F.col("left") >= F.col("words"), everything).when(F.col("left") > 0, F.col("end"))
    joined = plan.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left")
    return stage(joined.select("source", "block", "weight", "passes", "block_order", until.alias("until")), "block-plan"), blocks


def mix_by_plan(docs: DataFrame, plan: DataFrame, blocks: int, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` as ``row``, once per pass, with source, weight, pass, block_order and place.

    Reading them by pass, block_order and place gives the mixed order.
    """
    plan = plan.select(F.col("source").alias("of"), F.col("block").alias("at"), "weight", "passes", "block_order", "until")
    placed = with_block(docs, blocks, id_col, source_col).join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    passes = F.col("passes") + F.coalesce((F.col("place") <= F.col("until")).cast("int"), F.lit(0))
    return placed.withColumn("pass", F.explode(F.sequence(F.lit(1), passes))).select(
        "row", "source", "weight", "pass", F.xxhash64("block_order", "pass").alias("block_order"), F.xxhash64("place", "pass").alias("place")
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """The rows of ``docs``, all columns kept, repeated so that sources reach their weights.

    A null source is a source of its own, and rows that repeat an id stand or
    repeat together. An empty table stays empty.
    """
    plan, blocks = mixing_plan(docs, id_col, text_col, source_col, **settings)
    return mix_by_plan(docs, plan, blocks, id_col, source_col).select("row.*")


def source_shares(sizes: DataFrame, plan: DataFrame, blocks: int) -> DataFrame:
    """What mixing by ``plan`` does to each source's share of the tokens.

    ``sizes`` has doc_id, source and tokens of every document that was
    planned for. Returns source, tokens_before, share_before, weight,
    tokens_after and share_after; shares are 0 where there are no tokens.
    """
    before = sizes.groupBy(F.col("source").cast("string").alias("source")).agg(F.sum("tokens").alias("tokens_before"))
    mixed = mix_by_plan(sizes, plan, blocks).groupBy(F.col("source").alias("of")).agg(F.sum("row.tokens").alias("tokens_after"), F.first("weight").alias("weight"))
    both = before.join(mixed, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("tokens_after", F.coalesce("tokens_after", F.lit(0)))
    totals = attach_scalars(both, both.agg(F.sum("tokens_before").alias("all_before"), F.sum("tokens_after").alias("all_after")))
    shares = {f"share_{at}": F.when(F.col(f"all_{at}") > 0, F.col(f"tokens_{at}") / F.col(f"all_{at}")).otherwise(0.0) for at in ("before", "after")}
    return totals.withColumns(shares).select("source", "tokens_before", "share_before", "weight", "tokens_after", "share_after")
