"""Exact quantiles that scale.

Spark's exact ``percentile`` keeps every distinct value of a group in one task,
which breaks on a column of billions of values. ``exact_quantiles`` instead:

1. takes ``percentile_approx`` brackets around each wanted rank (rank error at
   most n / accuracy; a group of up to ``accuracy`` values is its own bracket),
2. counts, in one more pass, the values below each bracket and every distinct
   value inside it, and walks the running counts to the exact ranks,
   interpolating linearly at position q x (n - 1).

Every step is a grouped aggregate or a window over a bracket holding about
2 x 4 / accuracy of the group's values, so no task holds a whole column, and
heavy ties collapse into one counted value. The method is the same at every size.
The brackets of all groups are sent to every task, so group by columns with up to
some 100,000 values, such as a week or a room type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "__qgroup"


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = 100_000,
) -> DataFrame:
    """Exact quantiles of ``value_col`` per group (nulls ignored).

    Returns one row per group with the group columns, ``n`` (non-null count)
    and one column per probability (named by ``names``, default ``q0, q1..``),
    each interpolated linearly between the closest ranks.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    keys = list(group_cols) if group_cols else [_GROUP]
    base = df.select(*[F.col(c) for c in group_cols], F.col(value_col).cast("double").alias("v"))
    if not group_cols:
        base = base.withColumn(_GROUP, F.lit(0))
    base = base.where(F.col("v").isNotNull() & ~F.isnan("v"))

    margin = 4.0 / accuracy
    lo_fracs = [max(p - margin, 0.0) for p in probs]
    hi_fracs = [min(p + margin, 1.0) for p in probs]
    stats = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
        F.percentile_approx("v", lo_fracs + hi_fracs, accuracy).alias("approx"),
    )
    few = F.col("n") <= accuracy
    brackets = [
        F.struct(
            F.lit(i).alias("pi"),
            (F.lit(float(p)) * (F.col("n") - 1)).alias("pos"),
            F.when(few, F.col("vmin")).otherwise(F.col("approx")[i]).alias("lo"),
            F.when(few, F.col("vmax")).otherwise(F.col("approx")[len(probs) + i]).alias("hi"),
        )
        for i, p in enumerate(probs)
    ]
    per_prob = stats.select(*keys, "n", F.explode(F.array(*brackets)).alias("b")).select(*keys, "n", "b.*")
    # The brackets are broadcast, as there are only a few rows per group. A
    # shuffle would send all values of a group to one task, and the planner
    # must not choose to broadcast the values, which compress so well on disk
    # that it takes them for a small table.
    joined = base.join(F.broadcast(per_prob), keys)

    # All values below a bracket share one row, whose value is null and sorts first.
    counted = (
        joined.where(F.col("v") <= F.col("hi"))
        .groupBy(*keys, "pi", F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("v"))
        .agg(F.count(F.lit(1)).alias("c"), F.first("n").alias("n"), F.first("pos").alias("pos"))
    )
    w = Window.partitionBy(*keys, "pi").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = counted.withColumn("end", F.sum("c").over(w))

    def value_at(rank: Column) -> Column:
        found = F.max(F.when((F.col("end") - F.col("c") <= rank) & (rank < F.col("end")), F.col("v")))
        return F.coalesce(found, F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))

    picked = located.groupBy(*keys, "pi", "n", "pos").agg(
        value_at(F.floor("pos")).alias("v_lo"), value_at(F.ceil("pos")).alias("v_hi")
    )
    value = F.col("v_lo") + (F.col("pos") - F.floor("pos")) * (F.col("v_hi") - F.col("v_lo"))
    out = picked.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("pi") == i, value)).alias(nm) for i, nm in enumerate(names)])
    return out if group_cols else out.drop(_GROUP)


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles: each result is a value of the column whose rank
    lies within n / accuracy of the wanted rank. One pass, bounded memory."""
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = F.col(value_col).cast("double")
    agg = F.percentile_approx(v, list(probs), accuracy).alias("_qs")
    grouped = df.where(v.isNotNull()).groupBy(*group_cols) if group_cols else df.where(v.isNotNull()).groupBy()
    out = grouped.agg(F.count(F.lit(1)).alias("n"), agg)
    return out.select(*group_cols, "n", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)])
