"""Column expressions shared by the operators.

All helpers return ``pyspark.sql.Column`` built from Spark's own functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, the way NumPy rounds money.

    ``rint(x * 10^d) / 10^d`` works on the scaled binary double, so ties
    are decided on that product: 0.125 gives 0.12, 0.375 gives 0.38.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def exact_mean(c: str | Column, digits: int) -> Column:
    """Mean of a money or rate column, rounded half to even at ``digits``.

    An aggregate. Values are summed as decimals (8 places), so the sum does
    not depend on the order rows meet in, and a mean lying exactly halfway
    (8790.345 of four quotes) rounds the same way on every partitioning.
    """
    return F.bround(F.avg(col(c).cast("decimal(30,8)")), digits).cast("double")


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """``least(greatest(x, lo), hi)`` that keeps a null input null."""
    x = col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """``num / den`` when ``den`` is positive, else 0 (never divides by zero)."""
    d = col(den)
    return F.when(d > 0, col(num).cast("double") / d).otherwise(F.lit(0.0))


def normalized_decision(c: str | Column = "decision") -> Column:
    """A rebooking decision trimmed and case-folded: 'Rebook', 'Skip' or null."""
    folded = F.lower(F.trim(col(c)))
    return (
        F.when(folded == "rebook", F.lit("Rebook"))
        .when(folded == "skip", F.lit("Skip"))
        .otherwise(F.lit(None).cast("string"))
    )


def monday_of(c: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col(c)).cast("date")


def weekday_monday0(c: str | Column) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(col(c))


def indian_grouping(c: str | Column) -> Column:
    """Whole rupees with Indian digit grouping, e.g. 7159722 -> '71,59,722'.

    The last three digits form one group and every two digits before them
    another. Rounding is half to even; a null stays null.
    """
    rupees = F.rint(col(c)).cast("long")
    digits = F.abs(rupees).cast("string")
    grouped = F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    return F.when(rupees.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(rupees < 0, F.lit("-")).otherwise(F.lit("")), grouped)
    )


def hashed_id(prefix: str, *cols: str | Column) -> Column:
    """A stable text id: a prefix and the md5 of the natural key.

    The same key gives the same id on every run, so reruns can be detected
    and never collide the way short random ids do at scale.
    """
    parts = [F.coalesce(col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.concat(F.lit(prefix), F.md5(F.concat_ws("\u001f", *parts)))
