"""Small daily summaries of quotes from which any period's figures can be read.

A day's summary holds an exact count and two mergeable sketches per supplier:
one of the hotels quoted and one of the rates. A period merges the summaries
of its days, so its cost follows the number of days and suppliers, not of
quotes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysense.operators.cleaning import current_quotes

HOTEL_SKETCH_BITS = 14
"""2^14 registers: about 0.8% standard error of the number of hotels."""
RATE_SKETCH_SIZE = 1000
"""Ranks in the rate sketch are off by about 0.3% at most."""


def daily_rate_summaries(quotes: DataFrame) -> DataFrame:
    """(snapshot_date, supplier_id, quotes, hotels, rates) of the available quotes; the last two are sketches."""
    offered = current_quotes(quotes).where("availability_flag = 1 AND net_rate_inr > 0")
    return offered.groupBy("snapshot_date", "supplier_id").agg(
        F.count("*").alias("quotes"),
        F.hll_sketch_agg("property_id", HOTEL_SKETCH_BITS).alias("hotels"),
        F.kll_sketch_agg_double("net_rate_inr", RATE_SKETCH_SIZE).alias("rates"),
    )


def period_rate_figures(summaries: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Quotes, hotels and median rate per period and supplier; a null supplier stands for all together."""
    asked = summaries.sparkSession.createDataFrame(list(periods), "period_start date, period_end date")
    days = summaries.join(F.broadcast(asked), F.col("snapshot_date").between(F.col("period_start"), F.col("period_end")))
    per_supplier = days.groupBy("period_start", "period_end", "supplier_id").agg(*merged())
    everyone = per_supplier.groupBy("period_start", "period_end").agg(*merged()).withColumn("supplier_id", F.lit(None).cast("string"))
    return per_supplier.unionByName(everyone).select(
        "period_start", "period_end", "supplier_id", "quotes",
        F.hll_sketch_estimate("hotels").alias("hotels"),
        F.kll_sketch_get_quantile_double("rates", F.lit(0.5)).alias("median_rate_inr"),
    )


def merged() -> tuple:
    return F.sum("quotes").alias("quotes"), F.hll_union_agg("hotels").alias("hotels"), F.kll_merge_agg_double("rates").alias("rates")
