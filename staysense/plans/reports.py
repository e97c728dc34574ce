"""Report jobs over the ledgers of a data folder.

Weekly reports default to every ledger week; single-week views default to
the week of 2026-02-16.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.operators import reporting as rp
from staysense.session import attach_scalars
from staysense.sources.catalog import Catalog

DEFAULT_WEEK = dt.date(2026, 2, 16)
TREND_START = dt.date(2026, 1, 1)


def _weeks(spark: SparkSession, blocks: DataFrame, weeks: Sequence | None) -> DataFrame:
    return rp.ledger_weeks(blocks) if weeks is None else rp.dates_frame(spark, weeks)


def blocking_summary(spark: SparkSession, data_dir: str, weeks: Sequence | None = None) -> DataFrame:
    """Per week: hotels blocked, blocks, cities, rooms, uplift and rooms per hotel."""
    b = Catalog(spark, data_dir)["demand_block_actions"]
    return rp.blocking_summary(b, _weeks(spark, b, weeks))


def top_blocks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The blocks with the highest expected uplift in each week."""
    return rp.top_blocks(Catalog(spark, data_dir)["demand_block_actions"], n)


def blocks_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks, rooms and uplift per city over the whole block ledger."""
    return rp.blocks_by_city(Catalog(spark, data_dir)["demand_block_actions"])


def weekly_block_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels blocked, rooms and uplift per week."""
    return rp.weekly_block_trend(Catalog(spark, data_dir)["demand_block_actions"])


def reason_counts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The most frequent block reason parts."""
    return rp.reason_counts(Catalog(spark, data_dir)["demand_block_actions"], n)


def null_reason_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks with and without a reason, per week and overall."""
    return rp.null_reason_audit(Catalog(spark, data_dir)["demand_block_actions"])


def city_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of blocks per city with dominance and least-blocked flags."""
    return rp.city_concentration(Catalog(spark, data_dir)["demand_block_actions"])


def block_diagnostics(spark: SparkSession, data_dir: str, start: dt.date = DEFAULT_WEEK) -> DataFrame:
    """Share of hotels blocked, room statistics and reason families for one start date."""
    c = Catalog(spark, data_dir)
    return rp.block_diagnostics(c["demand_block_actions"], c["property_master"], start)


def rebooking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation week: evaluations, rebookings, savings, penalties and margin."""
    return rp.rebooking_summary(Catalog(spark, data_dir)["rebooking_evaluations"])


def supplier_performance(spark: SparkSession, data_dir: str, week: dt.date | None = None) -> DataFrame:
    """Per new supplier over rebooked evaluations: count, savings, risk, confidence."""
    return rp.supplier_performance(Catalog(spark, data_dir)["rebooking_evaluations"], week)


def high_value_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skips above the week's exact 75th percentile of skipped savings."""
    return rp.high_value_skips(Catalog(spark, data_dir)["rebooking_evaluations"])


def high_value_skips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skips above an approximate 75th percentile cut-off, in one pass."""
    return rp.high_value_skips(Catalog(spark, data_dir)["rebooking_evaluations"], approximate=True)


def decision_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluations per decision, per week and in total."""
    return rp.decision_trend(Catalog(spark, data_dir)["rebooking_evaluations"])


def rebook_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time rebook percentage and its health status."""
    return rp.rebook_health(Catalog(spark, data_dir)["rebooking_evaluations"])


def top_evaluations(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The evaluations with the largest savings, with net profit."""
    return rp.top_evaluations(Catalog(spark, data_dir)["rebooking_evaluations"], n)


def sellout_capture(spark: SparkSession, data_dir: str, weeks: Sequence | None = None) -> DataFrame:
    """Share of sold-out hotels that were blocked, per week, and the gap to target."""
    c = Catalog(spark, data_dir)
    b = c["demand_block_actions"]
    return rp.sellout_capture(c["property_daily"], b, _weeks(spark, b, weeks))


def week_figures(spark: SparkSession, c: Catalog | dict[str, DataFrame], week: dt.date) -> dict[str, DataFrame]:
    """The blocking, rebooking, capture and skip figures of one week."""
    b, e = c["demand_block_actions"], c["rebooking_evaluations"]
    wk = rp.dates_frame(spark, [week])
    return {
        "blocking_summary": rp.blocking_summary(b, wk),
        "rebooking_summary": rp.rebooking_summary(e.where(F.col("eval_week") == F.lit(week))),
        "missed_opportunities": rp.sellout_capture(c["property_daily"], b, wk),
        "high_value_skips": rp.high_value_skips(e.where(F.col("eval_week") == F.lit(week))),
        "evaluations": e.where(F.col("eval_week") == F.lit(week)),
    }


def recommendations(spark: SparkSession, data_dir: str, week: dt.date = DEFAULT_WEEK) -> DataFrame:
    """Rule-based recommendations for one week."""
    f = week_figures(spark, Catalog(spark, data_dir), week)
    return rp.recommendations(
        f["blocking_summary"], f["rebooking_summary"], f["missed_opportunities"], f["high_value_skips"], f["evaluations"]
    )


def kpi_trends(spark: SparkSession, data_dir: str, start: dt.date = TREND_START, limit: int = 56) -> DataFrame:
    """KPI rows from a start date, with rebook percentages."""
    return rp.kpi_trends(Catalog(spark, data_dir)["weekly_kpi_summary"], start, limit)


def kpi_snapshot(spark: SparkSession, data_dir: str, week: dt.date = DEFAULT_WEEK) -> DataFrame:
    """The KPI row to show for a week."""
    return rp.kpi_snapshot(Catalog(spark, data_dir)["weekly_kpi_summary"], week)


def merged_kpis(c: Catalog) -> DataFrame:
    b, e = c["demand_block_actions"], c["rebooking_evaluations"]
    return rp.merge_kpis(c["weekly_kpi_summary"], rp.kpi_rows(b, e, rp.source_weeks(b, e)))


def weekly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week alerts on hotels blocked and margin recovered."""
    return rp.weekly_alerts(merged_kpis(Catalog(spark, data_dir)))


def property_occupancy(spark: SparkSession, data_dir: str, start: dt.date = TREND_START) -> DataFrame:
    """Per hotel from a start date: occupancy, spikes and sold-out days."""
    return rp.property_occupancy(Catalog(spark, data_dir)["property_daily"], start)


def property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's attributes with its ledger counts and rebooking savings."""
    c = Catalog(spark, data_dir)
    return rp.property_history(c["property_master"], c["demand_block_actions"], c["rebooking_evaluations"])


def portfolio_digest(spark: SparkSession, data_dir: str, week: dt.date = DEFAULT_WEEK) -> DataFrame:
    """One-row digest of a week and the portfolio."""
    c = Catalog(spark, data_dir)
    return rp.portfolio_digest(
        c["demand_block_actions"], c["rebooking_evaluations"], c["property_master"], c["supplier_reliability"], week
    )


def current_state(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Portfolio occupancy on one date (default the latest)."""
    return rp.current_state(Catalog(spark, data_dir)["property_daily"], as_of)


def city_signals(spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None) -> DataFrame:
    """Daily demand and its components for chosen cities."""
    return rp.city_signals(Catalog(spark, data_dir)["city_demand_signals"], cities)


def report_mondays(first: dt.date = dt.date(2025, 9, 29), last: dt.date = dt.date(2026, 3, 30)) -> list[dt.date]:
    return [first + dt.timedelta(days=7 * i) for i in range((last - first).days // 7 + 1)]


def week_has_data(spark: SparkSession, data_dir: str, weeks: Sequence | None = None) -> DataFrame:
    """Whether each requested week already has results in the KPI or block ledgers."""
    c = Catalog(spark, data_dir)
    wanted = rp.dates_frame(spark, list(weeks) if weeks is not None else report_mondays())
    seen = (
        c["weekly_kpi_summary"].select("week_start")
        .union(c["demand_block_actions"].select("week_start"))
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    return wanted.join(seen, "week_start", "left").select(
        "week_start", F.coalesce(F.col("_seen"), F.lit(False)).alias("has_data")
    )


def week_or_all(spark: SparkSession, data_dir: str, week: dt.date = DEFAULT_WEEK) -> DataFrame:
    """The block ledger rows of one week, or every row if that week has none."""
    b = Catalog(spark, data_dir)["demand_block_actions"]
    hits = b.agg(F.count_if(F.col("week_start") == F.lit(week)).alias("_hits"))
    return (
        attach_scalars(b, hits)
        .where((F.col("_hits") == 0) | (F.col("week_start") == F.lit(week)))
        .select("block_id", "week_start", "property_id", "block_start_date", "rooms_blocked_per_night", "expected_revenue_uplift_inr")
    )
