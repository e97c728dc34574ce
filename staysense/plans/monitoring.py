"""Jobs that check inputs before a run and measure what earlier runs achieved."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.config import BLOCKING
from staysense.operators import blocking as bk
from staysense.operators import alerts, drift, integrity, outcomes, replay, summaries
from staysense.operators import rebooking as rb
from staysense.operators import reporting as rp
from staysense.plans import features
from staysense.plans.rebooking import ledger_weeks
from staysense.session import new_run_dir
from staysense.sources.buckets import BucketTable
from staysense.sources.catalog import Catalog
from staysense.sources.ledger import LedgerStore
from staysense.sources.schemas import ALL_TABLES

MIN_SCORES = (0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with unknown hotels, suppliers or bookings, or reversed dates, per table and rule."""
    c = Catalog(spark, data_dir)
    return integrity.integrity_audit({t: c[t] for t in ALL_TABLES})


def block_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room nights sold from each recorded block against those blocked."""
    c = Catalog(spark, data_dir)
    return outcomes.block_pickup(c["demand_block_actions"], c["block_pickups"], c["property_master"])


def rebooking_realized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Savings kept after rebookings against their estimates, per week and new supplier."""
    c = Catalog(spark, data_dir)
    return outcomes.rebooking_realized(c["rebooking_evaluations"], c["rebooking_executions"])


def booking_pace(spark: SparkSession, data_dir: str, days_before: Sequence[int] = outcomes.PACE_DAYS) -> DataFrame:
    """Rooms on the books per city and night before arrival, beside last year's."""
    return outcomes.booking_pace(Catalog(spark, data_dir)["confirmed_bookings"], days_before)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's reliability beside how often and how nearly it is the cheapest."""
    c = Catalog(spark, data_dir)
    return outcomes.supplier_scorecard(c["supplier_reliability"], c["rate_snapshots"])


def scrape_outages(spark: SparkSession, data_dir: str, silence_hours: int = 6) -> DataFrame:
    """Bursts of rate scrapes per supplier and the silence before each, to find missed refreshes."""
    return alerts.scrape_outages(Catalog(spark, data_dir)["rate_snapshots"], silence_hours)


def request_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a hotel's booking requests rise well above its past calendar week."""
    return alerts.request_spikes(Catalog(spark, data_dir)["property_daily"])


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekly KPI rows that disagree with the ledgers, and those that should stand there."""
    c = Catalog(spark, data_dir)
    return rp.kpi_differences(c["weekly_kpi_summary"], c["demand_block_actions"], c["rebooking_evaluations"])


def margin_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin recovered per city, new supplier and week, with every subtotal and the grand total."""
    return rp.margin_subtotals(Catalog(spark, data_dir)["rebooking_evaluations"])


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the latest four weeks of each model's inputs have moved from
    earlier data, to tell whether saved models still fit.

    The feature rows are written once under the session's shared folder, since
    the cut points and the bins are taken from them in turn.
    """
    series = ["property_id", "supplier_id", "standard_room_type", "meal_plan"]
    found = []
    for model, job, keys in (
        ("demand", features.demand_features, ["city"]),
        ("sellout", features.sellout_features, ["property_id"]),
        ("price", features.price_features, series),
    ):
        out = new_run_dir(spark, f"{model}_inputs")
        job(spark, data_dir).drop(*keys).write.parquet(out)
        rows = spark.read.parquet(out)
        found.append(drift.input_drift(rows, [c for c in rows.columns if c != "date"]).select(F.lit(model).alias("model"), "*"))
    return found[0].union(found[1]).union(found[2])


def supplier_failure_plan(spark: SparkSession, data_dir: str, reference_date: dt.date | None = None, output_dir: str | None = None) -> DataFrame:
    """What it would take to replace each supplier. Writes each upcoming stay with its replacement to ``output_dir``,
    which must not exist yet and defaults to a fresh folder under the session's shared folder."""
    c = Catalog(spark, data_dir)
    out = output_dir or new_run_dir(spark, "replacements")
    rb.replacement_quotes(c["confirmed_bookings"], c["rate_snapshots"], reference_date).write.parquet(out)
    return rb.supplier_failure_plan(spark.read.parquet(out))


def apply_rebookings(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Bring the table of current bookings up to date with all executed
    rebookings. Only the parts with changed bookings are written anew."""
    c = Catalog(spark, data_dir)
    current = BucketTable(spark, f"{store_root or new_run_dir(spark, 'apply_rebookings')}/current_bookings", ["booking_id"])
    current.replace(rb.bookings_after_moves(c["confirmed_bookings"], c["rebooking_evaluations"], c["rebooking_executions"]))
    return current.read()


def rate_figures_any_period(
    spark: SparkSession, data_dir: str, periods: Sequence[tuple[dt.date, dt.date]] | None = None, store_root: str | None = None
) -> DataFrame:
    """Hotels, quotes and median rate per supplier for any periods, from stored daily summaries.

    Days that the store lacks are summed up first; the others are not read
    again. The default periods are the months from April 2024 to March 2026,
    and all of them together.
    """
    store = LedgerStore(spark, store_root or new_run_dir(spark, "rate_figures"))
    quotes = Catalog(spark, data_dir)["rate_snapshots"]
    if store.exists("rate_summaries"):
        quotes = quotes.join(store.read("rate_summaries").select("snapshot_date").distinct(), "snapshot_date", "left_anti")
    store.append_new("rate_summaries", summaries.daily_rate_summaries(quotes), ["snapshot_date"])
    starts = [dt.date(2024 + m // 12, m % 12 + 1, 1) for m in range(3, 28)]
    months = [(a, b - dt.timedelta(days=1)) for a, b in zip(starts, starts[1:])]
    return summaries.period_rate_figures(store.read("rate_summaries"), periods or [*months, (months[0][0], months[-1][1])])


def hotel_master_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the hotel master with each hotel's city and inventory from its latest daily report.

    ``output_dir`` must not exist yet; it defaults to a fresh folder under the
    session's shared folder.
    """
    c = Catalog(spark, data_dir)
    latest = c["property_daily"].groupBy("property_id").agg(F.max(F.struct("date", "city", "base_inventory_rooms")).alias("d"))
    source = latest.select("property_id", "d.city", "d.base_inventory_rooms")
    out = output_dir or new_run_dir(spark, "property_master")
    integrity.upsert_columns(c["property_master"], source, ["property_id"]).write.parquet(out)
    return spark.read.parquet(out)


def blocking_backtest(
    spark: SparkSession, data_dir: str, weeks: Sequence[dt.date] | None = None, min_scores: Sequence[float] = MIN_SCORES
) -> DataFrame:
    """Sell-outs that each week's block choices would have caught, per minimum score.

    Every week is scored on the tables as they stood when it began, so nothing
    later can leak into its choices. All weeks are worked out in one job.
    """
    weeks = list(weeks) if weeks is not None else ledger_weeks()
    c = Catalog(spark, data_dir)
    week, by = bk.week_frame(spark, weeks), ["week_start"]
    hotels = c["property_master"].join(F.broadcast(week.distinct()))
    forecasts = replay.standin_forecasts_by_week(hotels, c["city_demand_signals"], c["property_daily"], c["rate_snapshots"], weeks)
    best = bk.best_supplier(c["room_mapping"], c["supplier_reliability"])
    scored = bk.blocking_score(bk.block_candidates(hotels, forecasts, best, by=by))
    signal = (F.col("sellout_prob") >= BLOCKING.sellout_probability) | (F.col("demand") >= BLOCKING.demand_spike)
    chosen = scored.where(signal & (F.col("total_score") >= min(min_scores))).select(*by, "property_id", "total_score")

    in_week = F.col("date").between(F.col("week_start"), F.date_add("week_start", 6))
    sold = c["property_daily"].where(F.col("sold_out_flag") == 1).join(F.broadcast(week.distinct()), in_week).select(*by, "property_id").distinct()
    both = chosen.join(sold.withColumn("sold", F.lit(True)), [*by, "property_id"], "full")
    enough = [F.coalesce(F.col("total_score") >= m, F.lit(False)) for m in min_scores]
    counts = both.groupBy(*by).agg(
        F.count("sold").alias("sold_out"),
        F.array(*(F.count_if(e) for e in enough)).alias("selected"),
        F.array(*(F.count_if(e & F.col("sold").isNotNull()) for e in enough)).alias("captured"),
    )
    per_score = [
        F.struct(F.lit(float(m)).alias("min_score"), *(F.coalesce(x, F.lit(0)).alias(n) for n, x in (("selected", F.col("selected")[i]), ("sold_out", F.col("sold_out")), ("captured", F.col("captured")[i]))))
        for i, m in enumerate(min_scores)
    ]
    # A week without choices and sell-outs has its rows too.
    counts = week.join(counts, by, "left").select(*by, F.explode(F.array(*per_score)).alias("_s")).select(*by, "_s.*")

    def share(of: str):
        return F.when(F.col(of) > 0, 100.0 * F.col("captured") / F.col(of)).otherwise(0.0)

    return counts.withColumns({"capture_pct": share("sold_out"), "precision_pct": share("selected")})
