"""Jobs that write: ledger appends, merges, clean-ups, exports and reports.

Each job takes a ``store_root`` holding its ledgers. The first run against a
root seeds each ledger once from the data folder; later runs read and extend
what the root holds, so reruns are idempotent. Without a root, a fresh
folder under the session's shared ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.functions.columns import hashed_id, indian_grouping
from staysense.operators import blocking as bk
from staysense.operators import rebooking as rb
from staysense.operators import reporting as rp
from staysense.operators.cleaning import quality_profile as profile_tables
from staysense.plans import blocking as block_jobs
from staysense.plans.inputs import Inputs
from staysense.plans.reports import DEFAULT_WEEK, week_figures
from staysense.session import attach_scalars, new_run_dir
from staysense.sources.catalog import Catalog
from staysense.sources.catalog import catalog_summary as summarize_catalog
from staysense.sources.ledger import LedgerStore, export_csv
from staysense.sources.schemas import ALL_TABLES, LEDGER_TABLES

BLOCK_KEY = ("property_id", "week_start", "block_start_date")
EVALUATION_KEY = ("booking_id", "new_supplier", "eval_week")


def open_store(spark: SparkSession, data_dir: str, store_root: str | None, label: str) -> LedgerStore:
    """A ledger store seeded with the data folder's three ledgers."""
    store = LedgerStore(spark, store_root or new_run_dir(spark, label))
    cat = Catalog(spark, data_dir)
    for t in LEDGER_TABLES:
        store.seed(t, cat[t])
    return store


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the twelve tables, read with declared schemas."""
    return summarize_catalog(Catalog(spark, data_dir))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, null percent and repeated rows per table and column."""
    c = Catalog(spark, data_dir)
    return profile_tables({t: c[t] for t in ALL_TABLES})


def ledger_export_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export each whole ledger as UTF-8 CSV with a header row."""
    out = output_dir or new_run_dir(spark, "ledger_export_csv")
    c = Catalog(spark, data_dir)
    counts = [(t, export_csv(c[t], f"{out}/{t}")) for t in LEDGER_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows_exported bigint")


def format_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The block ledger with ISO date text and uplift in Indian digit grouping."""
    b = Catalog(spark, data_dir)["demand_block_actions"]
    return b.select(
        "block_id",
        F.date_format("week_start", "yyyy-MM-dd").alias("week_start_text"),
        F.date_format("block_start_date", "yyyy-MM-dd").alias("block_start_text"),
        "property_id",
        "rooms_blocked_per_night",
        indian_grouping("expected_revenue_uplift_inr").alias("uplift_text"),
    )


def dedupe_blocks(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rewrite the block ledger keeping the smallest block_id per hotel and
    block start date (rows with a null key all stay). The row counts before
    and after are appended to the store's ``reports/dedupe_blocks`` table."""
    store = open_store(spark, data_dir, store_root, "dedupe_blocks")
    ledger = store.read("demand_block_actions")
    keyed = F.col("property_id").isNotNull() & F.col("block_start_date").isNotNull()
    keep = (
        ledger.where(keyed)
        .groupBy("property_id", "block_start_date")
        .agg(F.min("block_id").alias("block_id"))
    )
    cleaned = ledger.join(keep, ["property_id", "block_start_date", "block_id"], "left_semi").unionByName(
        ledger.where(~keyed)
    )
    before = ledger.count()
    result = store.rewrite("demand_block_actions", cleaned)
    counts = spark.createDataFrame([(before, result.count())], "rows_before bigint, rows_after bigint")
    counts.write.mode("append").parquet(f"{store.root}/reports/dedupe_blocks")
    return result


def purge_weeks(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[dt.date | str] | None = None,
    delete: bool = False,
    store_root: str | None = None,
) -> DataFrame:
    """Count blocks per listed start date and, only when asked, rewrite the
    ledger without them. By default the listed dates are the ledger's start
    dates that are not Mondays (left by stray reruns)."""
    store = open_store(spark, data_dir, store_root, "purge_weeks")
    ledger = store.read("demand_block_actions")
    if dates is None:
        wanted = (
            ledger.select("block_start_date")
            .where(F.col("block_start_date").isNotNull() & (F.weekday("block_start_date") != 0))
            .distinct()
        )
    else:
        wanted = rp.dates_frame(spark, dates, "block_start_date")
    matched = ledger.groupBy("block_start_date").agg(F.count(F.lit(1)).alias("matched"))
    counts = wanted.join(matched, "block_start_date", "left").select(
        "block_start_date", F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched")
    )
    counts = store.stage(counts, "purge_weeks-counts")
    if delete:
        kept = ledger.join(F.broadcast(wanted), "block_start_date", "left_anti")
        ledger = store.rewrite("demand_block_actions", kept)
    remaining = ledger.agg(F.count(F.lit(1)).cast("long").alias("remaining"))
    return attach_scalars(counts, remaining)


def upsert_weekly_kpi(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Recompute the KPI row of every ledger week and merge them into the KPI
    ledger by week; a second run changes nothing."""
    store = open_store(spark, data_dir, store_root, "upsert_weekly_kpi")
    b, e = store.read("demand_block_actions"), store.read("rebooking_evaluations")
    fresh = rp.kpi_rows(b, e, rp.source_weeks(b, e))
    merged = rp.merge_kpis(store.read("weekly_kpi_summary"), fresh)
    return store.rewrite("weekly_kpi_summary", merged)


def executive_report(
    spark: SparkSession, data_dir: str, week: dt.date = DEFAULT_WEEK, store_root: str | None = None
) -> DataFrame:
    """Weekly report from the ledgers alone (no model is read): writes the
    blocking and rebooking summaries, missed opportunities and
    recommendations as report tables, and upserts the week's KPI row."""
    store = open_store(spark, data_dir, store_root, "executive_report")
    # The store's ledgers, which hold what this run's earlier steps have written.
    tables = {t: store.read(t) for t in LEDGER_TABLES} | {"property_daily": Catalog(spark, data_dir)["property_daily"]}
    figures = week_figures(spark, tables, week)
    recs = rp.recommendations(
        figures["blocking_summary"],
        figures["rebooking_summary"],
        figures["missed_opportunities"],
        figures["high_value_skips"],
        figures["evaluations"],
    )
    report_dir = f"{store.root}/reports/week={week.isoformat()}"
    for name in ("blocking_summary", "rebooking_summary", "missed_opportunities", "high_value_skips"):
        figures[name].write.mode("overwrite").parquet(f"{report_dir}/{name}")
    recs.write.mode("overwrite").parquet(f"{report_dir}/recommendations")
    b, e = store.read("demand_block_actions"), store.read("rebooking_evaluations")
    row = store.stage(rp.kpi_rows(b, e, rp.dates_frame(spark, [week])), "executive_report-kpi")
    store.rewrite("weekly_kpi_summary", rp.merge_kpis(store.read("weekly_kpi_summary"), row))
    return row


def weekly_rebooking_run(
    spark: SparkSession,
    data_dir: str,
    week: dt.date = DEFAULT_WEEK,
    reference_date: dt.date | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Evaluate every cheaper equivalent offer for active bookings and append
    the new evaluations (Rebook and Skip) to the rebooking ledger.

    Pairs the ledger already holds for the week are skipped; ids are stable
    per (booking, new supplier, week), so a rerun appends nothing twice.
    The reference date defaults to the week's first day.
    """
    store = open_store(spark, data_dir, store_root, "weekly_rebooking_run")
    cat = Catalog(spark, data_dir)
    refs = rb.reference_dates(spark, cat["confirmed_bookings"], reference_date or week)
    d = rb.evaluate_rebookings(
        cat["confirmed_bookings"], cat["rate_snapshots"], cat["room_mapping"], cat["supplier_reliability"], refs
    )
    # One row per pair: the highest saving wins, then the lower new cost.
    payload = F.struct(*[c for c in d.columns if c not in ("booking_id", "new_supplier")])
    ranked = F.struct((-F.col("savings_inr")).alias("_s"), F.col("new_cost_inr").alias("_c"), payload.alias("r"))
    best = d.withColumn("eval_week", F.lit(week).cast("date")).groupBy("booking_id", "new_supplier", "eval_week").agg(
        F.min(ranked).alias("b")
    )
    rows = best.select("booking_id", "new_supplier", "eval_week", "b.r.*").select(
        "booking_id",
        "new_supplier",
        "eval_week",
        F.col("ref_date").alias("evaluation_date"),
        hashed_id("RE_", "booking_id", "new_supplier", "eval_week").alias("rebooking_eval_id"),
        "property_id",
        "city",
        "room_type",
        "meal_plan",
        "old_supplier",
        "old_cost_inr",
        "new_cost_inr",
        "savings_inr",
        "estimated_penalty_inr",
        "risk_score",
        "profit_score",
        "confidence",
        "decision",
    )
    ledger_cols = list(store.read("rebooking_evaluations").columns)
    appended = store.append_new("rebooking_evaluations", rows.select(*ledger_cols), EVALUATION_KEY)
    return appended.select(*rows.columns)


def block_outcomes_run(
    spark: SparkSession,
    data_dir: str,
    week: dt.date = block_jobs.DEFAULT_WEEK,
    store_root: str | None = None,
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Decide the week's blocks, execute them and append the successful ones
    to the block ledger (materialized first, idempotent on rerun)."""
    store = open_store(spark, data_dir, store_root, "block_outcomes")
    found = block_jobs.outcomes_frame(spark, Inputs(spark, data_dir), week, store.read("demand_block_actions"), forecasts)
    outcomes = store.stage(found, "block_outcomes")
    store.append_new("demand_block_actions", bk.ledger_rows(outcomes), BLOCK_KEY)
    return outcomes


def block_outcomes(
    spark: SparkSession, data_dir: str, week: dt.date = block_jobs.DEFAULT_WEEK, store_root: str | None = None
) -> DataFrame:
    """Execution status of each of the week's block decisions; successful
    blocks are appended to the block ledger."""
    return block_outcomes_run(spark, data_dir, week, store_root).select(
        "property_id", "status", "supplier_id", "rooms_to_block", "expected_revenue_uplift"
    )
