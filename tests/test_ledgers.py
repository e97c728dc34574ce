"""Ledger writes are idempotent and exports round-trip."""

import datetime as dt
import os

from pyspark.sql import functions as F

from staysense.plans import features, ledgers
from staysense.session import new_run_dir


def test_rebooking_run_appends_each_pair_once(spark, tiny):
    root = new_run_dir(spark, "test-rebook")
    first = ledgers.weekly_rebooking_run(spark, tiny, store_root=root)
    n_first = first.count()
    assert n_first > 0
    assert first.select("rebooking_eval_id").distinct().count() == n_first
    again = ledgers.weekly_rebooking_run(spark, tiny, store_root=root)
    assert again.count() == 0
    store = ledgers.open_store(spark, tiny, root, "unused")
    ledger = store.read("rebooking_evaluations")
    keys = ledger.groupBy("booking_id", "new_supplier", "eval_week").count()
    appended_week = first.select("eval_week").first()[0]
    assert keys.where((F.col("eval_week") == appended_week) & (F.col("count") > 1)).count() == 0


def test_block_run_appends_successes_once(spark, sf001):
    root = new_run_dir(spark, "test-blocks")
    out = ledgers.block_outcomes(spark, sf001, store_root=root)
    successes = out.where(F.col("status") == "success").count()
    skipped = out.where(F.col("status") == "skipped").count()
    store = ledgers.open_store(spark, sf001, root, "unused")
    before = store.read("demand_block_actions").count()
    again = ledgers.block_outcomes(spark, sf001, store_root=root)
    assert again.where(F.col("status") == "success").count() == 0
    assert again.where(F.col("status") == "skipped").count() == successes + skipped
    assert store.read("demand_block_actions").count() == before


def test_kpi_upsert_is_idempotent(spark, odd):
    root = new_run_dir(spark, "test-kpi")
    once = ledgers.upsert_weekly_kpi(spark, odd, store_root=root)
    twice = ledgers.upsert_weekly_kpi(spark, odd, store_root=root)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert twice.groupBy("week_start").count().where("count > 1").join(
        ledgers.rp.source_weeks(
            ledgers.Catalog(spark, odd)["demand_block_actions"], ledgers.Catalog(spark, odd)["rebooking_evaluations"]
        ),
        "week_start",
    ).count() == 0


def test_dedupe_keeps_smallest_id(spark, odd):
    root = new_run_dir(spark, "test-dedupe")
    cleaned = ledgers.dedupe_blocks(spark, odd, store_root=root)
    keyed = cleaned.where(F.col("property_id").isNotNull() & F.col("block_start_date").isNotNull())
    assert keyed.groupBy("property_id", "block_start_date").count().where("count > 1").count() == 0
    raw = ledgers.Catalog(spark, odd)["demand_block_actions"]
    smallest = raw.groupBy("property_id", "block_start_date").agg(F.min("block_id").alias("block_id"))
    assert smallest.join(cleaned, "block_id", "left_anti").where(F.col("property_id").isNotNull()).count() == 0


def test_purge_changes_nothing_unless_asked(spark, odd):
    root = new_run_dir(spark, "test-purge")
    total = ledgers.Catalog(spark, odd)["demand_block_actions"].count()
    counted = ledgers.purge_weeks(spark, odd, store_root=root)
    assert {r.remaining for r in counted.collect()} == {total}
    purged = ledgers.purge_weeks(spark, odd, delete=True, store_root=root)
    removed = sum(r.matched for r in purged.collect())
    assert {r.remaining for r in purged.collect()} == {total - removed}


def test_dedupe_reports_its_counts(spark, odd):
    root = new_run_dir(spark, "test-dedupe-counts")
    before = ledgers.Catalog(spark, odd)["demand_block_actions"].count()
    after = ledgers.dedupe_blocks(spark, odd, store_root=root).count()
    assert ledgers.dedupe_blocks(spark, odd, store_root=root).count() == after
    counts = {tuple(r) for r in spark.read.parquet(f"{root}/reports/dedupe_blocks").collect()}
    assert counts == {(before, after), (after, after)}


def test_reports_agree_with_the_kpi_row_after_new_evaluations(spark, odd):
    root, week = new_run_dir(spark, "test-report"), dt.date(2026, 2, 16)
    ledgers.weekly_rebooking_run(spark, odd, week=week, reference_date=week, store_root=root)
    row = ledgers.executive_report(spark, odd, week, root).first()
    summary = spark.read.parquet(f"{root}/reports/week={week}/rebooking_summary").first()
    assert summary is not None and summary[1] == row.rebook_evaluations


def test_fills_leave_no_fillable_null(spark, odd):
    out = new_run_dir(spark, "test-fills")
    for fill, name in ((features.impute_median, "median"), (features.impute_mode, "mode")):
        for r in fill(spark, odd, f"{out}/{name}").collect():
            cleaned = spark.read.parquet(f"{out}/{name}/{r.table_name}")
            assert r.filled > 0 and cleaned.where(F.col(r.column_name).isNull()).count() == 0
