"""Weekly KPIs and reports from the block and rebooking ledgers.

Weekly operators group by week, so one job covers any number of weeks.
Ledger rows count as stored (repeats included) unless stated. Money is summed
as decimals, so totals do not depend on the order rows arrive in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysense.config import REPORTING, ReportRules
from staysense.functions.columns import exact_mean, normalized_decision, round_even
from staysense.operators.quantiles import approx_quantiles, exact_quantiles
from staysense.session import attach_scalars

MONEY = "decimal(38,2)"


def money_sum(c: str | Column) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.sum(x.cast(MONEY))


def dates_frame(spark: SparkSession, dates: Sequence[dt.date | str], name: str = "week_start") -> DataFrame:
    vals = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates]
    return spark.createDataFrame([(d,) for d in vals], f"{name} date")


def ledger_weeks(blocks: DataFrame) -> DataFrame:
    return blocks.select("week_start").where(F.col("week_start").isNotNull()).distinct()


def with_decision(evals: DataFrame) -> DataFrame:
    """Adds ``decision_norm``: the decision trimmed and case-folded."""
    return evals.withColumn("decision_norm", normalized_decision("decision"))


# ----------------------------------------------------------------- blocking
def blocking_summary(blocks: DataFrame, weeks: DataFrame) -> DataFrame:
    """Per listed week: hotels, blocks, cities, rooms, uplift and rooms per
    hotel; a week without rows gives zeros."""
    agg = blocks.groupBy("week_start").agg(
        F.count_distinct("property_id").alias("properties"),
        F.count(F.lit(1)).alias("blocks"),
        F.count_distinct("city").alias("cities"),
        F.sum(F.col("rooms_blocked_per_night").cast("long")).alias("total_rooms"),
        money_sum("expected_revenue_uplift_inr").alias("_uplift"),
    )
    out = weeks.join(agg, "week_start", "left")
    props = F.coalesce(F.col("properties"), F.lit(0))
    rooms = F.coalesce(F.col("total_rooms"), F.lit(0))
    return out.select(
        "week_start",
        props.cast("long").alias("properties"),
        F.coalesce(F.col("blocks"), F.lit(0)).cast("long").alias("blocks"),
        F.coalesce(F.col("cities"), F.lit(0)).cast("long").alias("cities"),
        rooms.cast("long").alias("total_rooms"),
        F.coalesce(F.col("_uplift").cast("double"), F.lit(0.0)).alias("total_uplift_inr"),
        F.when(props > 0, round_even(rooms / props, 1)).otherwise(F.lit(0.0)).alias("rooms_per_property"),
    )


def top_blocks(blocks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` blocks with the highest uplift per week (ties: smaller id)."""
    w = Window.partitionBy("week_start").orderBy(F.col("expected_revenue_uplift_inr").desc(), F.col("block_id").asc())
    return (
        blocks.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "week_start",
            F.col("rank").cast("int"),
            "block_id",
            "property_id",
            "city",
            "rooms_blocked_per_night",
            "expected_revenue_uplift_inr",
        )
    )


def blocks_by_city(blocks: DataFrame) -> DataFrame:
    """Blocks, rooms and uplift per city over the whole ledger."""
    return blocks.groupBy("city").agg(
        F.count(F.lit(1)).cast("long").alias("blocks"),
        F.sum(F.col("rooms_blocked_per_night").cast("long")).cast("long").alias("total_rooms"),
        money_sum("expected_revenue_uplift_inr").cast("double").alias("total_uplift_inr"),
    )


def weekly_block_trend(blocks: DataFrame) -> DataFrame:
    """Hotels blocked, rooms and uplift per ledger week."""
    return blocks.groupBy("week_start").agg(
        F.count_distinct("property_id").cast("long").alias("properties"),
        F.sum(F.col("rooms_blocked_per_night").cast("long")).cast("long").alias("total_rooms"),
        money_sum("expected_revenue_uplift_inr").cast("double").alias("total_uplift_inr"),
    )


def reason_counts(blocks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent block reason parts; parts keep their numbers."""
    parts = (
        blocks.where(F.col("block_reason").isNotNull() & (F.trim("block_reason") != ""))
        .select(F.explode(F.split("block_reason", "[+]")).alias("_p"))
        .select(F.trim("_p").alias("reason"))
        .where(F.col("reason") != "")
    )
    counts = parts.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("blocks"))
    top = counts.orderBy(F.col("blocks").desc(), F.col("reason").asc()).limit(n)
    w = Window.orderBy(F.col("blocks").desc(), F.col("reason").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "reason", "blocks")


def null_reason_audit(blocks: DataFrame) -> DataFrame:
    """Blocks with and without a reason, per week and in total (null week)."""
    has = F.col("block_reason").isNotNull() & (F.trim("block_reason") != "")
    agg = (
        blocks.withColumn("_has", has)
        .rollup("week_start")
        .agg(F.count(F.lit(1)).alias("blocks"), F.count_if("_has").alias("with_reason"), F.grouping_id().alias("_g"))
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit(None).cast("date")).otherwise(F.col("week_start")).alias("week_start"),
        F.col("blocks").cast("long"),
        F.col("with_reason").cast("long"),
        (F.col("blocks") - F.col("with_reason")).cast("long").alias("without_reason"),
    )


def city_concentration(blocks: DataFrame) -> DataFrame:
    """Share of all blocks per city, flagging a dominant city (over half) and
    the three cities with fewest blocks when there are three or more."""
    per = blocks.groupBy("city").agg(F.count(F.lit(1)).alias("blocks"))
    totals = per.agg(F.sum("blocks").alias("_all"), F.count(F.lit(1)).alias("_cities"))
    w = Window.orderBy(F.col("blocks").asc(), F.col("city").asc())
    out = attach_scalars(per, totals).withColumn("_rank", F.row_number().over(w))
    share = 100.0 * F.col("blocks") / F.col("_all")
    return out.select(
        "city",
        F.col("blocks").cast("long"),
        share.alias("share_pct"),
        (share > 50).alias("dominant"),
        ((F.col("_cities") >= 3) & (F.col("_rank") <= 3)).alias("least_three"),
    )


def block_diagnostics(blocks: DataFrame, properties: DataFrame, start: dt.date) -> DataFrame:
    """For one block start date: share of hotels blocked, room statistics and
    counts of five reason families (case-sensitive substrings)."""
    b = blocks.where(F.col("block_start_date") == F.lit(start))
    r = F.col("block_reason")
    families = {
        "sellout_reasons": "High sellout risk",
        "spike_reasons": "Demand spike",
        "price_reasons": "Price inflation",
        "event_reasons": "Event activity",
        "composite_reasons": "Composite score",
    }
    agg = b.agg(
        F.count(F.lit(1)).alias("blocks"),
        F.min("rooms_blocked_per_night").alias("min_rooms"),
        F.avg("rooms_blocked_per_night").alias("avg_rooms"),
        F.max("rooms_blocked_per_night").alias("max_rooms"),
        *[F.count_if(r.contains(s)).alias(k) for k, s in families.items()],
    )
    hotels = properties.agg(F.count(F.lit(1)).alias("_hotels"))
    out = attach_scalars(agg, hotels)
    return out.select(
        F.col("blocks").cast("long"),
        F.when(F.col("_hotels") > 0, 100.0 * F.col("blocks") / F.col("_hotels")).alias("block_rate_pct"),
        F.col("min_rooms").cast("int"),
        F.col("avg_rooms").cast("double"),
        F.col("max_rooms").cast("int"),
        *[F.col(k).cast("long") for k in families],
    )


# ---------------------------------------------------------------- rebooking
def rebooking_summary(evals: DataFrame) -> DataFrame:
    """Per evaluation week: evaluations, rebookings, share, savings,
    penalties, net margin, margin per rebooking and mean confidence."""
    e = with_decision(evals)
    rb = F.col("decision_norm") == "Rebook"
    agg = e.groupBy("eval_week").agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count_if(rb).alias("rebooked"),
        money_sum(F.when(rb, F.col("savings_inr"))).alias("_s"),
        money_sum(F.when(rb, F.col("estimated_penalty_inr"))).alias("_p"),
        exact_mean(F.when(rb, F.col("confidence")), 3).alias("_c"),
    )
    net = F.coalesce(F.col("_s"), F.lit(0)) - F.coalesce(F.col("_p"), F.lit(0))
    return agg.select(
        "eval_week",
        F.col("evaluations").cast("long"),
        F.col("rebooked").cast("long"),
        F.when(F.col("evaluations") > 0, round_even(100.0 * F.col("rebooked") / F.col("evaluations"), 1))
        .otherwise(0.0)
        .alias("rebook_pct"),
        F.coalesce(F.col("_s").cast("double"), F.lit(0.0)).alias("total_savings_inr"),
        F.coalesce(F.col("_p").cast("double"), F.lit(0.0)).alias("total_penalty_inr"),
        net.cast("double").alias("net_margin_inr"),
        F.when(F.col("rebooked") > 0, round_even(net.cast("double") / F.col("rebooked"), 2))
        .otherwise(0.0)
        .alias("margin_per_rebooking"),
        F.coalesce(F.col("_c"), F.lit(0.0)).alias("avg_confidence"),
    )


def supplier_performance(evals: DataFrame, week: dt.date | None = None) -> DataFrame:
    """Per new supplier over rebooked rows: count, mean and total savings,
    mean risk and mean confidence."""
    e = with_decision(evals).where(F.col("decision_norm") == "Rebook")
    if week is not None:
        e = e.where(F.col("eval_week") == F.lit(week))
    return e.groupBy("new_supplier").agg(
        F.count(F.lit(1)).cast("long").alias("rebookings"),
        F.avg("savings_inr").alias("avg_savings_inr"),
        money_sum("savings_inr").cast("double").alias("total_savings_inr"),
        F.avg("risk_score").alias("avg_risk"),
        F.avg("confidence").alias("avg_confidence"),
    )


def high_value_skips(evals: DataFrame, approximate: bool = False) -> DataFrame:
    """Per week, Skip rows whose savings exceed the week's 75th percentile
    of Skip savings (exact and interpolated, or approximate)."""
    skips = with_decision(evals).where(F.col("decision_norm") == "Skip")
    if approximate:
        q = approx_quantiles(skips, "savings_inr", [0.75], group_cols=["eval_week"], names=["cutoff"])
    else:
        q = exact_quantiles(
            skips, "savings_inr", [0.75], group_cols=["eval_week"], names=["cutoff"]
        )
    j = skips.join(q.select("eval_week", "cutoff"), "eval_week")
    above = F.col("savings_inr") > F.col("cutoff")
    agg = j.groupBy("eval_week", "cutoff").agg(
        F.count_if(above).alias("high_value_skips"), money_sum(F.when(above, F.col("savings_inr"))).alias("_m")
    )
    return agg.select(
        "eval_week",
        "cutoff",
        F.col("high_value_skips").cast("long"),
        F.coalesce(F.col("_m").cast("double"), F.lit(0.0)).alias("missed_savings_inr"),
    )


def decision_trend(evals: DataFrame) -> DataFrame:
    """Evaluations per decision: per week, per decision and overall."""
    e = with_decision(evals)
    agg = e.rollup("decision_norm", "eval_week").agg(F.count(F.lit(1)).alias("evaluations"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "week").when(F.col("_g") == 1, "decision").otherwise("all")
    return agg.select(
        level.alias("level"),
        F.when(F.col("_g") == 3, F.lit(None).cast("string")).otherwise(F.col("decision_norm")).alias("decision"),
        F.when(F.col("_g") == 0, F.col("eval_week")).otherwise(F.lit(None).cast("date")).alias("eval_week"),
        F.col("evaluations").cast("long"),
    )


def rebook_health(evals: DataFrame, rules: ReportRules = REPORTING) -> DataFrame:
    """All-time rebook percentage and whether it is low, healthy or high."""
    e = with_decision(evals)
    agg = e.agg(F.count(F.lit(1)).alias("evaluations"), F.count_if(F.col("decision_norm") == "Rebook").alias("rebooked"))
    pct = F.when(F.col("evaluations") > 0, 100.0 * F.col("rebooked") / F.col("evaluations")).otherwise(0.0)
    return agg.select(
        F.col("evaluations").cast("long"),
        F.col("rebooked").cast("long"),
        pct.alias("rebook_pct"),
        F.when(pct < rules.health_low_pct, "low").when(pct > rules.health_high_pct, "high").otherwise("healthy").alias("status"),
    )


def top_evaluations(evals: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` evaluations with the largest savings, with net profit."""
    top = evals.orderBy(F.col("savings_inr").desc(), F.col("rebooking_eval_id").asc()).limit(n)
    w = Window.orderBy(F.col("savings_inr").desc(), F.col("rebooking_eval_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "rebooking_eval_id",
        "booking_id",
        "new_supplier",
        "savings_inr",
        (F.col("savings_inr") - F.col("estimated_penalty_inr")).alias("net_profit_inr"),
        "decision",
    )


# ------------------------------------------------------------ capture, KPIs
def sellout_capture(daily: DataFrame, blocks: DataFrame, weeks: DataFrame, rules: ReportRules = REPORTING) -> DataFrame:
    """Per week: hotels that sold out in [W, W+6], how many were blocked that
    week, the capture share and its gap to the target, with up to 20 missed
    hotel ids.

    Each sold-out day in the range of the listed weeks is expanded to the seven weeks that could contain it
    and equi-joined to the listed weeks, so the match is a plain hash join.
    """
    first, last = weeks.agg(F.min("week_start")).scalar(), weeks.agg(F.date_add(F.max("week_start"), 6)).scalar()
    so = daily.where((F.col("sold_out_flag") == 1) & F.col("date").between(first, last)).select("property_id", "date").distinct()
    cand = so.select("property_id", F.explode(F.sequence(F.date_sub("date", 6), F.col("date"))).alias("week_start"))
    sold = cand.join(weeks, "week_start").distinct()
    blocked = blocks.select("property_id", "week_start").distinct().withColumn("_b", F.lit(True))
    j = sold.join(blocked, ["property_id", "week_start"], "left")
    w = Window.partitionBy("week_start").orderBy("property_id")
    missed = (
        j.where(F.col("_b").isNull())
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= 20)
        .groupBy("week_start")
        .agg(F.array_sort(F.collect_list("property_id")).alias("missed_ids"))
    )
    counts = j.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("sold_out"), F.count_if(F.col("_b").isNotNull()).alias("blocked")
    )
    out = weeks.join(counts, "week_start", "left").join(missed, "week_start", "left")
    sold_n = F.coalesce(F.col("sold_out"), F.lit(0))
    blk = F.coalesce(F.col("blocked"), F.lit(0))
    capture = round_even(100.0 * blk / F.greatest(sold_n, F.lit(1)), 1)
    return out.select(
        "week_start",
        sold_n.cast("long").alias("sold_out"),
        blk.cast("long").alias("blocked"),
        (sold_n - blk).cast("long").alias("missed"),
        capture.alias("capture_pct"),
        F.greatest(F.lit(rules.sellout_capture_target) - capture, F.lit(0.0)).alias("gap_pct"),
        F.coalesce(F.col("missed_ids"), F.array().cast("array<string>")).alias("missed_ids"),
    )


def kpi_rows(blocks: DataFrame, evals: DataFrame, weeks: DataFrame) -> DataFrame:
    """The KPI row of each listed week from the two ledgers (zeros when a
    week has no rows); money at 2dp."""
    b = blocks.groupBy("week_start").agg(
        F.count_distinct("property_id").alias("_props"),
        F.sum(F.col("rooms_blocked_per_night").cast("long")).alias("_rooms"),
        money_sum("expected_revenue_uplift_inr").alias("_uplift"),
    )
    e = with_decision(evals)
    rb = F.col("decision_norm") == "Rebook"
    r = e.groupBy(F.col("eval_week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("_evals"),
        F.count_if(rb).alias("_rebooks"),
        money_sum(F.when(rb, F.col("savings_inr") - F.col("estimated_penalty_inr"))).alias("_margin"),
    )
    out = weeks.join(b, "week_start", "left").join(r, "week_start", "left")
    return out.select(
        "week_start",
        F.coalesce(F.col("_props"), F.lit(0)).cast("long").alias("properties_blocked"),
        F.coalesce(F.col("_rooms"), F.lit(0)).cast("long").alias("total_rooms_blocked"),
        round_even(F.coalesce(F.col("_uplift").cast("double"), F.lit(0.0)), 2).alias("expected_uplift_inr"),
        F.coalesce(F.col("_evals"), F.lit(0)).cast("long").alias("rebook_evaluations"),
        F.coalesce(F.col("_rebooks"), F.lit(0)).cast("long").alias("rebook_count"),
        round_even(F.coalesce(F.col("_margin").cast("double"), F.lit(0.0)), 2).alias("margin_recovered_inr"),
    )


def source_weeks(blocks: DataFrame, evals: DataFrame) -> DataFrame:
    """Every distinct week of either ledger."""
    return (
        blocks.select("week_start")
        .union(evals.select(F.col("eval_week").alias("week_start")))
        .where(F.col("week_start").isNotNull())
        .distinct()
    )


def merge_kpis(kpi: DataFrame, fresh: DataFrame) -> DataFrame:
    """The KPI ledger with every week of ``fresh`` replaced by its fresh row;
    other weeks stay as stored, repeats kept."""
    kept = kpi.join(fresh.select("week_start"), "week_start", "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def kpi_differences(kpi: DataFrame, blocks: DataFrame, evals: DataFrame) -> DataFrame:
    """Stored KPI rows that the ledgers do not bear out, and the rows that should stand there.

    Every week of the KPI ledger or of the other two should have exactly one
    row. Stored and expected rows cancel each other one to one, so surplus
    copies of a correct row are left over as well.
    """
    weeks = source_weeks(blocks, evals).union(kpi.select("week_start")).distinct()
    expected = kpi_rows(blocks, evals, weeks)
    money = {"expected_uplift_inr", "margin_recovered_inr"}
    stored = kpi.select(*(round_even(c, 2).alias(c) if c in money else F.col(c).cast(t) for c, t in expected.dtypes))
    sides = (("stored", stored.exceptAll(expected)), ("expected", expected.exceptAll(stored)))
    one, other = (df.select(F.lit(side).alias("side"), "*") for side, df in sides)
    return one.unionByName(other)


def margin_subtotals(evals: DataFrame) -> DataFrame:
    """Margin of rebookings by city, new supplier and week, with all subtotals.

    A null means that the row covers all values of that column. The rows are
    first summed by all three, so the eight groupings read those sums.
    """
    keys = ("city", "new_supplier", "eval_week")
    amounts = {"rebookings": F.lit(1), "savings_inr": F.col("savings_inr"), "penalties_inr": F.col("estimated_penalty_inr")}
    finest = with_decision(evals).where("decision_norm = 'Rebook'").groupBy(*keys).agg(*(F.sum(v).alias(c) for c, v in amounts.items()))
    return finest.cube(*keys).agg(*(F.sum(c).alias(c) for c in amounts)).withColumn("margin_inr", F.col("savings_inr") - F.col("penalties_inr"))


def kpi_trends(kpi: DataFrame, start: dt.date, limit: int = 56) -> DataFrame:
    """KPI rows from ``start`` on, the ``limit`` latest, with rebook percent."""
    rows = kpi.where(F.col("week_start") >= F.lit(start)).orderBy(F.col("week_start").desc()).limit(limit)
    pct = F.when(F.col("rebook_evaluations") > 0, round_even(100.0 * F.col("rebook_count") / F.col("rebook_evaluations"), 1))
    return rows.select(
        "week_start",
        "properties_blocked",
        "expected_uplift_inr",
        "rebook_count",
        "margin_recovered_inr",
        F.coalesce(pct, F.lit(0.0)).alias("rebook_pct"),
    )


def kpi_snapshot(kpi: DataFrame, week: dt.date) -> DataFrame:
    """One KPI row for the week, else one with the latest week."""
    return kpi.orderBy((F.col("week_start") == F.lit(week)).desc_nulls_last(), F.col("week_start").desc_nulls_last()).limit(1)


def weekly_alerts(kpi: DataFrame, rules: ReportRules = REPORTING) -> DataFrame:
    """Week-over-week alerts over weeks that hold exactly one KPI row: a
    change in hotels blocked, and a margin move beyond +/-10 percent.

    The week sequence is a window over distinct weeks, so it is bounded by
    the number of weeks, not by ledger size.
    """
    single = kpi.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("properties_blocked").alias("properties_blocked"),
        F.first("margin_recovered_inr").alias("margin_recovered_inr"),
    ).where((F.col("_n") == 1) & F.col("week_start").isNotNull())
    w = Window.orderBy("week_start")
    df = single.select(
        "week_start",
        "properties_blocked",
        "margin_recovered_inr",
        F.lag("week_start").over(w).alias("previous_week"),
        F.lag("properties_blocked").over(w).alias("_pb"),
        F.lag("margin_recovered_inr").over(w).alias("_pm"),
    ).where(F.col("previous_week").isNotNull())
    change = F.when(F.col("_pm") > 0, 100.0 * (F.col("margin_recovered_inr") - F.col("_pm")) / F.col("_pm"))
    return df.select(
        "week_start",
        "previous_week",
        (~F.col("properties_blocked").eqNullSafe(F.col("_pb"))).alias("blocked_changed"),
        change.alias("margin_change_pct"),
        F.coalesce((change > rules.margin_alert_pct) | (change < -rules.margin_alert_pct), F.lit(False)).alias(
            "margin_alert"
        ),
    )


def recommendations(
    blocking: DataFrame,
    rebooking: DataFrame,
    capture: DataFrame,
    skips: DataFrame,
    evals_week: DataFrame,
    rules: ReportRules = REPORTING,
) -> DataFrame:
    """Rule-based recommendations for one week from its one-row figures.

    Each input is at most one row for the week (zeros when absent); the
    rules become an array of optional structs, expanded with ``inline``.
    """
    rb = with_decision(evals_week).where(F.col("decision_norm") == "Rebook")
    best = rb.groupBy("new_supplier").agg(F.avg("savings_inr").alias("_avg"))
    best = best.agg(F.min(F.struct((-F.col("_avg")).alias("n"), F.col("new_supplier").alias("s"))).alias("_best"))

    figures = blocking.agg(F.sum("properties").alias("properties"))
    figures = attach_scalars(figures, rebooking.agg(F.sum("rebook_pct").alias("rebook_pct")))
    figures = attach_scalars(figures, capture.agg(F.max("gap_pct").alias("gap_pct")))
    figures = attach_scalars(figures, skips.agg(F.sum("missed_savings_inr").alias("missed")))
    figures = attach_scalars(figures, best)
    props = F.coalesce(F.col("properties"), F.lit(0))
    pct = F.coalesce(F.col("rebook_pct"), F.lit(0.0))
    gap = F.coalesce(F.col("gap_pct"), F.lit(rules.sellout_capture_target))
    missed = F.coalesce(F.col("missed"), F.lit(0.0))

    def rec(cond, cat, prio, text):
        return F.when(cond, F.struct(F.lit(cat).alias("category"), F.lit(prio).alias("priority"), text.alias("recommendation")))

    recs = F.array(
        rec(gap > rules.capture_gap_alert, "Blocking Strategy", "High",
            F.format_string("Sell-out capture is %.1f points below target; block earlier for high-risk hotels.", gap)),
        rec(props == 0, "Blocking Strategy", "High", F.lit("No hotels were blocked this week; review scoring thresholds.")),
        rec(pct < rules.low_rebook_pct, "Rebooking Optimization", "Medium",
            F.format_string("Only %.1f%% of evaluations were rebooked; widen the supplier search.", pct)),
        rec(missed > rules.missed_savings_alert, "Rebooking Optimization", "High",
            F.format_string("High-value skips left INR %.2f of savings; review the risk limits.", missed)),
        rec(F.col("_best").isNotNull(), "Supplier Optimization", "Medium",
            F.format_string("Supplier %s gives the highest mean savings; prioritize its offers.", F.col("_best.s"))),
        rec(F.lit(True), "General", "Low", F.lit("Keep monitoring demand signals and supplier reliability weekly.")),
    )
    rows = figures.select(F.inline(F.filter(recs, lambda x: x.isNotNull())))
    w = Window.orderBy(F.monotonically_increasing_id())
    return rows.select(F.row_number().over(w).cast("int").alias("seq"), "category", "priority", "recommendation")


# ------------------------------------------------------------ portfolio views
def property_occupancy(daily: DataFrame, start: dt.date, spike_factor: float = 1.3) -> DataFrame:
    """Per hotel from ``start``: days, mean occupancy, request spike days,
    sold-out days and share. Exact repeats count once."""
    d = daily.where(F.col("date") >= F.lit(start)).dropDuplicates(["property_id", "date"])
    occ = F.when(F.col("base_inventory_rooms") > 0, F.col("rooms_sold") / F.col("base_inventory_rooms")).otherwise(
        F.when(F.col("rooms_sold").isNotNull(), F.lit(0.0))
    )
    d = d.withColumn("_occ", occ).withColumn("_mean_req", F.avg("booking_requests").over(Window.partitionBy("property_id")))
    agg = d.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("_occ").alias("avg_occupancy"),
        F.count_if(F.col("booking_requests") > spike_factor * F.col("_mean_req")).alias("spike_days"),
        F.count_if(F.col("sold_out_flag") == 1).alias("sold_out_days"),
    )
    return agg.select(
        "property_id",
        F.col("days").cast("long"),
        "avg_occupancy",
        F.col("spike_days").cast("long"),
        F.col("sold_out_days").cast("long"),
        (F.col("sold_out_days") / F.col("days")).alias("sold_out_share"),
    )


def property_history(properties: DataFrame, blocks: DataFrame, evals: DataFrame) -> DataFrame:
    """Each hotel's attributes with block, evaluation and rebooking counts
    and gross rebooking savings; each ledger is aggregated before joining."""
    b = blocks.groupBy("property_id").agg(F.count(F.lit(1)).alias("_blocks"))
    e = with_decision(evals)
    rb = F.col("decision_norm") == "Rebook"
    ev = e.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("_evals"),
        F.count_if(rb).alias("_rebooks"),
        money_sum(F.when(rb, F.col("savings_inr"))).alias("_savings"),
    )
    out = properties.join(b, "property_id", "left").join(ev, "property_id", "left")
    return out.select(
        "property_id",
        "property_name",
        "city",
        "star_rating",
        F.coalesce(F.col("_blocks"), F.lit(0)).cast("long").alias("blocks"),
        F.coalesce(F.col("_evals"), F.lit(0)).cast("long").alias("evaluations"),
        F.coalesce(F.col("_rebooks"), F.lit(0)).cast("long").alias("rebookings"),
        F.coalesce(F.col("_savings").cast("double"), F.lit(0.0)).alias("gross_savings_inr"),
    )


def portfolio_digest(
    blocks: DataFrame, evals: DataFrame, properties: DataFrame, suppliers: DataFrame, week: dt.date
) -> DataFrame:
    """One-row digest: the week's block totals and decision counts, hotel,
    city and supplier counts, and the most reliable supplier."""
    b = blocks.where(F.col("week_start") == F.lit(week)).agg(
        F.count(F.lit(1)).cast("long").alias("blocks"),
        F.coalesce(F.sum(F.col("rooms_blocked_per_night").cast("long")), F.lit(0)).cast("long").alias("rooms"),
        F.coalesce(money_sum("expected_revenue_uplift_inr").cast("double"), F.lit(0.0)).alias("uplift_inr"),
    )
    e = with_decision(evals).where(F.col("eval_week") == F.lit(week)).agg(
        F.count_if(F.col("decision_norm") == "Rebook").cast("long").alias("rebook_rows"),
        F.count_if(F.col("decision_norm") == "Skip").cast("long").alias("skip_rows"),
    )
    p = properties.agg(
        F.count(F.lit(1)).cast("long").alias("hotels"), F.count_distinct("city").cast("long").alias("cities")
    )
    s = suppliers.agg(
        F.count(F.lit(1)).cast("long").alias("suppliers"),
        F.min(
            F.when(
                F.col("booking_failure_rate").isNotNull(),
                F.struct(F.col("booking_failure_rate").alias("f"), F.col("supplier_id").alias("s")),
            )
        ).alias("_best"),
    )
    out = attach_scalars(attach_scalars(attach_scalars(b, e), p), s)
    return out.select(
        "blocks", "rooms", "uplift_inr", "rebook_rows", "skip_rows", "hotels", "cities", "suppliers",
        F.col("_best.s").alias("most_reliable_supplier"),
    )


def current_state(daily: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Hotels reporting, mean occupancy and sold-out count on one date
    (default the latest date)."""
    if as_of is None:
        ref = daily.agg(F.max("date").alias("as_of"))
    else:
        ref = daily.sparkSession.createDataFrame([(as_of,)], "as_of date")
    d = daily.join(F.broadcast(ref), F.col("date") == F.col("as_of")).dropDuplicates(["property_id", "date"])
    occ = F.when(F.col("base_inventory_rooms") > 0, F.col("rooms_sold") / F.col("base_inventory_rooms")).otherwise(
        F.when(F.col("rooms_sold").isNotNull(), F.lit(0.0))
    )
    agg = d.groupBy("as_of").agg(
        F.count_distinct("property_id").cast("long").alias("hotels"),
        round_even(F.avg(occ), 3).alias("avg_occupancy"),
        F.count_if(F.col("sold_out_flag") == 1).cast("long").alias("sold_out"),
    )
    return ref.join(agg, "as_of", "left").select(
        "as_of",
        F.coalesce(F.col("hotels"), F.lit(0)).cast("long").alias("hotels"),
        "avg_occupancy",
        F.coalesce(F.col("sold_out"), F.lit(0)).cast("long").alias("sold_out"),
    )


def city_signals(signals: DataFrame, cities: Sequence[str] | None = None, first_n: int = 5) -> DataFrame:
    """Daily demand and its components for chosen cities (default: the
    first five city names in binary order); exact repeats count once."""
    s = signals.dropDuplicates(["city", "date"])
    if cities is not None:
        s = s.where(F.col("city").isin(list(cities)))
    else:
        chosen = s.select("city").where(F.col("city").isNotNull()).distinct().orderBy("city").limit(first_n)
        s = s.join(F.broadcast(chosen), "city", "left_semi")
    return s.select(
        "city", "date", "city_demand_multiplier", "seasonality", "weekend_multiplier", "event_multiplier"
    )
