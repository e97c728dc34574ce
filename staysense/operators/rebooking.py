"""Rebooking: find bookings worth moving to a cheaper equivalent supplier.

The chain, for a set of reference dates (one row per date in ``refs``):

``active_bookings`` -> ``cancellation_safety`` -> ``asof_snapshot`` ->
``cheaper_offers`` -> ``rebooking_candidates`` -> ``rebooking_risk`` ->
``rebooking_decisions`` -> ``optimization_summary`` / ``best_offers``.

Every row carries its ``ref_date``, so one plan evaluates one week or a
whole backfill of weeks; results for one date never depend on another.
The as-of lookup reduces rate history to distinct (hotel, scrape date)
intervals before touching bookings, so bookings are never joined to raw rate
history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysense.config import REBOOKING, RebookingRules
from staysense.functions.columns import clip, round_even
from staysense.operators.cleaning import current_quotes
from staysense.session import attach_scalars

BOOKING_COLS = (
    "booking_id",
    "property_id",
    "city",
    "supplier_id_booked",
    "standard_room_type",
    "meal_plan",
    "stay_checkin_date",
    "cancel_deadline_date",
    "booked_net_rate_inr",
    "cancellation_type",
    "cancel_penalty_pct",
)


def reference_dates(
    spark: SparkSession, bookings: DataFrame, dates: Sequence[dt.date | str] | dt.date | str | None = None
) -> DataFrame:
    """Reference dates as a small DataFrame; default the latest booked_date."""
    if dates is None:
        return bookings.agg(F.max("booked_date").alias("ref_date"))
    if isinstance(dates, (str, dt.date)):
        dates = [dates]
    vals = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates]
    return spark.createDataFrame([(d,) for d in vals], "ref_date date")


def active_bookings(bookings: DataFrame, refs: DataFrame) -> DataFrame:
    """Bookings open to rebooking on each reference date.

    Status exactly 'Confirmed', not NonRefundable (null passes), check-in
    after the date, deadline on or after it. ``refs`` is a parameter list, so
    it is broadcast; the range condition then runs locally on each booking
    partition.
    """
    b = bookings.dropDuplicates(["booking_id"]).where(
        (F.col("booking_status") == "Confirmed")
        & (F.col("cancellation_type").isNull() | (F.col("cancellation_type") != "NonRefundable"))
    )
    joined = b.join(
        F.broadcast(refs),
        (F.col("stay_checkin_date") > F.col("ref_date")) & (F.col("cancel_deadline_date") >= F.col("ref_date")),
    )
    return joined.select(
        "ref_date",
        *BOOKING_COLS,
        F.datediff("cancel_deadline_date", "ref_date").cast("int").alias("days_to_deadline"),
    )


def cancellation_safety(active: DataFrame, rules: RebookingRules = REBOOKING) -> DataFrame:
    """Penalty of cancelling each active booking now, and whether it is safe."""
    days = F.col("days_to_deadline")
    ctype = F.col("cancellation_type")
    full = F.col("booked_net_rate_inr") * F.col("cancel_penalty_pct")
    penalty = (
        F.when(ctype == "Refundable", F.lit(0.0))
        .when(
            (ctype == "PartialRefund") & (days > 0),
            full * F.greatest(F.lit(0.0), 1 - days / F.lit(rules.partial_refund_horizon_days)),
        )
        .otherwise(full)
    )
    not_nonref = ctype.isNull() | (ctype != "NonRefundable")
    safe = (days >= rules.min_days_before_deadline) & not_nonref
    reason = (
        F.when(~not_nonref, F.lit("Non-refundable booking"))
        .when(days < rules.min_days_before_deadline, F.format_string("Only %d days to the cancellation deadline", days))
        .otherwise(F.format_string("Safe: %d days to the cancellation deadline", days))
    )
    return active.select(
        "*",
        round_even(penalty, 2).alias("penalty_inr"),
        safe.alias("is_safe"),
        reason.alias("reason"),
    )


def scrape_intervals(rates: DataFrame) -> DataFrame:
    """Each hotel's distinct scrape dates as intervals [date, next date)."""
    dates = rates.select("property_id", "snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
    w = Window.partitionBy("property_id").orderBy("snapshot_date")
    return dates.withColumn("next_date", F.lead("snapshot_date").over(w))


def asof_snapshot(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """The hotel's latest scrape date on or before each booking's check-in."""
    b = bookings.select("booking_id", "property_id", "stay_checkin_date").dropDuplicates(["booking_id"])
    return b.join(asof_dates(b, rates), ["property_id", "stay_checkin_date"], "left").select("booking_id", "property_id", "asof_date")


def asof_dates(stays: DataFrame, rates: DataFrame) -> DataFrame:
    """The latest scrape date on or before each distinct (hotel, check-in).

    The range join sees a hotel's days, not its bookings or quotes, and each
    day matches at most one interval, so its size is bounded by the calendar.
    """
    iv = scrape_intervals(rates)
    b = stays.select("property_id", "stay_checkin_date").distinct()
    cond = (
        (b.property_id == iv.property_id)
        & (iv.snapshot_date <= b.stay_checkin_date)
        & (iv.next_date.isNull() | (b.stay_checkin_date < iv.next_date))
    )
    return b.join(iv, cond).select(b.property_id, b.stay_checkin_date, iv.snapshot_date.alias("asof_date"))


def room_equivalence(mapping: DataFrame) -> DataFrame:
    """Highest non-null equivalence per (hotel, supplier, room) over
    mappings that are not upgrade-only; ``has_rows`` marks keys present."""
    return (
        mapping.where(F.col("upgrade_only_flag") == 0)
        .groupBy("property_id", "supplier_id", "standard_room_type")
        .agg(F.max("equivalence_score").alias("best_equivalence"), F.lit(True).alias("has_rows"))
    )


def cheaper_offers(
    active: DataFrame, rates: DataFrame, mapping: DataFrame, rules: RebookingRules = REBOOKING
) -> DataFrame:
    """Cheaper available quotes from other suppliers on each booking's as-of date.

    Same hotel, room and meal plan (null never matches), available, strictly
    cheaper, another supplier and not NonRefundable. Quotes are the latest
    scrape per key; exact repeats count once.
    """
    a = active.join(asof_dates(active, rates), ["property_id", "stay_checkin_date"])
    quotes = current_quotes(rates).where(F.col("availability_flag") == 1).select(
        "property_id",
        F.col("supplier_id").alias("new_supplier"),
        "standard_room_type",
        "meal_plan",
        F.col("snapshot_date").alias("asof_date"),
        F.col("net_rate_inr").alias("new_rate_inr"),
        F.col("cancellation_type").alias("new_cancellation_type"),
        F.col("cancel_penalty_pct").alias("new_penalty_pct"),
    )
    offers = a.join(quotes, ["property_id", "standard_room_type", "meal_plan", "asof_date"]).where(
        (F.col("new_rate_inr") < F.col("booked_net_rate_inr"))
        & ~F.col("new_supplier").eqNullSafe(F.col("supplier_id_booked"))
        & (F.col("new_cancellation_type").isNull() | (F.col("new_cancellation_type") != "NonRefundable"))
    )
    eq = room_equivalence(mapping).withColumnRenamed("supplier_id", "new_supplier")
    offers = offers.join(eq, ["property_id", "new_supplier", "standard_room_type"], "left")
    equivalence = F.when(F.col("has_rows").isNull(), F.lit(rules.unknown_equivalence)).otherwise(
        round_even("best_equivalence", 3)
    )
    return offers.select(
        "ref_date",
        *[c for c in active.columns if c not in ("ref_date",)],
        "asof_date",
        "new_supplier",
        "new_rate_inr",
        round_even(F.col("booked_net_rate_inr") - F.col("new_rate_inr"), 2).alias("savings_inr"),
        equivalence.alias("equivalence_score"),
        "new_cancellation_type",
        "new_penalty_pct",
    )


def rebooking_candidates(
    bookings: DataFrame, rates: DataFrame, mapping: DataFrame, refs: DataFrame, rules: RebookingRules = REBOOKING
) -> DataFrame:
    """Every cheaper offer for every active booking that is safe to cancel.

    The cancellation terms are the new quote's; the days to the deadline and
    the penalty amount are the old booking's.
    """
    safety = cancellation_safety(active_bookings(bookings, refs), rules)
    safe = safety.where(F.col("is_safe"))
    offers = cheaper_offers(safe, rates, mapping, rules)
    return offers.select(
        "ref_date",
        "booking_id",
        "new_supplier",
        "property_id",
        "city",
        F.col("standard_room_type").alias("room_type"),
        "meal_plan",
        F.col("supplier_id_booked").alias("old_supplier"),
        F.col("booked_net_rate_inr").alias("old_cost_inr"),
        F.col("new_rate_inr").alias("new_cost_inr"),
        "savings_inr",
        F.col("penalty_inr").alias("estimated_penalty_inr"),
        "equivalence_score",
        "new_cancellation_type",
        "new_penalty_pct",
        "days_to_deadline",
    )


def rebooking_risk(candidates: DataFrame, suppliers: DataFrame, rules: RebookingRules = REBOOKING) -> DataFrame:
    """Cancellation, supplier, equivalence and timing risk, and their weighted sum."""
    d = F.col("days_to_deadline")
    ctype = F.col("new_cancellation_type")
    type_risk = (
        F.when(ctype == "Refundable", 0.0)
        .when(ctype == "PartialRefund", 30.0)
        .when(ctype == "NonRefundable", 100.0)
        .otherwise(50.0)
    )
    step = F.when(d <= 0, 100.0).when(d <= 2, 70.0).when(d <= 7, 30.0).otherwise(10.0)
    cancel_risk = 0.4 * type_risk + 0.3 * F.least(100 * F.col("new_penalty_pct"), F.lit(100.0)) + 0.3 * step
    cancel_risk = F.when(F.col("new_penalty_pct").isNull(), F.lit(None)).otherwise(cancel_risk)

    s = suppliers.select(
        F.col("supplier_id").alias("new_supplier"),
        F.col("booking_failure_rate").alias("_f"),
        F.col("supplier_cancellation_rate").alias("_c"),
        F.col("dispute_rate").alias("_d"),
        F.col("preferred_supplier_flag").alias("_p"),
        F.lit(True).alias("_known"),
    )
    raw = (40 * F.col("_f") + 30 * F.col("_c") + 20 * F.col("_d")) * F.lit(rules.supplier_risk_scale)
    raw = raw * F.when(F.col("_p") == 1, F.lit(0.6)).otherwise(F.lit(1.0))
    supplier_risk = F.when(F.col("_known").isNull(), F.lit(50.0)).otherwise(
        F.when(raw.isNull(), F.lit(None)).otherwise(F.least(raw, F.lit(100.0)))
    )
    equivalence_risk = F.when(F.col("equivalence_score").isNull(), F.lit(None)).otherwise(
        F.greatest(F.lit(0.0), 100 * (1 - F.col("equivalence_score")))
    )
    timing_risk = F.when(d <= 1, 90.0).when(d <= 3, 60.0).when(d <= 7, 30.0).when(d <= 14, 15.0).otherwise(5.0)
    out = candidates.join(s, "new_supplier", "left").select(
        *candidates.columns,
        cancel_risk.alias("cancel_risk"),
        supplier_risk.alias("supplier_risk"),
        equivalence_risk.alias("equivalence_risk"),
        timing_risk.alias("timing_risk"),
    )
    return out.withColumn(
        "risk_score",
        rules.weight_cancellation * F.col("cancel_risk")
        + rules.weight_supplier * F.col("supplier_risk")
        + rules.weight_equivalence * F.col("equivalence_risk")
        + rules.weight_timing * F.col("timing_risk"),
    )


def rebooking_decisions(risked: DataFrame, rules: RebookingRules = REBOOKING) -> DataFrame:
    """Rebook or Skip each candidate, with the reasons for each Skip.

    Rebook needs all seven tests; a null tested value fails its test. Tests
    use unrounded values; net, risk and profit are then rounded to 2dp and
    confidence to 3dp.
    """
    net = F.col("savings_inr") - F.col("estimated_penalty_inr")
    profit = F.when(F.col("old_cost_inr") > 0, 100 * net / F.col("old_cost_inr")).otherwise(F.lit(0.0))
    profit = F.when(net.isNull() | F.col("old_cost_inr").isNull(), F.lit(None)).otherwise(profit)
    df = risked.withColumn("_net", net).withColumn("_profit", profit)
    conf = clip(1 - 0.5 * F.col("risk_score") / 100 + 0.3 * F.col("_profit") / 100, 0.0, 1.0)
    df = df.withColumn("_conf", conf)

    def test(ok, label: str, value):
        return F.when(ok, F.lit(None)).otherwise(F.format_string(label, value))

    checks = [
        (F.col("savings_inr") >= rules.min_savings, "savings %s below minimum", F.col("savings_inr")),
        (F.col("_net") >= rules.min_net_profit, "net profit %s below minimum", round_even("_net", 2)),
        (F.col("equivalence_score") >= rules.min_equivalence, "equivalence %s too low", F.col("equivalence_score")),
        (F.col("risk_score") <= rules.max_risk, "risk %s too high", round_even("risk_score", 2)),
        (
            F.col("days_to_deadline") >= rules.min_days_before_deadline,
            "only %s days to deadline",
            F.col("days_to_deadline"),
        ),
        (F.col("new_penalty_pct") <= rules.max_penalty_fraction, "penalty fraction %s too high", F.col("new_penalty_pct")),
        (F.col("_conf") >= rules.min_confidence, "confidence %s too low", round_even("_conf", 3)),
    ]
    oks = [F.coalesce(ok, F.lit(False)) for ok, _, _ in checks]
    all_ok = oks[0]
    for o in oks[1:]:
        all_ok = all_ok & o
    reasons = F.concat_ws("; ", *[test(o, label, F.coalesce(v.cast("string"), F.lit("null"))) for o, (_, label, v) in zip(oks, checks)])
    return df.select(
        *[c for c in risked.columns if c != "risk_score"],
        round_even("_net", 2).alias("net_profit_inr"),
        round_even("risk_score", 2).alias("risk_score"),
        round_even("_profit", 2).alias("profit_score"),
        round_even("_conf", 3).alias("confidence"),
        F.when(all_ok, F.lit("Rebook")).otherwise(F.lit("Skip")).alias("decision"),
        reasons.alias("reasons"),
    )


def evaluate_rebookings(
    bookings: DataFrame,
    rates: DataFrame,
    mapping: DataFrame,
    suppliers: DataFrame,
    refs: DataFrame,
    rules: RebookingRules = REBOOKING,
) -> DataFrame:
    """Candidates, risk and decisions for every reference date in ``refs``."""
    cands = rebooking_candidates(bookings, rates, mapping, refs, rules)
    return rebooking_decisions(rebooking_risk(cands, suppliers, rules), rules)


def optimization_summary(decisions: DataFrame) -> DataFrame:
    """One row: evaluations, rebookings, rebook share, savings, penalties,
    net margin and mean confidence of the Rebook rows. Money and rounded
    scores are summed as decimals so the totals do not depend on row order."""
    rb = F.col("decision") == "Rebook"
    money = "decimal(38,2)"
    agg = decisions.agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count_if(rb).alias("rebooked"),
        F.sum(F.when(rb, F.col("savings_inr").cast(money))).alias("_s"),
        F.sum(F.when(rb, F.col("estimated_penalty_inr").cast(money))).alias("_p"),
        F.avg(F.when(rb, F.col("confidence").cast("decimal(18,3)"))).alias("_c"),
    )
    return agg.select(
        F.col("evaluations").cast("long"),
        F.col("rebooked").cast("long"),
        F.when(F.col("evaluations") > 0, round_even(100.0 * F.col("rebooked") / F.col("evaluations"), 1))
        .otherwise(F.lit(0.0))
        .alias("rebook_pct"),
        F.coalesce(F.col("_s").cast("double"), F.lit(0.0)).alias("total_savings_inr"),
        F.coalesce(F.col("_p").cast("double"), F.lit(0.0)).alias("total_penalty_inr"),
        F.coalesce((F.col("_s") - F.col("_p")).cast("double"), F.lit(0.0)).alias("net_margin_inr"),
        F.coalesce(round_even(F.col("_c").cast("double"), 3), F.lit(0.0)).alias("avg_confidence"),
    )


def best_offers(decisions: DataFrame, keys: Sequence[str] = ("booking_id",)) -> DataFrame:
    """Each booking's single best Rebook row: highest net profit, then
    confidence, then smallest supplier. A partial ``min`` over a struct, so
    a booking with many offers never gathers them in one place."""
    rb = decisions.where(F.col("decision") == "Rebook")
    best = rb.groupBy(*keys).agg(
        F.min(
            F.struct(
                (-F.col("net_profit_inr")).alias("_n"),
                (-F.col("confidence")).alias("_c"),
                F.col("new_supplier").alias("_s"),
                F.struct(*[c for c in decisions.columns if c not in keys]).alias("row"),
            )
        ).alias("b")
    )
    return best.select(*keys, "b.row.*")


def replacement_quotes(bookings: DataFrame, rates: DataFrame, reference_date: dt.date | None = None) -> DataFrame:
    """Each confirmed upcoming stay with the cheapest other supplier that could take it over.

    Offers are those of the hotel's latest scrape on or before the reference
    date (default: the latest booking date), for the same room and meal plan.
    Only the two cheapest suppliers of each are kept: one of them is not the
    one that holds the booking. ``new_supplier`` and ``new_rate_inr`` are null
    where nobody else offers the stay.
    """
    refs = reference_dates(bookings.sparkSession, bookings, reference_date)
    stays = attach_scalars(bookings.dropDuplicates(["booking_id"]), refs).where("booking_status = 'Confirmed' AND stay_checkin_date > ref_date")
    past = attach_scalars(rates, refs).where("snapshot_date <= ref_date")
    latest = past.groupBy("property_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    offers = current_quotes(rates.join(latest, ["property_id", "snapshot_date"], "left_semi")).where("availability_flag = 1 AND net_rate_inr > 0")
    product = ["property_id", "standard_room_type", "meal_plan"]
    per_supplier = offers.groupBy(*product, "supplier_id").agg(F.min("net_rate_inr").alias("rate"))
    cheapest = per_supplier.withColumn("rank", F.row_number().over(Window.partitionBy(*product).orderBy("rate", "supplier_id"))).where("rank <= 2")
    two = cheapest.groupBy(*product).agg(F.min(F.struct("rate", "supplier_id")).alias("first"), F.max(F.struct("rate", "supplier_id")).alias("second"))
    joined = stays.join(two, product, "left")
    held = [F.when(F.col(f"{c}.supplier_id") != F.col("supplier_id_booked"), F.col(c)) for c in ("first", "second")]
    return joined.withColumn("offer", F.coalesce(*held)).select(
        "booking_id", *product, "supplier_id_booked", "stay_checkin_date", "booked_net_rate_inr",
        F.col("offer.supplier_id").alias("new_supplier"), F.col("offer.rate").alias("new_rate_inr"),
    )


def supplier_failure_plan(replacements: DataFrame) -> DataFrame:
    """Per supplier: upcoming stays, how many another one could take over, and the extra cost."""
    return replacements.groupBy(F.col("supplier_id_booked").alias("supplier_id")).agg(
        F.count("*").alias("bookings"),
        F.count("new_supplier").alias("replaceable"),
        F.sum("booked_net_rate_inr").alias("booked_cost_inr"),
        F.coalesce(F.sum(F.col("new_rate_inr") - F.col("booked_net_rate_inr")), F.lit(0.0)).alias("extra_cost_inr"),
    )


def bookings_after_moves(bookings: DataFrame, evals: DataFrame, executions: DataFrame) -> DataFrame:
    """Every booking with the supplier and cost that now hold.

    An evaluation's latest attempt says whether its booking was moved, and the
    latest of a booking's moves counts. While a move is not invoiced, its
    estimated cost stands in. A move undone later gives the booking its
    original values back.
    """
    order = F.struct("executed_at", "execution_id")
    final = executions.groupBy("rebooking_eval_id").agg(F.max(F.struct(order.alias("at"), "moved_flag", "final_cost_inr")).alias("last")).where("last.moved_flag = 1")
    known = evals.select("rebooking_eval_id", "booking_id", "new_supplier", "new_cost_inr").dropDuplicates(["rebooking_eval_id"])
    cost = F.coalesce("last.final_cost_inr", "new_cost_inr")
    moves = final.join(known, "rebooking_eval_id").groupBy("booking_id").agg(F.max(F.struct("last.at", F.col("new_supplier").alias("supplier"), cost.alias("cost"))).alias("move"))
    moved = F.col("move").isNotNull()
    values = {"supplier_id_booked": "move.supplier", "booked_net_rate_inr": "move.cost"}
    joined = bookings.dropDuplicates(["booking_id"]).join(moves, "booking_id", "left")
    return joined.select(*(F.when(moved, F.col(values[c])).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in bookings.columns))
