"""What came of earlier decisions, and how demand and suppliers compare.

* ``block_pickup``: room nights sold from each block against those blocked.
* ``rebooking_realized``: savings kept after rebookings were carried out.
* ``booking_pace``: rooms on the books before arrival, against last year.
* ``supplier_scorecard``: reliability beside price competitiveness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysense.operators.cleaning import current_quotes
from staysense.session import attach_scalars

PACE_DAYS = (60, 30, 14, 7, 0)


def or_zero(x):
    return F.coalesce(x, F.lit(0))


def block_pickup(blocks: DataFrame, pickups: DataFrame, properties: DataFrame) -> DataFrame:
    """Per block, the room nights hotels sold and released from it.

    Corrections replace earlier reports of the same night: a partial ``max``
    finds the latest. Nights outside the block, or whose latest report lacks
    the sold rooms, count as unreported.
    """
    latest = pickups.groupBy("block_id", "night").agg(
        F.max(F.struct("reported_at", "report_id", "rooms_sold", "rooms_released")).alias("r")
    )
    spans = blocks.select("block_id", "block_start_date", "block_end_date").distinct()
    inside = F.col("night").between(F.col("block_start_date"), F.col("block_end_date"))
    sums = (
        spans.join(latest, "block_id")
        .where(inside & F.col("r.rooms_sold").isNotNull())
        .groupBy(*spans.columns)
        .agg(
            F.count(F.lit(1)).alias("reported"),
            F.sum("r.rooms_sold").alias("sold"),
            F.sum("r.rooms_released").alias("released"),
        )
    )
    rates = properties.groupBy("property_id").agg(F.max("base_adr_inr").alias("rate"))
    nights = F.greatest(F.datediff("block_end_date", "block_start_date") + 1, F.lit(0))
    rooms = F.col("rooms_blocked_per_night").cast("long")
    offered = rooms * F.col("nights_reported")
    return (
        blocks.join(sums, spans.columns, "left")
        .join(rates, "property_id", "left")
        .withColumns({"nights_reported": or_zero(F.col("reported")), "room_nights_sold": or_zero(F.col("sold"))})
        .select(
            "block_id",
            "property_id",
            "week_start",
            (rooms * nights).alias("room_nights_blocked"),
            "nights_reported",
            "room_nights_sold",
            or_zero(F.col("released")).alias("room_nights_released"),
            (100.0 * F.col("room_nights_sold") / F.when(offered != 0, offered)).alias("pickup_pct"),
            (F.col("room_nights_sold") * F.col("rate")).alias("sold_value_inr"),
            "expected_revenue_uplift_inr",
        )
    )


def rebooking_realized(evaluations: DataFrame, executions: DataFrame) -> DataFrame:
    """Per week and new supplier, savings kept against those estimated.

    An evaluation's latest attempt gives its final state. Only moved bookings
    whose cost and penalty are both invoiced are compared.
    """
    final = executions.groupBy("rebooking_eval_id").agg(
        F.max(F.struct("executed_at", "execution_id", "moved_flag", "final_cost_inr", "penalty_paid_inr")).alias("x")
    )
    moved = F.col("x.moved_flag") == 1
    settled = moved & F.col("x.final_cost_inr").isNotNull() & F.col("x.penalty_paid_inr").isNotNull()
    estimate = F.col("savings_inr") - F.col("estimated_penalty_inr")
    kept = F.col("old_cost_inr") - F.col("x.final_cost_inr") - F.col("x.penalty_paid_inr")
    return (
        evaluations.where(F.lower(F.trim("decision")) == "rebook")
        .join(final, "rebooking_eval_id", "left")
        .groupBy("eval_week", "new_supplier")
        .agg(
            F.count(F.lit(1)).alias("rebook_decisions"),
            F.count_if(moved).alias("moved"),
            F.count_if(settled).alias("settled"),
            F.coalesce(F.sum(F.when(settled, estimate)), F.lit(0.0)).alias("estimated_net_inr"),
            F.coalesce(F.sum(F.when(settled, kept)), F.lit(0.0)).alias("realized_net_inr"),
        )
        .withColumn(
            "kept_pct",
            F.when(F.col("estimated_net_inr") > 0, 100 * F.col("realized_net_inr") / F.col("estimated_net_inr")),
        )
    )


def booking_pace(bookings: DataFrame, days_before: Sequence[int] = PACE_DAYS) -> DataFrame:
    """Rooms booked per city and night at set days before arrival, and for the
    same weekday a year earlier.

    One aggregate counts every lead time of a night at once, combined
    map-side, so a city with very many bookings sends one row per night and
    task. Lead times that lie after the latest booking are not known yet.
    """
    stays = (
        bookings.where((F.col("booking_status") == "Confirmed") & (F.col("stay_checkout_date") > F.col("stay_checkin_date")))
        .select("booking_id", "city", "stay_checkin_date", "stay_checkout_date", "booked_date")
        .distinct()
        .withColumn("night", F.explode(F.sequence("stay_checkin_date", F.date_sub("stay_checkout_date", 1))))
    )
    counts = stays.groupBy("city", "night").agg(
        *(F.count_if(F.col("booked_date") <= F.date_sub("night", d)).alias(f"d{d}") for d in days_before)
    )
    last_year = counts.select("city", F.date_add("night", 364).alias("night"), *(F.col(f"d{d}").alias(f"y{d}") for d in days_before))
    figures = F.array(
        *(
            F.struct(
                F.lit(d).alias("days_before"), F.col(f"d{d}").alias("rooms_booked"), or_zero(F.col(f"y{d}")).alias("rooms_last_year")
            )
            for d in days_before
        )
    )
    paced = counts.join(last_year, ["city", "night"], "left").select("city", "night", F.explode(figures).alias("f")).select("city", "night", "f.*")
    known = attach_scalars(paced, bookings.agg(F.max("booked_date").alias("latest")))
    return known.where(F.date_sub("night", F.col("days_before")) <= F.col("latest")).drop("latest")


def supplier_scorecard(suppliers: DataFrame, rates: DataFrame) -> DataFrame:
    """Reliability of every supplier, and how its rates compare where others compete.

    Suppliers compete on the same hotel, room, meal plan and date with their
    latest available quote, so a market holds one row per supplier.
    """
    market = Window.partitionBy("property_id", "standard_room_type", "meal_plan", "snapshot_date")
    rate = F.when((F.col("availability_flag") == 1) & (F.col("net_rate_inr") > 0), F.col("net_rate_inr"))
    needed = ("property_id", "supplier_id", "standard_room_type", "meal_plan", "snapshot_date", "captured_at", "availability_flag", "net_rate_inr")
    quotes = (
        current_quotes(rates.select(*needed))
        .withColumn("rate", rate)
        .withColumns({"lowest": F.min("rate").over(market), "rivals": F.count("rate").over(market)})
        .withColumn("rate", F.when(F.col("rivals") >= 2, F.col("rate")))
    )
    compared = quotes.groupBy("supplier_id").agg(
        F.count("rate").alias("quotes"),
        (100 * F.avg((F.col("rate") == F.col("lowest")).cast("double"))).alias("cheapest_pct"),
        F.avg(100 * (F.col("rate") - F.col("lowest")) / F.col("lowest")).alias("avg_gap_pct"),
    )
    known = suppliers.select(
        "supplier_id",
        F.col("booking_failure_rate").alias("supplier_failure_rate"),
        F.col("supplier_cancellation_rate").alias("supplier_cancel_rate"),
        "dispute_rate",
        "avg_confirmation_time_mins",
        F.col("preferred_supplier_flag").alias("supplier_preferred"),
    )
    return known.join(compared, "supplier_id", "full").select(*known.columns, or_zero(F.col("quotes")).alias("quotes"), "cheapest_pct", "avg_gap_pct")
