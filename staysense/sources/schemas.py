"""Declared schemas of the twelve hotel tables and of the two that track what came of decisions.

Each table lists its columns with Spark types and marks which are required.
Optional columns get a default when absent; extra columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, I, L, D, DT, TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.columns if c not in self.optional)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec(
            "property_master",
            (
                ("property_id", S),
                ("property_name", S),
                ("city", S),
                ("city_tier", S),
                ("star_rating", I),
                ("base_inventory_rooms", I),
                ("base_adr_inr", D),
                ("popularity_index", D),
            ),
            optional=("property_name", "base_inventory_rooms"),
        ),
        TableSpec(
            "supplier_reliability",
            (
                ("supplier_id", S),
                ("supplier_name", S),
                ("booking_failure_rate", D),
                ("supplier_cancellation_rate", D),
                ("dispute_rate", D),
                ("avg_confirmation_time_mins", D),
                ("preferred_supplier_flag", I),
            ),
        ),
        TableSpec(
            "events_calendar",
            (
                ("city", S),
                ("event_name", S),
                ("event_type", S),
                ("start_date", DT),
                ("end_date", DT),
                ("demand_intensity", I),
            ),
            optional=("event_name",),
        ),
        TableSpec(
            "city_demand_signals",
            (
                ("city", S),
                ("date", DT),
                ("seasonality", D),
                ("weekend_multiplier", D),
                ("event_multiplier", D),
                ("city_demand_multiplier", D),
            ),
        ),
        TableSpec(
            "weekly_demand_bycity",
            (("city", S), ("week_start", DT), ("total_requests", L)),
        ),
        TableSpec(
            "property_daily",
            (
                ("property_id", S),
                ("city", S),
                ("date", DT),
                ("base_inventory_rooms", I),
                ("booking_requests", I),
                ("rooms_sold", I),
                ("sold_out_flag", I),
            ),
        ),
        TableSpec(
            "room_mapping",
            (
                ("property_id", S),
                ("supplier_id", S),
                ("standard_room_type", S),
                ("equivalence_score", D),
                ("upgrade_only_flag", I),
            ),
        ),
        TableSpec(
            "rate_snapshots",
            (
                ("property_id", S),
                ("city", S),
                ("supplier_id", S),
                ("standard_room_type", S),
                ("meal_plan", S),
                ("snapshot_date", DT),
                ("net_rate_inr", D),
                ("availability_flag", I),
                ("cancellation_type", S),
                ("cancel_penalty_pct", D),
                ("cancel_deadline_days", I),
                ("captured_at", TS),
            ),
            optional=("cancel_deadline_days", "captured_at"),
        ),
        TableSpec(
            "confirmed_bookings",
            (
                ("booking_id", S),
                ("property_id", S),
                ("city", S),
                ("supplier_id_booked", S),
                ("standard_room_type", S),
                ("meal_plan", S),
                ("booking_status", S),
                ("booked_date", DT),
                ("stay_checkin_date", DT),
                ("stay_checkout_date", DT),
                ("cancel_deadline_date", DT),
                ("booked_net_rate_inr", D),
                ("cancellation_type", S),
                ("cancel_penalty_pct", D),
                ("markup_pct", D),
            ),
            optional=("markup_pct",),
        ),
        TableSpec(
            "demand_block_actions",
            (
                ("block_id", S),
                ("week_start", DT),
                ("property_id", S),
                ("city", S),
                ("block_start_date", DT),
                ("block_end_date", DT),
                ("rooms_blocked_per_night", I),
                ("supplier_id", S),
                ("expected_revenue_uplift_inr", D),
                ("block_reason", S),
            ),
        ),
        TableSpec(
            "rebooking_evaluations",
            (
                ("rebooking_eval_id", S),
                ("booking_id", S),
                ("evaluation_date", DT),
                ("property_id", S),
                ("city", S),
                ("room_type", S),
                ("meal_plan", S),
                ("old_supplier", S),
                ("new_supplier", S),
                ("old_cost_inr", D),
                ("new_cost_inr", D),
                ("savings_inr", D),
                ("estimated_penalty_inr", D),
                ("risk_score", D),
                ("profit_score", D),
                ("confidence", D),
                ("decision", S),
                ("eval_week", DT),
            ),
        ),
        TableSpec(
            "weekly_kpi_summary",
            (
                ("week_start", DT),
                ("properties_blocked", L),
                ("total_rooms_blocked", L),
                ("expected_uplift_inr", D),
                ("rebook_evaluations", L),
                ("rebook_count", L),
                ("margin_recovered_inr", D),
            ),
        ),
        TableSpec(
            "block_pickups",
            (
                ("report_id", L),
                ("block_id", S),
                ("night", DT),
                ("rooms_sold", I),
                ("rooms_released", I),
                ("reported_at", TS),
            ),
        ),
        TableSpec(
            "rebooking_executions",
            (
                ("execution_id", L),
                ("rebooking_eval_id", S),
                ("executed_at", TS),
                ("moved_flag", I),
                ("final_cost_inr", D),
                ("penalty_paid_inr", D),
            ),
        ),
    )
}

INPUT_TABLES = (
    "property_master",
    "supplier_reliability",
    "events_calendar",
    "city_demand_signals",
    "weekly_demand_bycity",
    "property_daily",
    "room_mapping",
    "rate_snapshots",
    "confirmed_bookings",
)
LEDGER_TABLES = ("demand_block_actions", "rebooking_evaluations", "weekly_kpi_summary")
ALL_TABLES = INPUT_TABLES + LEDGER_TABLES
FOLLOW_UP_TABLES = ("block_pickups", "rebooking_executions")

# Defaults for optional columns missing from a source.
OPTIONAL_DEFAULTS = {
    ("property_master", "property_name"): "",
    ("property_master", "base_inventory_rooms"): 20,
    ("rate_snapshots", "cancel_deadline_days"): 0,
}
