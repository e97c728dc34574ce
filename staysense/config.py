"""Business thresholds, weights and model settings.

The values are the defaults of the revenue-management rules. Each group is a
frozen dataclass, so a job can override one value with ``dataclasses.replace``
without touching the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class BlockingRules:
    """Thresholds and weights that decide which hotels to block."""

    demand_spike: float = 1.3
    sellout_probability: float = 0.40
    min_total_score: float = 0.70
    max_block_fraction: float = 0.40
    min_rooms: int = 2
    weight_demand: float = 0.35
    weight_sellout: float = 0.30
    weight_revenue: float = 0.20
    weight_supplier: float = 0.10
    weight_price: float = 0.05
    block_days: int = 7
    price_reason_score: float = 0.3
    min_coverage_pct: float = 10.0
    widen_days: int = 30
    default_demand: float = 1.0
    default_demand_confidence: float = 0.85
    default_failure_rate: float = 0.1
    default_inventory: int = 20


@dataclass(frozen=True)
class RebookingRules:
    """Thresholds and risk weights that decide whether to move a booking."""

    min_savings: float = 200.0
    min_net_profit: float = 100.0
    min_equivalence: float = 0.80
    max_risk: float = 50.0
    min_days_before_deadline: int = 2
    max_penalty_fraction: float = 0.20
    min_confidence: float = 0.60
    weight_cancellation: float = 0.40
    weight_supplier: float = 0.30
    weight_equivalence: float = 0.20
    weight_timing: float = 0.10
    supplier_risk_scale: float = 100.0
    unknown_equivalence: float = 0.9
    partial_refund_horizon_days: float = 14.0


@dataclass(frozen=True)
class ReportRules:
    """Targets used by weekly reports and alerts."""

    sellout_capture_target: float = 70.0
    capture_gap_alert: float = 10.0
    low_rebook_pct: float = 20.0
    missed_savings_alert: float = 10000.0
    margin_alert_pct: float = 10.0
    health_low_pct: float = 15.0
    health_high_pct: float = 60.0


# Model feature lists: the columns each forecaster is trained on, when present.
DEMAND_FEATURES = (
    "seasonality",
    "weekend_multiplier",
    "event_multiplier",
    "city_demand_multiplier_lag_7",
    "city_demand_multiplier_lag_14",
    "city_demand_multiplier_lag_30",
    "city_demand_multiplier_rolling_7",
    "city_demand_multiplier_rolling_14",
    "city_demand_multiplier_rolling_30",
    "day_of_week",
    "month",
    "is_weekend",
    "city_tier_encoded",
    "event_demand_intensity",
    "total_requests_lag_7",
)

SELLOUT_FEATURES = (
    "star_rating",
    "base_inventory_rooms",
    "popularity_index",
    "occupancy_rate",
    "occupancy_rate_rolling_7",
    "occupancy_rate_rolling_14",
    "booking_velocity",
    "booking_velocity_rolling_7",
    "conversion_rate",
    "city_demand_multiplier",
    "seasonality",
    "weekend_multiplier",
    "event_multiplier",
    "day_of_week",
    "month",
    "is_weekend",
    "city_tier_encoded",
    "soldout_freq_30d",
    "days_to_event",
    "base_adr_inr",
)

PRICE_FEATURES = (
    "base_adr_inr",
    "star_rating",
    "popularity_index",
    "city_demand_multiplier",
    "seasonality",
    "weekend_multiplier",
    "event_multiplier",
    "room_type_encoded",
    "meal_plan_encoded",
    "supplier_failure_rate",
    "supplier_preferred",
    "net_rate_lag_7",
    "net_rate_lag_14",
    "net_rate_rolling_7",
    "net_rate_rolling_14",
    "price_volatility_7d",
    "day_of_week",
    "month",
    "is_weekend",
    "city_tier_encoded",
)


@dataclass(frozen=True)
class TreeSettings:
    """Gradient-boosted tree settings shared by the three forecasters."""

    max_iter: int = 300
    max_depth: int = 6
    step_size: float = 0.05
    subsampling_rate: float = 0.8
    feature_share: float = 0.8
    min_child_weight: float = 5.0
    l1: float = 0.1
    l2: float = 1.0
    bins: int = 64
    seed: int = 42
    test_fraction: float = 0.2
    folds: int = 5
    horizon_rows: int = 14
    max_positive_weight: float = 10.0
    extra: dict = field(default_factory=dict)


BLOCKING = BlockingRules()
REBOOKING = RebookingRules()
REPORTING = ReportRules()
TREES = TreeSettings()
