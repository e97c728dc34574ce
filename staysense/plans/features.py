"""Feature, label and cleaning jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.functions.encoding import cancellation_code, city_tier_code, meal_plan_code, room_type_code
from staysense.operators import features as fe
from staysense.operators import forecast as fc
from staysense.operators.cleaning import MEDIAN_FILLED_TABLES, distinct_rows, fill_medians, fill_modes, fill_values, median_fills, mode_fills
from staysense.plans.inputs import Inputs
from staysense.session import new_run_dir
from staysense.sources.schemas import ALL_TABLES


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each city-day of the demand signals."""
    cd = Inputs(spark, data_dir)["city_demand_signals"].select("city", "date").distinct()
    return cd.select("city", "date", *[c.alias(n) for n, c in fe.calendar_columns().items()]).select(
        "city", "date", "day_of_week", "month", "is_weekend", "day_of_month", "week_of_year"
    )


def event_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to the current or next city event, and its intensity, per city-day."""
    i = Inputs(spark, data_dir)
    return fe.event_proximity(i["city_demand_signals"], i["events_calendar"])


def occupancy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy, conversion and velocity per hotel-day with trailing means and lags."""
    return Inputs(spark, data_dir).occupancy_features.select(
        "property_id",
        "date",
        "occupancy_rate",
        "conversion_rate",
        "booking_velocity",
        "occupancy_rate_rolling_7",
        "occupancy_rate_rolling_14",
        "booking_velocity_rolling_7",
        "conversion_rate_rolling_7",
        "occupancy_rate_lag_7",
        "occupancy_rate_lag_14",
        "rooms_sold_lag_7",
        "rooms_sold_lag_14",
        "rooms_sold_lag_30",
        "soldout_freq_30d",
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate lags, trailing means and volatility per quote series."""
    return Inputs(spark, data_dir).price_history.select(
        "property_id",
        "supplier_id",
        "standard_room_type",
        "meal_plan",
        "date",
        "net_rate_inr",
        "net_rate_lag_7",
        "net_rate_lag_14",
        "net_rate_rolling_7",
        "net_rate_rolling_14",
        "price_volatility_7d",
    )


def lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between booking and check-in for each booking."""
    b = Inputs(spark, data_dir)["confirmed_bookings"].dropDuplicates(["booking_id"])
    return b.select("booking_id", F.datediff("stay_checkin_date", "booked_date").cast("int").alias("lead_time_days"))


def weekly_requests_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city-day's Monday-week total requests, shifted one row back per city."""
    i = Inputs(spark, data_dir)
    cd = i["city_demand_signals"].select("city", "date").dropDuplicates(["city", "date"])
    return fe.weekly_requests_lag(cd, i["weekly_demand_bycity"])


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand model's feature rows per city-day."""
    return Inputs(spark, data_dir).demand_features.select(
        "city",
        "date",
        "city_demand_multiplier",
        "seasonality",
        "day_of_week",
        "is_weekend",
        "days_to_event",
        "event_demand_intensity",
        "total_requests_lag_7",
        "city_demand_multiplier_lag_7",
        "city_demand_multiplier_lag_30",
        "city_demand_multiplier_rolling_7",
        "city_demand_multiplier_rolling_30",
        "city_tier_encoded",
    )


def sellout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sell-out model's feature rows per hotel-day."""
    return Inputs(spark, data_dir).sellout_features.select(
        "property_id",
        "date",
        "occupancy_rate",
        "soldout_freq_30d",
        "day_of_week",
        "is_weekend",
        "days_to_event",
        "event_demand_intensity",
        "city_tier_encoded",
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price model's feature rows per quote."""
    return Inputs(spark, data_dir).price_features.select(
        "property_id",
        "supplier_id",
        "standard_room_type",
        "meal_plan",
        "date",
        "net_rate_rolling_7",
        "supplier_failure_rate",
        "supplier_preferred",
        "city_demand_multiplier",
        "star_rating",
        F.coalesce(F.col("city_tier_encoded"), F.lit(0)).alias("city_tier_encoded"),
        "room_type_encoded",
        "meal_plan_encoded",
        "days_to_event",
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed ordinal codes of room type, meal plan, cancellation type and city tier."""
    i = Inputs(spark, data_dir)
    b = i["confirmed_bookings"].dropDuplicates(["booking_id"])
    p = i["property_master"].select("property_id", F.col("city_tier").alias("_tier"))
    return b.join(p, "property_id", "left").select(
        "booking_id",
        room_type_code("standard_room_type").alias("room_type_code"),
        meal_plan_code("meal_plan").alias("meal_plan_code"),
        cancellation_code("cancellation_type").alias("cancellation_code"),
        city_tier_code("_tier").alias("city_tier_code"),
    )


def lead_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand targets: each city-day's demand multiplier 14 rows ahead."""
    s = Inputs(spark, data_dir).signals
    return fc.lead_labels(s, ["city"], "city_demand_multiplier").select("city", "date", "target")


def sellout_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each hotel sells out on any of its next 14 rows."""
    return fc.sellout_labels(Inputs(spark, data_dir).daily_raw_rows).select("property_id", "date", "label")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of the positive sell-out class from the label balance."""
    return fc.class_weights(fc.sellout_labels(Inputs(spark, data_dir).daily_raw_rows))


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the sell-out training rows."""
    labels = fc.sellout_labels(Inputs(spark, data_dir).daily_raw_rows).select("property_id", "date", "label")
    return fc.holdout_split(labels, ["property_id", "date"], seed=seed)


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's 14 most recent daily rows."""
    return fc.latest_rows(Inputs(spark, data_dir).daily_raw_rows, ["property_id"]).select(
        "property_id", "date", F.col("recency_rank").cast("int")
    )


def impute_median(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Exact median fill values of the numeric columns with nulls in the
    daily, city signal and rate tables. The cleaned tables and the fill
    values are written to ``output_dir``, by default a new folder under the
    session's shared one."""
    i = Inputs(spark, data_dir)
    out = output_dir or new_run_dir(spark, "impute_median")
    median_fills({t: i[t] for t in MEDIAN_FILLED_TABLES}).write.parquet(f"{out}/fills")
    fills = spark.read.parquet(f"{out}/fills")
    for t in MEDIAN_FILLED_TABLES:
        fill_medians(distinct_rows(i[t]), fill_values(fills, t)).write.parquet(f"{out}/{t}")
    return fills


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median fill values, one pass for very large inputs."""
    i = Inputs(spark, data_dir)
    return median_fills({t: i[t] for t in MEDIAN_FILLED_TABLES}, approximate=True)


def impute_mode(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Most frequent value of each text column with nulls, per table. The
    cleaned tables and the fill values are written to ``output_dir``, by
    default a new folder under the session's shared one."""
    i = Inputs(spark, data_dir)
    tables = {t: i[t] for t in ALL_TABLES}
    out = output_dir or new_run_dir(spark, "impute_mode")
    mode_fills(tables).write.parquet(f"{out}/fills")
    modes = spark.read.parquet(f"{out}/fills")
    values = modes.collect()  # one row per column
    for t, df in tables.items():
        fill = {r["column_name"]: r["mode_value"] for r in values if r["table_name"] == t}
        fill_modes(df.dropDuplicates(), fill).write.parquet(f"{out}/{t}")
    return modes
