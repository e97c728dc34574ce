"""Time-series features for the demand, sell-out and price models.

Lags, trailing means and deviations count rows, not days: a series with a gap
shifts by rows. Each series is clustered on its key once, and all its windows
share that one shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysense.functions.columns import monday_of, ratio_or_zero, weekday_monday0
from staysense.functions.encoding import city_tier_code, meal_plan_code, room_type_code
from staysense.operators.cleaning import SERIES_KEY, current_quotes, daily_rows, fill_medians, signal_rows

NO_EVENT_DAYS = 999


def series_window(keys: Sequence[str], order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """Day of week (Monday 0), month, weekend flag, day of month, ISO week."""
    d = F.col(date_col)
    dow = weekday_monday0(d)
    return {
        "day_of_week": dow.cast("int"),
        "month": F.month(d).cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
    }


def lag_columns(value: str, w: Window, lags: Sequence[int], name: str | None = None, cast: str = "double") -> dict:
    name = name or value
    return {f"{name}_lag_{n}": F.lag(F.col(value), n).over(w).cast(cast) for n in lags}


def rolling_mean_columns(value: str, w: Window, sizes: Sequence[int], name: str | None = None) -> dict:
    name = name or value
    return {f"{name}_rolling_{n}": F.avg(F.col(value)).over(w.rowsBetween(1 - n, 0)) for n in sizes}


def rolling_std_columns(value: str, w: Window, sizes: Sequence[int], name: str) -> dict:
    return {name.format(n=n): F.stddev_samp(F.col(value)).over(w.rowsBetween(1 - n, 0)) for n in sizes}


def event_proximity(city_dates: DataFrame, events: DataFrame) -> DataFrame:
    """Days to the current or next event of the city, and its intensity.

    For each distinct (city, date): over the city's events ending on or after
    the date, gap = max(start - date, 0); the smallest gap wins and, among
    events sharing it, the highest intensity. No event, or a gap of 999 or
    more, gives (999, 0). The date side is distinct (city, day) pairs, so the
    join size is bounded by the calendar and the event list, not by the facts.
    """
    cd = city_dates.select("city", "date").where(F.col("city").isNotNull() & F.col("date").isNotNull()).distinct()
    ev = events.select(
        F.col("city").alias("_ecity"),
        F.col("start_date").alias("_start"),
        F.col("end_date").alias("_end"),
        F.col("demand_intensity").alias("_int"),
    ).distinct()
    j = cd.join(ev, (cd.city == ev._ecity) & (ev._end >= cd.date) & (ev._start < F.date_add(cd.date, NO_EVENT_DAYS)), "left")
    gap = F.greatest(F.datediff("_start", "date"), F.lit(0))
    best = j.groupBy("city", "date").agg(
        F.min(F.when(F.col("_start").isNotNull(), F.struct(gap.alias("gap"), (-F.col("_int")).alias("neg")))).alias("b")
    )
    far = F.col("b").isNull() | (F.col("b.gap") >= NO_EVENT_DAYS)
    return best.select(
        "city",
        "date",
        F.when(far, F.lit(NO_EVENT_DAYS)).otherwise(F.col("b.gap")).cast("int").alias("days_to_event"),
        F.when(far, F.lit(0)).otherwise(-F.col("b.neg")).cast("int").alias("event_demand_intensity"),
    )


def clean_signals(signals: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """City signals, one row per (city, date), nulls filled with medians."""
    return fill_medians(
        signal_rows(signals),
        fills,
        ["seasonality", "weekend_multiplier", "event_multiplier", "city_demand_multiplier"],
    )


def clean_daily(daily: DataFrame, fills: Mapping[str, float] | Column) -> DataFrame:
    """Daily hotel rows, one per (hotel, date), with requests and rooms sold
    filled with their medians."""
    return fill_medians(daily_rows(daily), fills, ["booking_requests", "rooms_sold"])


def clean_quotes(rates: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """Latest quote per key with null rates filled by the median rate."""
    return fill_medians(current_quotes(rates), fills, ["net_rate_inr"])


def occupancy_rates(daily_clean: DataFrame) -> DataFrame:
    """Occupancy, conversion and velocity of each hotel-day."""
    return daily_clean.withColumns(
        {
            "occupancy_rate": ratio_or_zero("rooms_sold", "base_inventory_rooms"),
            "conversion_rate": ratio_or_zero("rooms_sold", "booking_requests"),
            "booking_velocity": F.col("booking_requests").cast("double"),
        }
    )


def occupancy_features(daily_clean: DataFrame) -> DataFrame:
    """Occupancy, conversion and velocity per hotel-day with trailing means,
    lags and the 30-row sell-out count."""
    w = series_window(["property_id"])
    df = occupancy_rates(daily_clean)
    cols = {}
    cols.update(rolling_mean_columns("occupancy_rate", w, [7, 14]))
    cols.update(rolling_mean_columns("booking_velocity", w, [7]))
    cols.update(rolling_mean_columns("conversion_rate", w, [7]))
    cols.update(lag_columns("occupancy_rate", w, [7, 14]))
    cols.update(lag_columns("rooms_sold", w, [7, 14, 30]))
    cols["soldout_freq_30d"] = F.sum(F.col("sold_out_flag").cast("long")).over(w.rowsBetween(-29, 0)).cast("long")
    return df.withColumns(cols)


def price_history(quotes_clean: DataFrame) -> DataFrame:
    """Rate lags, trailing means and volatility per hotel, supplier, room and
    meal plan series; ``snapshot_date`` becomes ``date``."""
    df = quotes_clean.withColumnRenamed("snapshot_date", "date")
    w = series_window(SERIES_KEY)
    cols = {}
    cols.update(lag_columns("net_rate_inr", w, [7, 14], name="net_rate"))
    cols.update(rolling_mean_columns("net_rate_inr", w, [7, 14], name="net_rate"))
    cols.update(rolling_std_columns("net_rate_inr", w, [7], name="price_volatility_{n}d"))
    return df.withColumns(cols)


def weekly_requests_lag(signals_clean: DataFrame, weekly: DataFrame, offset_rows: int = 1) -> DataFrame:
    """Each city-day's Monday-week total requests, shifted ``offset_rows``
    rows back per city (one row by default, so six days in seven see their
    own week)."""
    wk = weekly.dropDuplicates(["city", "week_start"]).select(
        "city", F.col("week_start").alias("_week"), F.col("total_requests").alias("_total")
    )
    cd = signals_clean.select("city", "date").withColumn("_week", monday_of("date"))
    j = cd.join(wk, ["city", "_week"], "left")
    w = series_window(["city"])
    return j.select("city", "date", F.lag("_total", offset_rows).over(w).cast("long").alias("total_requests_lag_7"))


def city_tiers(properties: DataFrame) -> DataFrame:
    """Each city's tier code, from the city's property with the smallest id."""
    return (
        properties.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.min_by("city_tier", "property_id").alias("_tier"))
        .select("city", city_tier_code("_tier").alias("city_tier_encoded"))
    )


def demand_features(
    signals_clean: DataFrame, events: DataFrame, weekly: DataFrame, properties: DataFrame
) -> DataFrame:
    """The demand model's feature rows per city-day."""
    w = series_window(["city"])
    cols = dict(calendar_columns())
    cols.update(lag_columns("city_demand_multiplier", w, [7, 14, 30]))
    cols.update(rolling_mean_columns("city_demand_multiplier", w, [7, 14, 30]))
    df = signals_clean.withColumns(cols)
    df = df.join(event_proximity(signals_clean, events), ["city", "date"], "left")
    df = df.join(weekly_requests_lag(signals_clean, weekly), ["city", "date"], "left")
    df = df.join(city_tiers(properties), "city", "left").withColumn(
        "city_tier_encoded", F.coalesce(F.col("city_tier_encoded"), F.lit(0))
    )
    return df


def sellout_features(daily_clean: DataFrame, events: DataFrame, properties: DataFrame, city_dates: DataFrame) -> DataFrame:
    """The sell-out model's feature rows per hotel-day: occupancy features,
    calendar, event proximity of the hotel's city and its own tier code.

    ``city_dates`` holds the (city, date) pairs of the daily rows, repeats
    allowed; read from the raw table, they need no cleaned rows."""
    occ = occupancy_features(daily_clean).withColumns(calendar_columns())
    prox = event_proximity(city_dates, events)
    occ = occ.join(prox, ["city", "date"], "left")
    tiers = properties.select("property_id", city_tier_code("city_tier").alias("city_tier_encoded"))
    occ = occ.join(tiers, "property_id", "left").withColumn(
        "city_tier_encoded", F.coalesce(F.col("city_tier_encoded"), F.lit(0))
    )
    return occ


def price_features(
    quotes_clean: DataFrame,
    signals_clean: DataFrame,
    events: DataFrame,
    properties: DataFrame,
    suppliers: DataFrame,
    city_dates: DataFrame,
) -> DataFrame:
    """The price model's feature rows per quote: rate history, calendar,
    events, supplier reliability, city demand signals and hotel attributes.

    ``city_dates`` holds the (city, date) pairs of the quotes, repeats allowed."""
    ph = price_history(quotes_clean).withColumns(calendar_columns())
    prox = event_proximity(city_dates, events)
    sup = suppliers.select(
        "supplier_id",
        F.col("booking_failure_rate").alias("supplier_failure_rate"),
        F.col("supplier_cancellation_rate").alias("supplier_cancel_rate"),
        F.col("preferred_supplier_flag").cast("int").alias("supplier_preferred"),
        "dispute_rate",
        "avg_confirmation_time_mins",
    ).dropDuplicates(["supplier_id"])
    sig = signals_clean.select(
        "city", "date", "seasonality", "weekend_multiplier", "event_multiplier", "city_demand_multiplier"
    )
    props = properties.select(
        "property_id",
        "star_rating",
        "popularity_index",
        "base_adr_inr",
        city_tier_code("city_tier").alias("city_tier_encoded"),
    )
    out = (
        ph.join(prox, ["city", "date"], "left")
        .join(sup, "supplier_id", "left")
        .join(sig, ["city", "date"], "left")
        .join(props, "property_id", "left")
    )
    return out.withColumns(
        {
            "room_type_encoded": room_type_code("standard_room_type"),
            "meal_plan_encoded": meal_plan_code("meal_plan"),
        }
    )
