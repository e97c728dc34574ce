"""Exploratory statistics of the input tables.

Every statistic is one or two aggregates; quantiles are exact and
distributed (``exact_quantiles``), and correlations use the ``regr_*``
aggregates, which count only rows where both columns are present and never
fail on a constant column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysense.operators.quantiles import exact_quantiles
from staysense.session import attach_scalars

DAILY_NUMERIC = ("base_inventory_rooms", "booking_requests", "rooms_sold", "sold_out_flag")


def long_values(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "v", cast: str = "double") -> DataFrame:
    """Columns stacked as (name, value) rows."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias(value)) for c in cols])).alias("_kv")
    ).select("_kv.*")


def describe(df: DataFrame, cols: Sequence[str] = DAILY_NUMERIC) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    long = long_values(df, cols).where(F.col("v").isNotNull())
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = exact_quantiles(
        long, "v", [0.25, 0.5, 0.75], group_cols=["column_name"], names=["p25", "p50", "p75"]
    )
    return basic.join(q.drop("n"), "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"
    )


def table_coverage(
    daily: DataFrame, rates: DataFrame, bookings: DataFrame, mapping: DataFrame, properties: DataFrame
) -> DataFrame:
    """Date ranges, distinct cities and hotels, sell-out rate and mean equivalence."""
    d = daily.agg(
        F.min("date").alias("daily_first"), F.max("date").alias("daily_last"), F.avg("sold_out_flag").alias("sellout_rate")
    )
    r = rates.agg(F.min("snapshot_date").alias("rates_first"), F.max("snapshot_date").alias("rates_last"))
    b = bookings.agg(F.min("stay_checkin_date").alias("checkin_first"), F.max("stay_checkin_date").alias("checkin_last"))
    p = properties.agg(
        F.count_distinct("city").cast("long").alias("cities"), F.count_distinct("property_id").cast("long").alias("hotels")
    )
    m = mapping.agg(F.avg("equivalence_score").alias("avg_equivalence"))
    out = attach_scalars(attach_scalars(attach_scalars(attach_scalars(d, r), b), p), m)
    return out.select(
        "daily_first", "daily_last", "rates_first", "rates_last", "checkin_first", "checkin_last",
        "cities", "hotels", "sellout_rate", "avg_equivalence",
    )


def value_counts(frames: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Frequencies of each attribute's non-null values, as text, in long form."""
    parts = []
    for _, (df, cols) in frames.items():
        parts.append(long_values(df, cols, "attribute", "value", cast="string"))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return long.where(F.col("value").isNotNull()).groupBy("attribute", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def histograms(variables: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Equal-width histograms of (variable, x) rows; the maximum lands in the
    last bin and a constant variable fills bin 1."""
    v = variables.where(F.col("x").isNotNull())
    nbins = F.create_map(*[e for k, n in bins.items() for e in (F.lit(k), F.lit(n))])
    rng = v.groupBy("variable").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).withColumn("n", nbins[F.col("variable")])
    j = v.join(F.broadcast(rng), "variable")
    width = (F.col("hi") - F.col("lo")) / F.col("n")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.col("n"))
    )
    counts = j.withColumn("bin", b.cast("int")).groupBy("variable", "bin", "lo", "hi", "n").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    w = (F.col("hi") - F.col("lo")) / F.col("n")
    return counts.select(
        "variable",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
        "rows",
    )


def sellout_by_weekday(daily: DataFrame) -> DataFrame:
    """Rows and mean sell-out flag per weekday (Monday 0)."""
    return daily.groupBy(F.weekday("date").cast("int").alias("day_of_week")).agg(
        F.count(F.lit(1)).cast("long").alias("days"), F.avg("sold_out_flag").alias("sellout_rate")
    )


def top_sellouts(daily: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` hotels with the highest sell-out rate (ties: smaller id)."""
    rates = daily.groupBy("property_id").agg(F.avg("sold_out_flag").alias("sellout_rate"))
    top = rates.orderBy(F.col("sellout_rate").desc(), F.col("property_id").asc()).limit(n)
    w = Window.orderBy(F.col("sellout_rate").desc(), F.col("property_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "property_id", "sellout_rate")


def rate_distribution(rates: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts of quoted rates per room type."""
    r = rates.where(F.col("net_rate_inr").isNotNull()).select("standard_room_type", "net_rate_inr")
    q = exact_quantiles(
        r, "net_rate_inr", [0.25, 0.5, 0.75], ["standard_room_type"], ["q1", "median", "q3"]
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One row per room type: a shuffle would send all quotes of a type to one task.
    j = r.join(F.broadcast(q), "standard_room_type")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    x = F.col("net_rate_inr")
    agg = j.groupBy("standard_room_type", "q1", "median", "q3").agg(
        F.min(F.when(x >= lo_fence, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi_fence, x)).alias("upper_whisker"),
        F.count_if((x < lo_fence) | (x > hi_fence)).cast("long").alias("outliers"),
    )
    return agg


def supplier_rate_trend(rates: DataFrame) -> DataFrame:
    """Quotes and mean rate per snapshot date and supplier."""
    return rates.groupBy("snapshot_date", "supplier_id").agg(
        F.count(F.lit(1)).cast("long").alias("quotes"), F.avg("net_rate_inr").alias("avg_rate")
    )


def supplier_quote_freshness(rates: DataFrame) -> DataFrame:
    """Feed health of each supplier and hotel: quotes, scrape dates, days
    since the last scrape and the share of quotes captured after their
    snapshot date.

    Days since the last scrape count from the latest snapshot date of the
    whole table, a one-row aggregate broadcast to every group. Exact repeated
    rows count once; they are combined map-side by a full-row de-duplication
    whose shuffle spreads on every column, so a hotel or supplier holding a
    large share of the quotes still splits across tasks, and the second
    shuffle carries one partial row per group and partition.
    """
    lag = F.datediff(F.to_date("captured_at"), F.col("snapshot_date"))
    per_group = (
        rates.dropDuplicates()
        .withColumn("_lag", lag)
        .groupBy("supplier_id", "property_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("quotes"),
            F.countDistinct("snapshot_date").cast("long").alias("scrape_dates"),
            F.min("snapshot_date").alias("first_snapshot_date"),
            F.max("snapshot_date").alias("last_snapshot_date"),
            F.max("captured_at").alias("last_captured_at"),
            F.sum(F.when(F.col("_lag") >= 1, 1).otherwise(0)).cast("long").alias("late_quotes"),
            F.count("_lag").alias("_timed"),
            F.max("_lag").alias("max_capture_lag_days"),
        )
    )
    latest = rates.agg(F.max("snapshot_date").alias("_latest"))
    return attach_scalars(per_group, latest).select(
        "supplier_id",
        "property_id",
        "quotes",
        "scrape_dates",
        "first_snapshot_date",
        "last_snapshot_date",
        "last_captured_at",
        F.datediff("_latest", "last_snapshot_date").alias("days_since_last_scrape"),
        "late_quotes",
        (F.col("late_quotes") / F.when(F.col("_timed") > 0, F.col("_timed"))).alias("late_share"),
        "max_capture_lag_days",
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str] = DAILY_NUMERIC) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both
    are present; null for a constant column or fewer than two rows. One
    aggregate computes all pairs."""
    aggs = []
    pairs = [(x, y) for x in cols for y in cols]
    for i, (x, y) in enumerate(pairs):
        a, b = F.col(y).cast("double"), F.col(x).cast("double")
        aggs.append(
            F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b))).alias(f"c{i}")
        )
        aggs.append(F.regr_count(a, b).alias(f"n{i}"))
    one = df.agg(*aggs)
    return one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(x).alias("x"),
                        F.lit(y).alias("y"),
                        F.when(F.col(f"n{i}") >= 2, F.col(f"c{i}")).alias("corr"),
                    )
                    for i, (x, y) in enumerate(pairs)
                ]
            )
        ).alias("_p")
    ).select("_p.*")


def event_rollup(events: DataFrame) -> DataFrame:
    """Total intensity and event count by city and type, with city subtotals
    and a grand total; a null type is its own group."""
    agg = events.rollup("city", "event_type").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.sum(F.col("demand_intensity").cast("long")).cast("long").alias("total_intensity"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "type").when(F.col("_g") == 1, "city").otherwise("all")
    return agg.select(level.alias("level"), "city", "event_type", "events", "total_intensity")


def supplier_risk_profile(suppliers: DataFrame) -> DataFrame:
    """Failure, cancellation and dispute rates per supplier in long form."""
    return suppliers.unpivot(
        "supplier_id",
        ["booking_failure_rate", "supplier_cancellation_rate", "dispute_rate"],
        "metric",
        "value",
    )
