"""Data quality: repeats, re-scraped quotes, null fills and profiles.

The raw tables carry exact repeated rows, re-scraped quotes and nulls. These
operators give each later stage one clean row per natural key:

* ``daily_rows`` / ``signal_rows``: one row per (hotel, day) / (city, day).
* ``current_quotes``: of quotes sharing hotel, supplier, room, meal plan and
  date, the one scraped last.
* ``median_fills`` / ``fill_medians``: exact global medians for numeric nulls.
* ``mode_fills``: most frequent value for text nulls.
* ``quality_profile``: rows, nulls and repeated rows per table and column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysense.functions.columns import round_even
from staysense.operators.quantiles import approx_quantiles, exact_quantiles

QUOTE_KEY = ("property_id", "supplier_id", "standard_room_type", "meal_plan", "snapshot_date")
SERIES_KEY = ("property_id", "supplier_id", "standard_room_type", "meal_plan")

# Tables whose numeric nulls are filled with the column median.
MEDIAN_FILLED_TABLES = ("property_daily", "city_demand_signals", "rate_snapshots")

# The columns among these that features are built from.
FEATURE_COLUMNS = {
    "property_daily": ("booking_requests", "rooms_sold"),
    "city_demand_signals": ("seasonality", "weekend_multiplier", "event_multiplier", "city_demand_multiplier"),
    "rate_snapshots": ("net_rate_inr",),
}


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType))
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def distinct_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per key, by default per distinct row.

    Rows are shuffled on the key before they are compared. A task that reads
    files may get tens of millions of well-compressed rows, too many to sort
    or hash there, while a shuffled part stays small however large the table.
    """
    keys = list(keys or df.columns)
    return df.repartition(*keys).dropDuplicates(keys)


def daily_rows(daily: DataFrame) -> DataFrame:
    """One row per (hotel, date). Rows equal on that key are copies.

    The shuffle on (hotel, date) spreads a hotel over many tasks; later
    per-hotel windows shuffle only the de-duplicated days.
    """
    return distinct_rows(daily, ["property_id", "date"])


def signal_rows(signals: DataFrame) -> DataFrame:
    """One row per (city, date) of the city demand signals."""
    return signals.dropDuplicates(["city", "date"])


def current_quotes(rates: DataFrame, cluster: Sequence[str] | None = None) -> DataFrame:
    """The latest-scraped quote per (hotel, supplier, room, meal plan, date).

    Exact repeats collapse too. Rows are shuffled on the full quote key (which
    includes the date) before scrapes are compared, so a series scraped far
    more often than others is spread over many tasks, and none has to sort
    all the rows of the files it reads. ``cluster`` shuffles the rows on fewer
    columns instead; use it only where every such group is known to be small.
    """
    df = rates.repartition(*(cluster or QUOTE_KEY))
    others = [c for c in rates.columns if c not in QUOTE_KEY]
    latest = df.groupBy(*QUOTE_KEY).agg(F.max_by(F.struct(*others), F.col("captured_at")).alias("_q"))
    return latest.select(*QUOTE_KEY, "_q.*").select(*rates.columns)


def _long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("_kv")
    ).select("_kv.*")


def median_fills(
    tables: Mapping[str, DataFrame], approximate: bool = False, columns: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Median fill value and null count of each numeric column that has nulls.

    ``columns`` limits a table to the named ones. Exact repeated rows count
    once. The medians come from ``exact_quantiles``,
    so no task holds a whole column. With ``approximate`` a one-pass
    ``percentile_approx`` is used instead.
    """
    parts = []
    for name, df in tables.items():
        cols = columns[name] if columns else numeric_columns(df)
        if not cols:
            continue
        long = _long_numeric(distinct_rows(df), cols)
        nulls = long.groupBy("column_name").agg(F.count_if(F.col("v").isNull()).alias("filled"))
        quantiles = approx_quantiles if approximate else exact_quantiles
        q = quantiles(long, "v", [0.5], group_cols=["column_name"], names=["median_value"])
        stats = nulls.join(q.select("column_name", "median_value"), "column_name", "left")
        parts.append(
            stats.where(F.col("filled") > 0).select(
                F.lit(name).alias("table_name"), "column_name", "median_value", F.col("filled").cast("long")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_values(fills: DataFrame, table_name: str) -> dict[str, float]:
    """The fill values of one table as a dict; one small row per column."""
    rows = fills.where(F.col("table_name") == table_name).select("column_name", "median_value").collect()
    return {r["column_name"]: r["median_value"] for r in rows if r["median_value"] is not None}


def fill_map(fills: DataFrame, table_name: str) -> Column:
    """The fill values of one table as a lazy column -> median map.

    The map is a scalar subquery over ``median_fills``: it runs only if the
    query that uses it still needs a filled column after column pruning, and
    its handful of entries never pass through the driver.
    """
    entries = fills.where(F.col("table_name") == table_name).select("column_name", "median_value")
    return entries.agg(F.map_from_entries(F.collect_list(F.struct("column_name", "median_value")))).scalar()


def fill_medians(
    df: DataFrame, values: Mapping[str, float] | Column, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace nulls with the given medians; filled columns become doubles.

    ``values`` is a dict, or a map column from ``fill_map`` (which needs
    ``columns``). With ``columns``, only those columns are filled (and cast
    to double).
    """
    if isinstance(values, Column):
        if columns is None:
            raise ValueError("filling from a map column needs the column list")
        return df.withColumns(
            {c: F.coalesce(F.col(c).cast("double"), values[c]) for c in columns if c in df.columns}
        )
    targets = [c for c in (columns if columns is not None else values.keys()) if c in df.columns]
    return df.withColumns(
        {
            c: (F.coalesce(F.col(c).cast("double"), F.lit(float(values[c]))) if c in values else F.col(c).cast("double"))
            for c in targets
        }
    )


def mode_fills(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Most frequent value and null count of each text column with nulls.

    Exact repeated rows count once. Ties go to the smallest value in binary
    text order. Counting is a grouped aggregate per (column, value), and the
    winner per column is a partial ``min`` over (-count, value), so no group
    is ever collected.
    """
    parts = []
    for name, df in tables.items():
        cols = text_columns(df)
        if not cols:
            continue
        long = df.dropDuplicates().select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("_kv")
        ).select("_kv.*")
        counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
        best = counts.groupBy("column_name").agg(
            F.min(F.when(F.col("v").isNotNull(), F.struct((-F.col("c")).alias("neg"), F.col("v").alias("v")))).alias("b"),
            F.sum(F.when(F.col("v").isNull(), F.col("c")).otherwise(0)).alias("filled"),
        )
        parts.append(
            best.where((F.col("filled") > 0) & F.col("b").isNotNull()).select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("b.v").alias("mode_value"),
                F.col("filled").cast("long").alias("filled"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_modes(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    return df.fillna({c: v for c, v in values.items() if c in df.columns})


def quality_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls, null percent and repeated rows per table and column.

    Per table, one aggregate counts rows and the nulls of every column, and a
    second counts distinct full rows; empty strings are not nulls.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
        )
        distinct = distinct_rows(df).agg(F.count(F.lit(1)).alias("distinct_rows"))
        one = counts.withColumn("_k", F.lit(1)).join(F.broadcast(distinct.withColumn("_k", F.lit(1))), "_k")
        long = one.select(
            "row_count",
            "distinct_rows",
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)])
            ).alias("_c"),
        )
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                F.col("_c.column_name").alias("column_name"),
                F.col("row_count").cast("long").alias("row_count"),
                F.col("_c.null_count").cast("long").alias("null_count"),
                F.when(F.col("row_count") > 0, round_even(F.col("_c.null_count") * 100.0 / F.col("row_count"), 2))
                .otherwise(F.lit(0.0))
                .alias("null_pct"),
                (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
