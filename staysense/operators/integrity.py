"""Keys across tables: references that lead nowhere, and merges by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unknown_references(rows: DataFrame, column: str, known: DataFrame, key: str) -> DataFrame:
    """One row (row_count, failed): how many rows' ``column`` is missing from ``known``.

    Rows are counted per key before the join, so a key that many rows share
    travels once per task. A null refers to nothing and fails.
    """
    counts = rows.groupBy(F.col(column).alias("ref")).count()
    found = known.select(F.col(key).alias("ref")).distinct().withColumn("found", F.lit(True))
    return counts.join(found, "ref", "left").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("count"))), F.lit(0)).alias("failed"),
    )


def failing_rows(rows: DataFrame, fails: Column) -> DataFrame:
    """One row (row_count, failed): how many rows a condition holds for."""
    return rows.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(fails).alias("failed"))


def integrity_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows that point to unknown hotels, suppliers or bookings, or whose dates
    run backwards: one row per table and rule, also where nothing fails."""
    hotel_tables = ("property_daily", "room_mapping", "rate_snapshots", "confirmed_bookings", "demand_block_actions", "rebooking_evaluations")
    supplier_columns = {
        "room_mapping": "supplier_id",
        "rate_snapshots": "supplier_id",
        "demand_block_actions": "supplier_id",
        "confirmed_bookings": "supplier_id_booked",
        "rebooking_evaluations": "new_supplier",
    }
    backwards = {
        "events_calendar": F.col("end_date") < F.col("start_date"),
        "demand_block_actions": F.col("block_end_date") < F.col("block_start_date"),
        "confirmed_bookings": F.col("stay_checkout_date") <= F.col("stay_checkin_date"),
    }
    found = [(t, "unknown_hotel", unknown_references(tables[t], "property_id", tables["property_master"], "property_id")) for t in hotel_tables]
    found += [(t, "unknown_supplier", unknown_references(tables[t], c, tables["supplier_reliability"], "supplier_id")) for t, c in supplier_columns.items()]
    bookings = unknown_references(tables["rebooking_evaluations"], "booking_id", tables["confirmed_bookings"], "booking_id")
    found.append(("rebooking_evaluations", "unknown_booking", bookings))
    found += [(t, "reversed_dates", failing_rows(tables[t], fails)) for t, fails in backwards.items()]
    parts = [df.select(F.lit(t).alias("table_name"), F.lit(rule).alias("rule"), "row_count", "failed") for t, rule, df in found]
    return reduce(DataFrame.unionByName, parts)


def upsert_columns(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` after a merge by ``keys`` that updates only the columns ``source`` has.

    ``source`` has one row per key. Matched rows take its values, nulls
    included, and keep their other columns; keys found only in ``source`` are
    inserted with the other columns null. Rows with a null key never match.
    """
    updated = [c for c in source.columns if c not in keys]
    new = source.select(*keys, F.struct(*updated).alias("_new"))
    merged = target.join(new, list(keys), "full")
    return merged.select(
        *(F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c) if c in updated else F.col(c) for c in target.columns)
    )
