"""Exploratory statistic jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.operators import explore as ex
from staysense.sources.catalog import Catalog

# Bin counts of the standard histograms.
HISTOGRAM_BINS = {
    "base_adr_inr": 30,
    "popularity_index": 30,
    "occupancy": 50,
    "booking_requests": 50,
    "markup_pct": 40,
    "lead_days": 40,
}


def describe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each numeric column of the daily hotel table."""
    return ex.describe(Catalog(spark, data_dir)["property_daily"])


def table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges, distinct cities and hotels, sell-out rate and mean equivalence."""
    c = Catalog(spark, data_dir)
    return ex.table_coverage(
        c["property_daily"], c["rate_snapshots"], c["confirmed_bookings"], c["room_mapping"], c["property_master"]
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of tier, star rating, status, room type and cancellation type."""
    c = Catalog(spark, data_dir)
    return ex.value_counts(
        {
            "property_master": (c["property_master"], ["city_tier", "star_rating"]),
            "confirmed_bookings": (
                c["confirmed_bookings"],
                ["booking_status", "standard_room_type", "cancellation_type"],
            ),
        }
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of base rate, popularity, occupancy, requests,
    markup and lead time (capped at 90 days)."""
    c = Catalog(spark, data_dir)
    p, d, b = c["property_master"], c["property_daily"], c["confirmed_bookings"]

    def var(df, name, x):
        return df.select(F.lit(name).alias("variable"), x.cast("double").alias("x"))

    occ = F.when(F.col("base_inventory_rooms") > 0, F.col("rooms_sold") / F.col("base_inventory_rooms"))
    rows = (
        var(p, "base_adr_inr", F.col("base_adr_inr"))
        .unionByName(var(p, "popularity_index", F.col("popularity_index")))
        .unionByName(var(d, "occupancy", occ))
        .unionByName(var(d, "booking_requests", F.col("booking_requests")))
        .unionByName(var(b, "markup_pct", F.col("markup_pct")))
        .unionByName(var(b, "lead_days", F.least(F.datediff("stay_checkin_date", "booked_date"), F.lit(90))))
    )
    return ex.histograms(rows, HISTOGRAM_BINS)


def sellout_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sell-out flag per weekday."""
    return ex.sellout_by_weekday(Catalog(spark, data_dir)["property_daily"])


def top_sellouts(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The hotels with the highest sell-out rate."""
    return ex.top_sellouts(Catalog(spark, data_dir)["property_daily"], n)


def rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of quoted rates per room type."""
    return ex.rate_distribution(Catalog(spark, data_dir)["rate_snapshots"])


def supplier_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quoted rate per snapshot date and supplier."""
    return ex.supplier_rate_trend(Catalog(spark, data_dir)["rate_snapshots"])


def supplier_quote_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and hotel, days since the last scrape and the share of
    late scrapes, to watch the quote feed."""
    return ex.supplier_quote_freshness(Catalog(spark, data_dir)["rate_snapshots"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of numeric daily columns."""
    return ex.correlation_matrix(Catalog(spark, data_dir)["property_daily"])


def event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total event intensity by city and type with subtotals."""
    return ex.event_rollup(Catalog(spark, data_dir)["events_calendar"])


def supplier_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure, cancellation and dispute rates per supplier in long form."""
    return ex.supplier_risk_profile(Catalog(spark, data_dir)["supplier_reliability"])
