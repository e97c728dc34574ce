"""Early warnings from the growing series: silent suppliers and sudden demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysense.operators.cleaning import QUOTE_KEY, daily_rows


def scrape_outages(quotes: DataFrame, silence_hours: int = 6) -> DataFrame:
    """Each supplier's bursts of scrapes, with the silence before each.

    A burst ends when nothing is scraped for ``silence_hours`` (a whole number
    of hours, 1 at least). Scrapes of one hour always share a burst. So they
    are first summed up per hour, and the session windows see a supplier's
    hours, not its quotes.
    """
    scrapes = quotes.dropDuplicates([*QUOTE_KEY, "captured_at"]).withColumn("hour", F.date_trunc("hour", "captured_at"))
    hotels = scrapes.groupBy("supplier_id", "hour", "property_id").agg(
        F.count("*").alias("quotes"), F.min("captured_at").alias("first"), F.max("captured_at").alias("last")
    )
    hours = hotels.groupBy("supplier_id", "hour").agg(F.sum("quotes").alias("quotes"), F.min("first").alias("first"), F.max("last").alias("last"))
    # A session window still takes in a row at its very end, so it ends a microsecond before the silence is complete.
    lasts = F.unix_micros("last") - F.unix_micros("first") + F.lit(silence_hours * 3_600_000_000 - 1)
    bursts = (
        hours.groupBy("supplier_id", F.session_window("first", F.concat(lasts.cast("string"), F.lit(" microseconds"))))
        .agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("quotes").alias("quotes"), F.collect_list("hour").alias("hours"))
        .drop("session_window")
    )
    visited = hotels.join(bursts.select("supplier_id", "burst_start", F.explode("hours").alias("hour")), ["supplier_id", "hour"])
    seen = visited.groupBy("supplier_id", "burst_start").agg(F.count_distinct("property_id").alias("hotels"))
    before = F.lag("burst_end").over(Window.partitionBy("supplier_id").orderBy("burst_start"))
    silence = (F.unix_micros("burst_start") - F.unix_micros(before)) / 3_600_000_000
    return bursts.withColumn("silence_hours", silence).join(seen, ["supplier_id", "burst_start"]).select(
        "supplier_id", "burst_start", "burst_end", "quotes", "hotels", "silence_hours"
    )


def request_spikes(daily: DataFrame, days: int = 7, factor: float = 1.3) -> DataFrame:
    """Days with more than ``factor`` times the mean requests of the hotel's past calendar days.

    The frame spans ``days`` dates, not rows: a missing day is left out, and
    no older one takes its place. Later days never change an earlier one.
    """
    past = Window.partitionBy("property_id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    requests = daily_rows(daily.select("property_id", "date", "city", "booking_requests"))
    known = requests.withColumns({"days_known": F.count("booking_requests").over(past), "total": F.sum("booking_requests").over(past)})
    # Compared in whole thousandths, so that exactly the factor is no spike.
    above = F.col("booking_requests") * F.col("days_known") * 1000 > F.col("total") * round(factor * 1000)
    return known.where(above).select("property_id", "date", "city", "booking_requests", "days_known", (F.col("total") / F.col("days_known")).alias("mean_requests"))
