"""Clean inputs shared by the feature, forecast and blocking jobs.

``Inputs`` wraps a ``Catalog`` and derives, once per job, the median fill
values and the cleaned series (one row per key, nulls filled). Everything
stays lazy except the fill values, which are a handful of scalars.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.operators import features as fe
from staysense.operators import forecast as fc
from staysense.operators.cleaning import FEATURE_COLUMNS, MEDIAN_FILLED_TABLES, daily_rows, fill_map, fill_values, median_fills
from staysense.sources.catalog import Catalog


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str | Catalog):
        self.spark = spark
        self.cat = data_dir if isinstance(data_dir, Catalog) else Catalog(spark, data_dir)
        self._fills: dict[str, dict[str, float]] = {}
        self._fill_maps: dict[str, Column] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.cat[name]

    def table_fills(self, name: str) -> dict[str, float]:
        """Median fill values of one table's feature columns with nulls."""
        if name not in self._fills:
            self._fills[name] = fill_values(median_fills({name: self.cat[name]}, columns=FEATURE_COLUMNS), name)
        return self._fills[name]

    def prefetch_fills(self, names=MEDIAN_FILLED_TABLES) -> None:
        """Compute several tables' fill values as concurrent Spark jobs."""
        todo = [n for n in names if n not in self._fills]
        if len(todo) > 1:
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                for n, v in zip(todo, pool.map(lambda t: fill_values(median_fills({t: self.cat[t]}, columns=FEATURE_COLUMNS), t), todo)):
                    self._fills[n] = v
        for n in todo:
            self.table_fills(n)

    def fill_map(self, name: str) -> Column:
        """The same fill values as a lazy map column (see ``fill_map``)."""
        if name not in self._fill_maps:
            self._fill_maps[name] = fill_map(median_fills({name: self.cat[name]}, columns=FEATURE_COLUMNS), name)
        return self._fill_maps[name]

    @cached_property
    def signals(self) -> DataFrame:
        return fe.clean_signals(self.cat["city_demand_signals"], self.table_fills("city_demand_signals"))

    @cached_property
    def daily(self) -> DataFrame:
        # Lazy: most jobs on the daily series use only unfilled columns, and
        # then the median job is pruned away with them.
        return fe.clean_daily(self.cat["property_daily"], self.fill_map("property_daily"))

    @cached_property
    def daily_raw_rows(self) -> DataFrame:
        return daily_rows(self.cat["property_daily"])

    @cached_property
    def quotes(self) -> DataFrame:
        return fe.clean_quotes(self.cat["rate_snapshots"], self.table_fills("rate_snapshots"))

    @cached_property
    def demand_features(self) -> DataFrame:
        return fe.demand_features(
            self.signals, self.cat["events_calendar"], self.cat["weekly_demand_bycity"], self.cat["property_master"]
        )

    @cached_property
    def occupancy_features(self) -> DataFrame:
        return fe.occupancy_features(self.daily)

    @cached_property
    def sellout_features(self) -> DataFrame:
        return fe.sellout_features(
            self.daily, self.cat["events_calendar"], self.cat["property_master"], self.cat["property_daily"].select("city", "date")
        )

    @cached_property
    def price_history(self) -> DataFrame:
        return fe.price_history(self.quotes)

    @cached_property
    def price_features(self) -> DataFrame:
        return fe.price_features(
            self.quotes,
            self.signals,
            self.cat["events_calendar"],
            self.cat["property_master"],
            self.cat["supplier_reliability"],
            self.cat["rate_snapshots"].select("city", F.col("snapshot_date").alias("date")),
        )

    @cached_property
    def standin_forecasts(self) -> DataFrame:
        self.prefetch_fills(("city_demand_signals", "rate_snapshots"))
        return fc.standin_forecasts(
            self.cat["property_master"], self.demand_features, self.occupancy_features, self.price_history
        )
