"""Forecast scoring and metric jobs that use the stand-in forecasts.

Stand-in predictions are fixed rules (trailing means and sell-out counts),
so these jobs check the scoring and metric logic exactly; a trained model's
prediction column plugs into the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.operators import forecast as fc
from staysense.plans.inputs import Inputs


def standin_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in demand, sell-out and price forecasts per hotel."""
    return Inputs(spark, data_dir).standin_forecasts


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand forecast and confidence for each city's latest 14 rows."""
    return fc.score_demand(Inputs(spark, data_dir).demand_features, F.col("city_demand_multiplier_rolling_7"))


def predict_sellout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-out probability, surge and days until sell-out for each hotel's latest 14 rows."""
    return fc.score_sellout(Inputs(spark, data_dir).occupancy_features, F.least(F.col("soldout_freq_30d") / 5.0, F.lit(1.0)))


def predict_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rate, seven-day forecast, volatility and trend per hotel-supplier."""
    return fc.score_prices(Inputs(spark, data_dir).price_history, F.col("net_rate_rolling_7"))


def _demand_pairs(i: Inputs) -> DataFrame:
    labels = fc.lead_labels(i.signals, ["city"], "city_demand_multiplier").select("city", "date", "target")
    feats = i.demand_features.select("city", "date", "city_demand_multiplier_rolling_7")
    return labels.join(feats, ["city", "date"]).select(
        "city", "date", F.col("target").alias("actual"), F.col("city_demand_multiplier_rolling_7").alias("predicted")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, R^2 and MAPE of stand-in demand forecasts."""
    return fc.regression_metrics(_demand_pairs(Inputs(spark, data_dir)))


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row errors of stand-in demand forecasts."""
    return fc.backtest(_demand_pairs(Inputs(spark, data_dir))).select(
        "city", "date", "actual", "predicted", "error", "abs_error", "pct_error"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and ratios of stand-in sell-out forecasts."""
    i = Inputs(spark, data_dir)
    labels = fc.sellout_labels(i.daily_raw_rows).select("property_id", "date", "label")
    q = i.occupancy_features.select(
        "property_id", "date", F.least(F.col("soldout_freq_30d") / 5.0, F.lit(1.0)).alias("score")
    )
    return fc.classification_metrics(labels.join(q, ["property_id", "date"]))
