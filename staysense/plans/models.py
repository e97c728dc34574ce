"""Model jobs: train, validate, explain, save, load and score the forecasters.

Models are saved in a registry under the session's shared folder, one for each
state of the data and each choice of tree settings. Jobs that need a model load
it when present and train and save it otherwise, so changed data trains anew.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.config import DEMAND_FEATURES, PRICE_FEATURES, SELLOUT_FEATURES, TREES, TreeSettings
from staysense.functions.columns import round_even
from staysense.operators import forecast as fc
from staysense.operators import models as ml
from staysense.operators.boosting import Forest, grow
from staysense.operators.cleaning import SERIES_KEY
from staysense.plans.inputs import Inputs
from staysense.session import shared_dir

TRAINING_TABLES = (
    "property_daily", "city_demand_signals", "rate_snapshots", "weekly_demand_bycity", "events_calendar", "property_master", "supplier_reliability"
)
METRICS = {"demand": "mae", "sellout": "auc", "price": "mae"}
KEYS = {"demand": ml.DEMAND_KEY, "sellout": ml.SELLOUT_KEY, "price": ml.PRICE_KEY}


class Forecasters:
    """Training frames, splits and saved models of one data folder.

    Each training frame is checkpointed to the shared folder once, so fits,
    folds and holdout scoring read it instead of recomputing the features,
    and a lost executor re-reads it rather than replaying the lineage.
    With ``retrain``, models are fitted again even if saved ones are current.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: TreeSettings = TREES, registry_root: str | None = None, retrain: bool = False):
        self.spark = spark
        self.s = settings
        self.i = Inputs(spark, data_dir)
        # Models are fitted in parallel; each frame is still built only once.
        self.building = RLock()
        tag = ml.settings_tag(settings, os.path.abspath(data_dir) if "://" not in data_dir else data_dir, self.i.cat.version(TRAINING_TABLES))
        self.to_retrain = set(METRICS) if retrain else set()
        self.registry = ml.ModelRegistry(spark, registry_root or f"{shared_dir(spark)}/staysense/models/{tag}")

    # -- training frames: key, label, weight, features, is_test
    @cached_property
    def demand_frame(self) -> DataFrame:
        df = fc.lead_labels(self.i.demand_features, ["city"], "city_demand_multiplier", self.s.horizon_rows)
        frame = ml.model_frame(df, ml.present_features(df, DEMAND_FEATURES), "target", ml.DEMAND_KEY)
        return ml.holdout(frame.withColumn("weight", F.lit(1.0)), ml.DEMAND_KEY, self.s).checkpoint()

    def labelled_sellouts(self) -> DataFrame:
        """The sell-out features of each hotel-day that has a label.

        Both sides are as long as the daily table. The planner would take the
        well-compressed labels for a small table and broadcast them.
        """
        labels = fc.sellout_labels(self.i.daily_raw_rows, self.s.horizon_rows).select("property_id", "date", "label")
        return self.i.sellout_features.join(labels.hint("merge"), ["property_id", "date"])

    @cached_property
    def sellout_frame(self) -> DataFrame:
        df = self.labelled_sellouts()
        frame = ml.model_frame(df, ml.present_features(df, SELLOUT_FEATURES), "label", ml.SELLOUT_KEY)
        return ml.holdout(ml.with_positive_weight(frame, self.s.max_positive_weight), ml.SELLOUT_KEY, self.s).checkpoint()

    @cached_property
    def price_frame(self) -> DataFrame:
        df = fc.lead_labels(self.i.price_features, SERIES_KEY, "net_rate_inr", self.s.horizon_rows)
        frame = ml.model_frame(df, ml.present_features(df, PRICE_FEATURES), "target", ml.PRICE_KEY)
        return ml.holdout(frame.withColumn("weight", F.lit(1.0)), ml.PRICE_KEY, self.s).checkpoint()

    def frame(self, name: str) -> DataFrame:
        with self.building:
            return getattr(self, f"{name}_frame")

    def features(self, name: str) -> list[str]:
        return [c for c in self.frame(name).columns if c not in {"label", "is_test", "weight", *KEYS[name]}]

    # -- models
    def fit(self, name: str, train: DataFrame | None = None, held_out: Column | None = None, models: int = 1) -> Forest:
        """Forests over the training split, or over ``train`` without each model's ``held_out`` rows."""
        train = self.frame(name).where(~F.col("is_test")) if train is None else train
        held_out = F.lit(0) if held_out is None else held_out
        return grow(train.withColumn("held_out", held_out), self.features(name), name == "sellout", models, self.s)

    def model(self, name: str) -> Forest:
        """The saved model, trained on the training split and saved if missing or due for retraining."""
        if name in self.to_retrain or not self.registry.exists(name):
            self.registry.publish({name: self.fit(name)})
            self.to_retrain.discard(name)
        return self.registry.load(name)

    def of_each(self, job) -> dict:
        """The result of ``job`` for each model's name, worked out side by side."""
        with ThreadPoolExecutor(max_workers=len(METRICS)) as pool:
            return dict(zip(METRICS, pool.map(job, METRICS)))

    def holdout_predictions(self, name: str, model: Forest | None = None) -> DataFrame:
        """The test rows with ``score``: a prediction, or the probability of a sell-out."""
        model = model or self.model(name)
        return self.frame(name).where(F.col("is_test")).withColumn("score", model.score())

    def validate(self, name: str) -> tuple[list[float], Forest]:
        """The folds' scores, and the model of the training split, all grown in the same passes."""
        folds = self.s.folds
        frame = self.frame(name).withColumn("fold", ml.fold_column(KEYS[name], folds, self.s.seed))
        left_out = F.call_function("shiftleft", F.lit(1), F.col("fold")) + F.when(F.col("is_test"), 2**folds).otherwise(0)
        forest = self.fit(name, frame, left_out, folds + 1)
        return ml.fold_scores(frame.select("label", "fold", forest.score(F.col("fold")).alias("score")), METRICS[name], folds), forest.only(folds)


def train_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the demand regressor (or load it when saved) and report holdout predictions."""
    p = Forecasters(spark, data_dir).holdout_predictions("demand")
    return p.select("city", "date", F.col("label").alias("target"), F.col("score").alias("prediction"))


def train_sellout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weighted sell-out classifier and report holdout probabilities."""
    p = Forecasters(spark, data_dir).holdout_predictions("sellout")
    return p.select("property_id", "date", F.col("label").cast("int").alias("label"), F.col("score").alias("probability"))


def train_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rate regressor and report holdout predictions."""
    p = Forecasters(spark, data_dir).holdout_predictions("price")
    return p.select(*ml.PRICE_KEY, F.col("label").alias("target"), F.col("score").alias("prediction"))


def sellout_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sell-out classifier on earlier dates and test it on the
    latest fifth of label dates, so nothing looks ahead."""
    f = Forecasters(spark, data_dir)
    frame = fc.time_split(f.sellout_frame.drop("is_test"), f.s.test_fraction)
    name = "sellout_time_split"
    if not f.registry.exists(name):
        f.registry.publish({name: f.fit("sellout", frame.where(~F.col("is_test")))})
    tested = frame.where(F.col("is_test"))
    return tested.select("property_id", "date", F.col("label").cast("int").alias("label"), f.registry.load(name).score().alias("probability"))


def fold_summary(spark: SparkSession, scores: dict[str, list[float]]) -> DataFrame:
    """One row per model: its fold scores with mean, population deviation and range, at 4dp."""
    rows = [(n, METRICS[n], i, float(v)) for n, found in scores.items() for i, v in enumerate(found)]
    folds = spark.createDataFrame(rows, "model string, metric string, fold int, score double")
    return folds.groupBy("model", "metric").agg(
        F.array_sort(F.collect_list(F.struct("fold", round_even("score", 4).alias("score")))).alias("fold_scores"),
        round_even(F.avg("score"), 4).alias("mean"),
        round_even(F.stddev_pop("score"), 4).alias("std"),
        round_even(F.min("score"), 4).alias("min"),
        round_even(F.max("score"), 4).alias("max"),
    )


def importances(spark: SparkSession, models: dict[str, Forest]) -> DataFrame:
    return reduce(DataFrame.unionByName, (ml.feature_importance(m, name, spark) for name, m in models.items()))


def cross_validate(spark: SparkSession, data_dir: str, settings: TreeSettings = TREES) -> DataFrame:
    """Five-fold scores of each model: mean absolute error for the regressors,
    ROC AUC for the classifier. They are saved beside the models and reused
    while data and settings are unchanged."""
    f = Forecasters(spark, data_dir, settings)
    if not f.registry.exists("cross_validation"):
        model_training_run(spark, data_dir, settings)
    return f.registry.table("cross_validation")


def feature_importance(spark: SparkSession, data_dir: str, settings: TreeSettings = TREES) -> DataFrame:
    """The top 20 features of each model with their share of the kept total."""
    f = Forecasters(spark, data_dir, settings)
    return importances(spark, f.of_each(f.model))


def long_form(metrics: DataFrame, name: str) -> DataFrame:
    """A row of metrics as one row per metric: (model, metric, value)."""
    return metrics.select([F.col(c).cast("double") for c in metrics.columns]).unpivot([], metrics.columns, "metric", "value").select(F.lit(name).alias("model"), "metric", "value")


def holdout_metrics(f: Forecasters, models: dict[str, Forest]) -> DataFrame:
    """Holdout metrics of the three models in long form."""
    found = []
    for name, model in models.items():
        scored = f.holdout_predictions(name, model)
        if name == "sellout":
            found.append(long_form(fc.classification_metrics(scored.select("label", "score")), name))
        else:
            found.append(long_form(fc.regression_metrics(scored.select(F.col("label").alias("actual"), F.col("score").alias("predicted"))), name))
    return reduce(DataFrame.unionByName, found)


def model_training_run(spark: SparkSession, data_dir: str, settings: TreeSettings = TREES) -> DataFrame:
    """Build the three feature sets, fit the models with their five folds, and
    save them with holdout metrics, fold scores and importances as one
    version. Returns the holdout metrics."""
    f = Forecasters(spark, data_dir, settings)
    found = f.of_each(f.validate)
    models = {name: model for name, (_, model) in found.items()}
    f.registry.publish(
        models
        | {
            "holdout_metrics": holdout_metrics(f, models),
            "cross_validation": fold_summary(spark, {name: scores for name, (scores, _) in found.items()}),
            "feature_importance": importances(spark, models),
        }
    )
    return f.registry.table("holdout_metrics")


def row_forecasts(f: Forecasters, models: dict[str, Forest]) -> dict[str, DataFrame]:
    """The models' forecasts for the latest rows: of each city, hotel, and hotel and supplier."""
    return {
        "demand": fc.score_demand(f.i.demand_features, models["demand"].score()),
        "sellout": fc.score_sellout(f.i.sellout_features, models["sellout"].score()),
        "price": fc.score_prices(f.i.price_features, models["price"].score()),
    }


def model_refresh(spark: SparkSession, data_dir: str, settings: TreeSettings = TREES) -> DataFrame:
    """Fit all three models anew and publish them with every forecast of the
    latest rows, as one version: readers see the older models and forecasts
    until the new ones are complete. Returns the forecasts in one table."""
    f = Forecasters(spark, data_dir, settings)
    models = f.of_each(f.fit)
    forecasts = row_forecasts(f, models)
    f.registry.publish(models | {f"{name}_forecasts": df for name, df in forecasts.items()} | {"holdout_metrics": holdout_metrics(f, models)})
    value = {"demand": "predicted_demand_index", "sellout": "sellout_probability", "price": "predicted_rate_7d"}
    tables = (f.registry.table(f"{name}_forecasts").withColumnRenamed(c, "prediction").withColumn("model", F.lit(name)) for name, c in value.items())
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return whole.select(
        "model", "city", "property_id", "supplier_id", "standard_room_type", "meal_plan", "date", "prediction",
        "confidence", "expected_booking_surge", "days_until_sellout", "current_rate", "volatility", "price_trend",
    )


def model_forecasts(f: Forecasters) -> DataFrame:
    """Per-hotel forecasts from the saved models for the latest rows: city
    demand and confidence, highest sell-out probability and surge, and mean
    current and predicted rates."""
    found = row_forecasts(f, f.of_each(f.model))
    props = f.i["property_master"].select("property_id", "city", "base_adr_inr")
    demand = found["demand"].groupBy("city").agg(F.avg("predicted_demand_index").alias("demand"), F.avg("confidence").alias("demand_confidence"))
    sell = found["sellout"].groupBy("property_id").agg(F.max("sellout_probability").alias("sellout_prob"), F.max("expected_booking_surge").alias("surge"))
    prices = found["price"].groupBy("property_id").agg(F.avg("current_rate").alias("current_rate"), F.avg("predicted_rate_7d").alias("predicted_rate"))

    out = props.join(demand, "city", "left").join(sell, "property_id", "left").join(prices, "property_id", "left")
    current = F.coalesce(F.col("current_rate"), F.col("base_adr_inr"))
    return out.select(
        "property_id",
        F.coalesce(F.col("demand"), F.lit(1.0)).alias("demand"),
        F.coalesce(F.col("demand_confidence"), F.lit(0.85)).alias("demand_confidence"),
        F.coalesce(F.col("sellout_prob"), F.lit(0.0)).alias("sellout_prob"),
        current.alias("current_rate"),
        F.coalesce(F.col("predicted_rate"), current).alias("predicted_rate"),
    )


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three saved models (training any that is missing) and
    forecast demand, sell-out and prices for each hotel's latest rows."""
    return model_forecasts(Forecasters(spark, data_dir))
