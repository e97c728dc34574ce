"""Training labels, splits, stand-in forecasts, scoring and forecast metrics.

Stand-in forecasts are fixed rules over the features (a trailing mean for
demand and price, a sell-out count for sell-out); they let the blocking
logic run, and be checked exactly, without a trained model. Scoring
functions take any prediction column, so a trained model's output plugs in
the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysense.functions.columns import clip, round_even
from staysense.operators.features import series_window
from staysense.session import attach_scalars

HORIZON = 14
SCORE_BANDS = 1024


# ----------------------------------------------------------------- labels
def lead_labels(frame: DataFrame, keys: Sequence[str], value: str, horizon: int = HORIZON, order: str = "date") -> DataFrame:
    """``target`` = the value ``horizon`` rows later in each series; rows
    without one are dropped."""
    w = series_window(keys, order)
    return frame.withColumn("target", F.lead(F.col(value), horizon).over(w).cast("double")).where(
        F.col("target").isNotNull()
    )


def sellout_labels(daily_rows: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``label`` = 1 if the hotel sells out on any of its next ``horizon``
    rows; each hotel's last ``horizon`` rows have no label and are dropped."""
    w = series_window(["property_id"])
    return (
        daily_rows.withColumn("_ahead", F.lead("date", horizon).over(w))
        .withColumn("label", F.max(F.col("sold_out_flag")).over(w.rowsBetween(1, horizon)).cast("int"))
        .where(F.col("_ahead").isNotNull())
        .drop("_ahead")
    )


def class_weights(labels: DataFrame, max_weight: float = 10.0) -> DataFrame:
    """Weight of the positive class: min(negatives / positives, cap), or 1
    without positives."""
    agg = labels.agg(
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )
    return agg.select(
        F.col("negatives").cast("long"),
        F.col("positives").cast("long"),
        F.when(F.col("positives") > 0, F.least(F.col("negatives") / F.col("positives"), F.lit(max_weight)))
        .otherwise(F.lit(1.0))
        .alias("positive_weight"),
    )


def split_unit(seed: int, *keys: str) -> Column:
    """A number in [0, 1) fixed by the row key and the seed alone, so a split
    does not depend on row order, partitioning or the other rows."""
    h = F.xxhash64(F.lit(seed), *[F.col(k).cast("string") for k in keys])
    return F.pmod(h, F.lit(1_000_000)).cast("double") / 1_000_000.0


def holdout_split(
    rows: DataFrame, keys: Sequence[str], seed: int = 42, test_fraction: float = 0.2, label: str | None = None
) -> DataFrame:
    """Seeded, repeatable split: ``is_test`` from a hash of the key.

    Each class gets the same test share in expectation (the hash ignores the
    label), which stratifies large classes to within a fraction of a point.
    """
    return rows.withColumn("is_test", split_unit(seed, *keys) < F.lit(test_fraction))


def time_split(rows: DataFrame, test_fraction: float = 0.2, date_col: str = "date") -> DataFrame:
    """Test rows are those dated on or after the (1 - f) quantile of the
    distinct dates; everything earlier trains, so nothing looks ahead."""
    dates = rows.select(date_col).distinct()
    cut = dates.agg(
        F.percentile(F.unix_date(F.col(date_col)).cast("double"), 1 - test_fraction).alias("_cut")
    )
    return attach_scalars(rows, cut).withColumn(
        "is_test", F.unix_date(F.col(date_col)).cast("double") >= F.col("_cut")
    ).drop("_cut")


def latest_rows(frame: DataFrame, keys: Sequence[str], n: int = HORIZON, order: Sequence[Column] | None = None) -> DataFrame:
    """Each series' ``n`` most recent rows with ``recency_rank`` 1..n.

    ``row_number`` with a rank filter lets Spark keep only the top rows per
    partition before the shuffle (window group limit).
    """
    order = order if order is not None else [F.col("date").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return frame.withColumn("recency_rank", F.row_number().over(w)).where(F.col("recency_rank") <= n)


# ------------------------------------------------------- stand-in forecasts
def standin_demand(demand_feats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per city: mean of the 7-row trailing demand over its 14 latest rows."""
    latest = latest_rows(demand_feats, [*by, "city"])
    return latest.groupBy(*by, "city").agg(F.avg("city_demand_multiplier_rolling_7").alias("demand"))


def standin_sellout(occ_feats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per hotel: max over its 14 latest rows of least(30-row sell-outs / 5, 1)."""
    latest = latest_rows(occ_feats, [*by, "property_id"])
    q = F.least(F.col("soldout_freq_30d") / 5.0, F.lit(1.0))
    return latest.groupBy(*by, "property_id").agg(F.max(q).alias("sellout_prob"))


def latest_quotes_per_supplier(price_hist: DataFrame, n: int = HORIZON, by: Sequence[str] = ()) -> DataFrame:
    """Each (hotel, supplier)'s ``n`` latest quotes, ties by room then meal."""
    return latest_rows(
        price_hist,
        [*by, "property_id", "supplier_id"],
        n,
        order=[F.col("date").desc(), F.col("standard_room_type").asc(), F.col("meal_plan").asc()],
    )


def standin_prices(price_hist: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per hotel: mean current rate and mean 7-row trailing rate over each
    supplier's 14 latest quotes."""
    latest = latest_quotes_per_supplier(price_hist, by=by)
    return latest.groupBy(*by, "property_id").agg(
        F.avg("net_rate_inr").alias("current_rate"), F.avg("net_rate_rolling_7").alias("predicted_rate")
    )


def standin_forecasts(
    properties: DataFrame,
    demand_feats: DataFrame,
    occ_feats: DataFrame,
    price_hist: DataFrame,
    demand_confidence: float = 0.85,
    by: Sequence[str] = (),
) -> DataFrame:
    """Stand-in demand, sell-out and price forecasts per hotel, with defaults
    (demand 1, sell-out 0, rates from the base rate).

    With ``by``, all inputs have these columns too, and each of their values
    gets forecasts of its own."""
    p = properties.select(*by, "property_id", "city", "base_adr_inr")
    out = (
        p.join(standin_demand(demand_feats, by), [*by, "city"], "left")
        .join(standin_sellout(occ_feats, by), [*by, "property_id"], "left")
        .join(standin_prices(price_hist, by), [*by, "property_id"], "left")
    )
    current = F.coalesce(F.col("current_rate"), F.col("base_adr_inr"))
    return out.select(
        *by,
        "property_id",
        F.coalesce(F.col("demand"), F.lit(1.0)).alias("demand"),
        F.lit(demand_confidence).alias("demand_confidence"),
        F.coalesce(F.col("sellout_prob"), F.lit(0.0)).alias("sellout_prob"),
        current.alias("current_rate"),
        F.coalesce(F.col("predicted_rate"), current).alias("predicted_rate"),
    )


# ----------------------------------------------------------------- scoring
def score_demand(demand_feats: DataFrame, prediction: Column, window_rows: int = 1000) -> DataFrame:
    """Demand forecast and confidence for each city's latest 14 rows.

    ``prediction`` is computed only for the rows that need it.

    Confidence compares a prediction with the mean and population deviation
    of the predictions of the last ``window_rows`` rows in (city, date)
    order; that tail is a top-k, so it is bounded.
    """
    tail = demand_feats.orderBy(F.col("city").desc(), F.col("date").desc()).limit(window_rows).select(prediction.alias("prediction"))
    stats = tail.agg(F.avg("prediction").alias("_mu"), F.stddev_pop("prediction").alias("_sigma"))
    latest = attach_scalars(latest_rows(demand_feats, ["city"]).withColumn("prediction", prediction), stats)
    conf = clip(1 - F.abs(F.col("prediction") - F.col("_mu")) / (3 * F.col("_sigma") + 1e-6), 0.5, 0.99)
    return latest.select(
        "city",
        "date",
        round_even("prediction", 3).alias("predicted_demand_index"),
        round_even(conf, 3).alias("confidence"),
    )


def score_sellout(sell_feats: DataFrame, probability: Column) -> DataFrame:
    """Sell-out probability, expected surge and days until sell-out for each
    hotel's latest 14 rows."""
    latest = latest_rows(sell_feats, ["property_id"]).withColumn("probability", probability)
    occ = F.col("occupancy_rate")
    room_left = clip(1 - occ, 0.0, 1.0)
    pace = clip(occ - F.col("occupancy_rate_rolling_7"), 0.001, 0.5)
    days = clip(F.ceil(room_left / pace), 1, 30)
    return latest.select(
        "property_id",
        "date",
        round_even("probability", 3).alias("sellout_probability"),
        F.col("booking_velocity").alias("expected_booking_surge"),
        F.when(F.col("probability") > 0.5, days).otherwise(F.lit(99)).cast("int").alias("days_until_sellout"),
    )


def score_prices(price_hist: DataFrame, prediction: Column) -> DataFrame:
    """Current rate, seven-day forecast, volatility and trend for each
    (hotel, supplier)'s latest 14 quotes."""
    latest = latest_quotes_per_supplier(price_hist).withColumn("prediction", prediction)
    cur = F.col("net_rate_inr")
    pred = F.col("prediction")
    trend = (
        F.when(pred > 1.02 * cur, F.lit("increasing")).when(pred < 0.98 * cur, F.lit("decreasing")).otherwise(F.lit("stable"))
    )
    return latest.select(
        "property_id",
        "supplier_id",
        "standard_room_type",
        "meal_plan",
        "date",
        cur.alias("current_rate"),
        round_even(pred, 2).alias("predicted_rate_7d"),
        round_even("price_volatility_7d", 3).alias("volatility"),
        trend.alias("price_trend"),
    )


# ----------------------------------------------------------------- metrics
def regression_metrics(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """MAE, RMSE and R^2 (4dp) and MAPE in percent (2dp) in one aggregate."""
    a, p = F.col(actual), F.col(predicted)
    err = a - p
    agg = pairs.where(a.isNotNull() & p.isNotNull()).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        F.var_pop(a).alias("_var"),
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.when(a != 0, F.abs(err) / F.abs(a))).alias("_ape"),
    )
    return agg.select(
        round_even("mae", 4).alias("mae"),
        round_even(F.sqrt("mse"), 4).alias("rmse"),
        round_even(1 - F.try_divide("sse", F.col("_var") * F.col("_n")), 4).alias("r2"),
        round_even(100 * F.col("_ape"), 2).alias("mape"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", group: Sequence[str] = ()) -> DataFrame:
    """ROC AUC as the chance a random positive outscores a random negative,
    ties counting half. Rows are counted per distinct score. The negatives
    below a score are those of lower score bands plus those below it in its
    own band, so one task sorts the band totals and each band is a task's
    work of its own."""
    g = list(group)
    per = scored.groupBy(*g, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    ).withColumn("_band", F.coalesce(F.floor(F.col(score) * SCORE_BANDS), F.lit(-1)))
    before = (Window.unboundedPreceding, -1)
    bands = per.groupBy(*g, "_band").agg(F.sum("_neg").alias("_band_neg"))
    bands = bands.withColumn("_lower", F.coalesce(F.sum("_band_neg").over(Window.partitionBy(*g).orderBy("_band").rowsBetween(*before)), F.lit(0)))
    per = per.withColumn("_within", F.coalesce(F.sum("_neg").over(Window.partitionBy(*g, "_band").orderBy(score).rowsBetween(*before)), F.lit(0)))
    per = per.join(bands, [*g, "_band"]).withColumn("_neg_below", F.col("_lower") + F.col("_within"))
    agg = per.groupBy(*g).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    return agg.select(
        *g,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n"))).alias("roc_auc"),
    )


def classification_metrics(scored: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and ROC AUC."""
    y = F.col(label)
    yhat = F.col(score) >= threshold
    counts = scored.agg(
        F.count_if((y == 1) & yhat).alias("tp"),
        F.count_if((y == 0) & yhat).alias("fp"),
        F.count_if((y == 0) & ~yhat).alias("tn"),
        F.count_if((y == 1) & ~yhat).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    out = attach_scalars(counts, roc_auc(scored, label, score))
    n = tp + fp + tn + fn
    return out.select(
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")],
        round_even(F.when(n > 0, (tp + tn) / n).otherwise(0.0), 4).alias("accuracy"),
        round_even(precision, 4).alias("precision"),
        round_even(recall, 4).alias("recall"),
        round_even(f1, 4).alias("f1"),
        round_even("roc_auc", 4).alias("roc_auc"),
    )


def backtest(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-row error, absolute error and signed percent error (0 when the
    actual value is 0)."""
    err = F.col(actual) - F.col(predicted)
    return pairs.withColumns(
        {
            "error": err,
            "abs_error": F.abs(err),
            "pct_error": F.when(F.col(actual) == 0, F.lit(0.0)).otherwise(round_even(100 * err / F.col(actual), 2)),
        }
    )
