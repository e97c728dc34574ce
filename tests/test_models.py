"""Life cycle of the saved forecasters, with two small trees per model."""

from pyspark.sql import functions as F

from staysense.config import TreeSettings
from compare import duck
from staysense.plans import forecast, models
from staysense.plans.models import Forecasters, model_forecasts
from staysense.sources.catalog import Catalog

SMALL = TreeSettings(max_iter=2, max_depth=2)


def test_models_are_reused_until_retrained(spark, tiny):
    first = Forecasters(spark, tiny, SMALL)
    values = first.holdout_predictions("demand").orderBy("city", "date").select("score").collect()
    assert values
    saved = first.registry.latest("demand")

    again = Forecasters(spark, tiny, SMALL)
    again.model("demand")
    assert again.registry.latest("demand") == saved

    fresh = Forecasters(spark, tiny, SMALL, retrain=True)
    assert fresh.holdout_predictions("demand").orderBy("city", "date").select("score").collect() == values
    newest = fresh.registry.latest("demand")
    assert newest != saved
    fresh.model("demand")
    assert fresh.registry.latest("demand") == newest


def test_an_unfinished_save_is_not_loaded(spark, tiny, tmp_path):
    registry = Forecasters(spark, tiny, SMALL, registry_root=str(tmp_path)).registry
    (tmp_path / "demand-stopped").mkdir(parents=True)
    (tmp_path / "saved" / "_temporary").mkdir(parents=True)
    assert not registry.exists("demand")


def test_data_version_follows_the_files(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    rows = spark.range(3).select(F.col("id").cast("string").alias("city"))
    rows.write.parquet(catalog.path("events_calendar"))
    before = catalog.version(["events_calendar"])
    assert catalog.version(["events_calendar"]) == before
    rows.write.mode("append").parquet(catalog.path("events_calendar"))
    assert catalog.version(["events_calendar"]) != before


def test_forecasts_cover_every_hotel_and_beat_a_constant(spark, tiny):
    forecasters = Forecasters(spark, tiny, SMALL)
    hotels = {r.property_id for r in Catalog(spark, tiny)["property_master"].select("property_id").collect()}
    rows = model_forecasts(forecasters).collect()
    assert {r.property_id for r in rows} == hotels
    for r in rows:
        assert 0 <= r.sellout_prob <= 1
        assert r.demand > 0 and r.current_rate > 0 and r.predicted_rate > 0

    price = forecasters.holdout_predictions("price")
    mean = forecasters.frame("price").where("not is_test").agg(F.avg("label")).first()[0]
    model, constant = price.agg(F.avg(F.abs(F.col("label") - F.col("score"))), F.avg(F.abs(F.col("label") - F.lit(mean)))).first()
    assert model < constant


def test_a_refresh_publishes_models_and_forecasts_together(spark, tiny):
    registry = Forecasters(spark, tiny, SMALL).registry
    rows = models.model_refresh(spark, tiny, SMALL).collect()
    first = {n: registry.latest(n) for n in ("demand", "sellout", "price", "demand_forecasts", "sellout_forecasts", "price_forecasts", "holdout_metrics")}
    assert all(first.values())
    standins = {"demand": forecast.predict_demand(spark, tiny), "sellout": forecast.predict_sellout(spark, tiny), "price": forecast.predict_prices(spark, tiny)}
    key = ("city", "property_id", "supplier_id", "standard_room_type", "meal_plan", "date")
    for name, standin in standins.items():
        keys = [c for c in key if c in standin.columns]
        found = [tuple(r[c] for c in keys) for r in rows if r.model == name]
        assert len(found) == len(set(found)) and set(found) == {tuple(r) for r in standin.select(*keys).collect()}
    for r in rows:
        assert r.confidence is None or 0.5 <= r.confidence <= 0.99
        assert r.model != "sellout" or (0 <= r.prediction <= 1 and (r.days_until_sellout == 99 or 1 <= r.days_until_sellout <= 30))

    # A run that stops before its listing changes nothing; a complete one replaces everything and gives the same rows.
    models.ml.Forest.load(first["demand"]).save(f"{registry.root}/demand-stopped")
    assert registry.latest("demand") == first["demand"]
    assert sorted(map(str, models.model_refresh(spark, tiny, SMALL).collect())) == sorted(map(str, rows))
    assert all(registry.latest(n) != path for n, path in first.items())


def test_training_run_scores_folds_and_beats_constants(spark, tiny):
    settings = TreeSettings(max_iter=12, max_depth=4, step_size=0.3)
    metrics = {(r.model, r.metric): r.value for r in models.model_training_run(spark, tiny, settings).collect()}
    assert metrics["sellout", "roc_auc"] >= 0.70 and metrics["demand", "mae"] < 0.15 and metrics["price", "r2"] > 0
    folds = {r.model: r for r in models.cross_validate(spark, tiny, settings).collect()}
    assert {n: len(r.fold_scores) for n, r in folds.items()} == {"demand": 5, "sellout": 5, "price": 5}
    for r in folds.values():
        scores = [f.score for f in r.fold_scores]
        assert r.min == min(scores) and r.max == max(scores) and abs(r.mean - sum(scores) / 5) < 1e-3
    shares = models.feature_importance(spark, tiny, settings).groupBy("model").agg(F.sum("importance_pct").alias("s"), F.count("*").alias("n")).collect()
    assert all(abs(r.s - 100) < 0.2 and r.n <= 20 for r in shares)


def test_standin_forecasts_follow_their_rules(spark, tiny):
    """Each city's, hotel's and hotel-supplier's latest 14 rows, worked out again with SQL from the feature tables."""
    features = forecast.Inputs(spark, tiny)
    features.occupancy_features.createOrReplaceTempView("occupancy")
    want = spark.sql("""
        SELECT property_id, date, least(soldout_freq_30d / 5, 1) AS p, CASE WHEN soldout_freq_30d < 3 THEN 99
          ELSE least(greatest(ceil(least(greatest(1 - occupancy_rate, 0), 1) / least(greatest(occupancy_rate - occupancy_rate_rolling_7, 0.001), 0.5)), 1), 30) END AS days
        FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY date DESC) AS n FROM occupancy) WHERE n <= 14""")
    got = {(r.property_id, r.date): (r.sellout_probability, r.days_until_sellout) for r in forecast.predict_sellout(spark, tiny).collect()}
    assert got == {(r.property_id, r.date): (float(r.p), int(r.days)) for r in want.collect()}

    rows = forecast.predict_demand(spark, tiny).collect()
    _, cities = duck(tiny, "SELECT count(DISTINCT city) FROM city_demand_signals")
    assert len(rows) == 14 * cities[0][0] and all(0.5 <= r.confidence <= 0.99 for r in rows)
    for r in forecast.predict_prices(spark, tiny).collect():
        if r.current_rate and abs(r.predicted_rate_7d / r.current_rate - 1) > 0.021:
            assert r.price_trend == ("increasing" if r.predicted_rate_7d > r.current_rate else "decreasing")
