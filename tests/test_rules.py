"""Hand-computed cases for the scoring rules, on small rows built here.

Every expected number below is worked out from the rule's formula.
"""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from staysense.functions.columns import exact_mean, indian_grouping, round_even
from staysense.operators import features as fe
from staysense.operators import forecast as fc
from staysense.operators import rebooking as rb
from staysense.operators import reporting as rp
from staysense.operators.quantiles import exact_quantiles

D = dt.date


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def _scored(spark, p, d, inv):
    return spark.createDataFrame(
        [Row(property_id="P1", city="C", demand=d, demand_confidence=0.85, sellout_prob=p, base_adr_inr=4500.0,
             inventory=inv, best_supplier_id="S1", price_score=0.0, total_score=0.9023)]
    )


def _events(spark, rows=()):
    return spark.createDataFrame(list(rows), "city string, start_date date, end_date date, demand_intensity int")


def test_partial_refund_penalty_and_safety(spark):
    rows = [Row(ref_date=D(2026, 1, 1), booking_id=f"B{d}", days_to_deadline=d, booked_net_rate_inr=10000.0,
                cancel_penalty_pct=0.2, cancellation_type="PartialRefund") for d in (14, 7, 2, 0)]
    out = {r.booking_id: r for r in rb.cancellation_safety(spark.createDataFrame(rows)).collect()}
    assert [out[f"B{d}"].penalty_inr for d in (14, 7, 2, 0)] == [0.0, 1000.0, 1714.29, 2000.0]
    assert [out[f"B{d}"].is_safe for d in (14, 7, 2, 0)] == [True, True, True, False]


def _candidate(spark, supplier="S1"):
    return spark.createDataFrame(
        [Row(booking_id="B1", new_supplier=supplier, old_cost_inr=12000.0, savings_inr=2500.0,
             estimated_penalty_inr=1200.0, equivalence_score=0.92, new_cancellation_type="Refundable",
             new_penalty_pct=0.1, days_to_deadline=10)]
    )


def _suppliers(spark, rows):
    return spark.createDataFrame(
        rows,
        "supplier_id string, booking_failure_rate double, supplier_cancellation_rate double, dispute_rate double, "
        "preferred_supplier_flag int",
    )


def test_rebooking_risk_and_decision(spark):
    sup = _suppliers(spark, [("S1", 0.08, 0.05, 0.03, 0), ("S2", 0.005, 0.004, 0.002, 1)])
    r = one(rb.rebooking_risk(_candidate(spark), sup))
    assert (r.cancel_risk, r.supplier_risk, round(r.equivalence_risk, 9), r.timing_risk) == (6.0, 100.0, 8.0, 15.0)
    assert r.risk_score == pytest.approx(35.5)
    d = one(rb.rebooking_decisions(rb.rebooking_risk(_candidate(spark), sup)))
    assert (d.profit_score, d.confidence, d.decision) == (10.83, 0.855, "Rebook")
    unknown = one(rb.rebooking_decisions(rb.rebooking_risk(_candidate(spark, "S9"), sup)))
    assert (unknown.risk_score, unknown.confidence) == (20.5, 0.93)
    reliable = one(rb.rebooking_decisions(rb.rebooking_risk(_candidate(spark, "S2"), sup)))
    assert (reliable.risk_score, reliable.confidence) == (11.98, 0.973)


def test_rolling_mean_and_deviation(spark):
    df = spark.createDataFrame([("P", D(2026, 1, i + 1), float(i + 1)) for i in range(3)], "k string, date date, v double")
    w = fe.series_window(["k"])
    out = df.withColumns({**fe.rolling_mean_columns("v", w, [7]), **fe.rolling_std_columns("v", w, [7], "sd_{n}")})
    rows = out.orderBy("date").collect()
    assert [r.v_rolling_7 for r in rows] == [1.0, 1.5, 2.0]
    assert rows[0].sd_7 is None and rows[1].sd_7 == pytest.approx(0.7071, abs=1e-4) and rows[2].sd_7 == 1.0


def test_sellout_labels_look_ahead_fourteen_rows(spark):
    rows = [("P", D(2026, 1, 1) + dt.timedelta(days=i), 1 if i == 15 else 0) for i in range(16)]
    daily = spark.createDataFrame(rows, "property_id string, date date, sold_out_flag int")
    labels = [r.label for r in fc.sellout_labels(daily).orderBy("date").collect()]
    assert labels == [0, 1]


def test_high_value_skip_cutoff(spark):
    ev = spark.createDataFrame(
        [(D(2026, 2, 16), "Skip", float(s)) for s in (100, 200, 300, 400)] + [(D(2026, 2, 16), " rebook ", 900.0)],
        "eval_week date, decision string, savings_inr double",
    )
    r = one(rp.high_value_skips(ev))
    assert (r.cutoff, r.high_value_skips, r.missed_savings_inr) == (325.0, 1, 400.0)


def test_rebooking_summary_example(spark):
    rows = [(D(2026, 3, 30), "Rebook", 4776.0, 365.2, 0.9)] * 5 + [(D(2026, 3, 30), "Skip", 10.0, 0.0, 0.1)] * 7
    ev = spark.createDataFrame(rows, "eval_week date, decision string, savings_inr double, estimated_penalty_inr double, confidence double")
    r = one(rp.rebooking_summary(ev))
    assert (r.total_savings_inr, r.total_penalty_inr, r.net_margin_inr) == (23880.0, 1826.0, 22054.0)
    assert (r.margin_per_rebooking, r.rebook_pct) == (4410.8, 41.7)


def test_indian_grouping(spark):
    df = spark.createDataFrame([(7159722.0,), (999.0,), (-7159722.0,), (None,)], "x double")
    assert [r.t for r in df.select(indian_grouping("x").alias("t")).collect()] == ["71,59,722", "999", "-71,59,722", None]


def test_round_half_even_on_binary_values(spark):
    df = spark.createDataFrame([(1.005,), (0.375,), (0.125,)], "x double")
    assert [r.y for r in df.select(round_even("x", 2).alias("y")).collect()] == [1.0, 0.38, 0.12]


def test_exact_mean_breaks_ties_to_even_on_any_partitioning(spark):
    # 8790.345 and 0.4675 lie exactly halfway; half-even gives 8790.34 and 0.468.
    rows = [(8790.34, 0.45), (8790.35, 0.485), (8790.35, 0.47), (8790.34, 0.465)]
    for parts in (1, 2, 4):
        df = spark.createDataFrame(rows, "rate double, pct double").repartition(parts)
        r = one(df.agg(exact_mean("rate", 2).alias("rate"), exact_mean("pct", 3).alias("pct")))
        assert (r.rate, r.pct) == (8790.34, 0.468)


def test_exact_quantiles_match_bracketed_path(spark):
    # Values with heavy ties and an odd count, made up for the test.
    vals = [(g, float(v)) for g in ("a", "b") for v in list(range(1, 1002)) + [500] * 300]
    df = spark.createDataFrame(vals, "g string, v double")
    small = {r.g: (r.q0, r.q1) for r in exact_quantiles(df, "v", [0.25, 0.75], ["g"]).collect()}
    big = {r.g: (r.q0, r.q1) for r in exact_quantiles(df, "v", [0.25, 0.75], ["g"], accuracy=50).collect()}
    assert small == big
    n = 1301
    ordered = sorted(float(v) for v in list(range(1, 1002)) + [500] * 300)
    pos = 0.25 * (n - 1)
    lo = ordered[int(pos)]
    assert small["a"][0] == pytest.approx(lo + (pos - int(pos)) * (ordered[int(pos) + 1] - lo))


def test_holdout_split_is_fixed_by_key(spark):
    rows = spark.createDataFrame([(f"P{i}", D(2026, 1, 1)) for i in range(5000)], "property_id string, date date")
    a = {r.property_id: r.is_test for r in fc.holdout_split(rows, ["property_id", "date"]).collect()}
    b = {r.property_id: r.is_test for r in fc.holdout_split(rows.repartition(7).orderBy(F.rand(3)), ["property_id", "date"]).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.18 < share < 0.22
