"""Hand-computed cases of the outage, spike, reconciliation, replacement and sketch jobs."""

import datetime as dt
from collections import Counter

from compare import duck
from staysense.operators import alerts, rebooking, reporting, summaries
from staysense.plans import monitoring
from staysense.sources.schemas import TABLES


def rows_of(spark, table, rows):
    schema = TABLES[table].schema
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def test_a_burst_ends_after_exactly_six_hours(spark):
    def scrape(at, hotel="H1", supplier="S1", rate=1.0):
        return {"supplier_id": supplier, "property_id": hotel, "captured_at": at, "net_rate_inr": rate}

    start = dt.datetime(2025, 1, 1, 23, 30)
    later = [dt.timedelta(hours=6, microseconds=-1), dt.timedelta(hours=12, microseconds=-1)]
    rows = [scrape(start), scrape(start), scrape(start, "H2"), *(scrape(start + d) for d in later), scrape(start, supplier="S2")]
    got = [tuple(r) for r in alerts.scrape_outages(rows_of(spark, "rate_snapshots", rows)).orderBy("supplier_id", "burst_start").collect()]
    assert got == [
        ("S1", start, start + later[0], 3, 2, None),
        ("S1", start + later[1], start + later[1], 1, 1, 6.0),
        ("S2", start, start, 1, 1, None),
    ]


def test_spikes_compare_calendar_days_and_need_more_than_the_factor(spark):
    day = dt.date(2025, 3, 1)
    requests = {0: 10, 1: None, 7: 13, 8: 14, 20: 99, 21: 200}
    rows = [{"property_id": "H1", "city": "C", "date": day + dt.timedelta(days=d), "booking_requests": n} for d, n in requests.items()]
    got = [tuple(r)[1:] for r in alerts.request_spikes(rows_of(spark, "property_daily", rows * 2)).orderBy("date").collect()]
    # 13 is exactly 1.3 times the 10 of seven days before; eight days after it only the 13 is known, and later nothing.
    assert got == [(day + dt.timedelta(days=21), "C", 200, 1, 99.0)]


def test_kpi_rows_cancel_one_to_one(spark, odd):
    got = Counter(tuple(r) for r in monitoring.kpi_reconciliation(spark, odd).collect())
    _, stored = duck(odd, "SELECT week_start, properties_blocked, total_rooms_blocked, round(expected_uplift_inr, 2), rebook_evaluations, rebook_count, round(margin_recovered_inr, 2) FROM weekly_kpi_summary")
    _, expected = duck(odd, """
        WITH b AS (SELECT week_start AS w, count(DISTINCT property_id) AS p, sum(rooms_blocked_per_night) AS r, sum(CAST(expected_revenue_uplift_inr AS DECIMAL(38,2))) AS u FROM demand_block_actions GROUP BY 1),
        e AS (SELECT eval_week AS w, count(*) AS n, count(*) FILTER (lower(trim(decision)) = 'rebook') AS k,
          sum(CAST(savings_inr - estimated_penalty_inr AS DECIMAL(38,2))) FILTER (lower(trim(decision)) = 'rebook') AS m FROM rebooking_evaluations GROUP BY 1),
        w AS (SELECT week_start AS w FROM weekly_kpi_summary UNION SELECT w FROM b UNION SELECT w FROM e)
        SELECT w, coalesce(p, 0), coalesce(r, 0), CAST(coalesce(u, 0) AS DOUBLE), coalesce(n, 0), coalesce(k, 0), CAST(coalesce(m, 0) AS DOUBLE)
        FROM w LEFT JOIN b USING (w) LEFT JOIN e USING (w)""")
    stored, expected = Counter(stored), Counter(expected)
    assert got == Counter({("stored", *r): n for r, n in (stored - expected).items()} | {("expected", *r): n for r, n in (expected - stored).items()})


def test_a_clean_kpi_ledger_has_no_differences(spark):
    blocks, evals = rows_of(spark, "demand_block_actions", []), rows_of(spark, "rebooking_evaluations", [])
    zeros = {"properties_blocked": 0, "total_rooms_blocked": 0, "expected_uplift_inr": 0.0, "rebook_evaluations": 0, "rebook_count": 0, "margin_recovered_inr": 0.0}
    kpi = rows_of(spark, "weekly_kpi_summary", [{"week_start": dt.date(2026, 1, 5)} | zeros])
    assert reporting.kpi_differences(kpi, blocks, evals).count() == 0
    assert [r.side for r in reporting.kpi_differences(kpi.union(kpi), blocks, evals).collect()] == ["stored"]


def test_replacements_come_from_another_supplier(spark):
    day = dt.date(2025, 5, 1)
    stay = {"property_id": "H1", "standard_room_type": "Suite", "meal_plan": "BB", "booking_status": "Confirmed", "booked_date": day, "stay_checkin_date": day + dt.timedelta(days=9), "booked_net_rate_inr": 100.0}
    bookings = [stay | {"booking_id": "B1", "supplier_id_booked": "S1"}, stay | {"booking_id": "B2", "supplier_id_booked": "S2"}, stay | {"booking_id": "B3", "supplier_id_booked": "S1", "meal_plan": None}]
    quote = {"property_id": "H1", "standard_room_type": "Suite", "meal_plan": "BB", "snapshot_date": day, "captured_at": dt.datetime(2025, 5, 1), "availability_flag": 1}
    quotes = [quote | {"supplier_id": s, "net_rate_inr": r} for s, r in (("S1", 70.0), ("S2", 80.0), ("S3", 90.0))]
    quotes.append(quote | {"supplier_id": "S4", "net_rate_inr": 10.0, "snapshot_date": day - dt.timedelta(days=7)})
    found = rebooking.replacement_quotes(rows_of(spark, "confirmed_bookings", bookings), rows_of(spark, "rate_snapshots", quotes))
    assert {r.booking_id: r.new_supplier for r in found.collect()} == {"B1": "S2", "B2": "S1", "B3": None}
    assert {tuple(r) for r in rebooking.supplier_failure_plan(found).collect()} == {("S1", 2, 1, 200.0, -20.0), ("S2", 1, 1, 100.0, -30.0)}


def test_stored_summaries_answer_any_period(spark, tiny, tmp_path):
    period = (dt.date(2025, 3, 10), dt.date(2025, 5, 20))
    got = {r.supplier_id: r for r in monitoring.rate_figures_any_period(spark, tiny, [period], str(tmp_path)).collect()}
    _, want = duck(tiny, f"""
        WITH q AS (SELECT * FROM rate_snapshots QUALIFY row_number() OVER (PARTITION BY property_id, supplier_id, standard_room_type, meal_plan, snapshot_date ORDER BY captured_at DESC) = 1)
        SELECT supplier_id, count(*), count(DISTINCT property_id), list(net_rate_inr) FROM q
        WHERE availability_flag = 1 AND net_rate_inr > 0 AND snapshot_date BETWEEN DATE '{period[0]}' AND DATE '{period[1]}' GROUP BY GROUPING SETS ((supplier_id), ())""")
    assert got.keys() == {s for s, *_ in want}
    for supplier, quotes, hotels, rates in want:
        r = got[supplier]
        assert r.quotes == quotes and abs(r.hotels - hotels) <= max(1, 0.05 * hotels)
        assert max(sum(x < r.median_rate_inr for x in rates), sum(x > r.median_rate_inr for x in rates)) <= 0.52 * quotes
    # A second call reads no quotes of known days, and the stored days stay as they are.
    before = spark.read.parquet(f"{tmp_path}/rate_summaries").collect()
    monitoring.rate_figures_any_period(spark, tiny, [period], str(tmp_path)).count()
    assert sorted(before) == sorted(spark.read.parquet(f"{tmp_path}/rate_summaries").collect())
    assert summaries.period_rate_figures(spark.read.parquet(f"{tmp_path}/rate_summaries"), [(dt.date(1999, 1, 1), dt.date(1999, 1, 2))]).count() == 0
