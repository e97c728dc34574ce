"""Streams of daily reports and of rebookings, stopped and restarted between files."""

import datetime as dt
from pathlib import Path

from staysense.operators import features
from staysense.session import new_run_dir
from staysense.sources.schemas import TABLES
from staysense.streaming import followup, occupancy


def land(spark, table, rows, path):
    schema = TABLES[table].schema
    spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(path)


def test_live_features_equal_the_batch_whatever_the_batches(spark):
    fills = {"booking_requests": 6.0, "rooms_sold": 4.0}
    first = dt.date(2025, 1, 1)
    rows = [
        {"property_id": h, "city": "C", "date": first + dt.timedelta(days=d), "base_inventory_rooms": 10, "booking_requests": None if d % 9 == 4 else (d * 7 + len(h)) % 12, "rooms_sold": None if d % 11 == 3 else d % 11, "sold_out_flag": int(d % 5 == 0)}
        for h in ("H1", "H22") for d in range(70) if d % 13 != 6
    ]
    rows.sort(key=lambda r: r["date"])
    want = None
    for cuts in ([0, 40, 41, 90, len(rows)], [0, len(rows)]):
        root = new_run_dir(spark, "test-occupancy")
        for a, b in zip(cuts, cuts[1:]):
            # Each file also repeats older reports.
            land(spark, "property_daily", rows[a:b] + rows[: a // 2] + rows[a:b][:3], f"{root}/in")
            found = occupancy.keep_features(spark, f"{root}/in", f"{root}/out", f"{root}/progress", fills)
        got = sorted(map(tuple, found.collect()))
        want = want or got
        assert got == want
    land(spark, "property_daily", rows, f"{root}/whole")
    batch = features.occupancy_features(features.clean_daily(spark.read.parquet(f"{root}/whole"), fills)).select(*found.columns)
    whole = sorted(map(tuple, batch.collect()))
    assert len(whole) == len(got)
    for one, other in zip(whole, got):
        assert one[:2] == other[:2] and all(x == y or abs(x - y) < 1e-9 for x, y in zip(one[2:], other[2:]))


def test_decisions_are_settled_once_across_restarts(spark):
    day, root = dt.date(2025, 2, 3), new_run_dir(spark, "test-followup")

    def decision(name, after=0, verdict=" rebook "):
        return {"rebooking_eval_id": name, "booking_id": f"B-{name}", "new_supplier": "S1", "evaluation_date": day + dt.timedelta(days=after), "savings_inr": 5.0, "decision": verdict}

    def attempt(name, days, moved=1):
        return {"rebooking_eval_id": name, "executed_at": dt.datetime(2025, 2, 3) + dt.timedelta(days=days), "moved_flag": moved}

    decisions = [[decision("in-time"), decision("late"), decision("failed"), decision("in-time")], [decision("skipped", 1, "Skip"), decision("early-attempt", 2), decision("next", 2)], [decision("end", 900)]]
    attempts = [[attempt("in-time", 6.99), attempt("in-time", 3), attempt("failed", 1, 0), attempt("early-attempt", 2), attempt("skipped", 2)], [attempt("late", 7), attempt("unknown", 3), attempt("next", 4)], [attempt("none", 900)]]
    for some, others in zip(decisions, attempts):
        land(spark, "rebooking_evaluations", some, f"{root}/decisions")
        land(spark, "rebooking_executions", others, f"{root}/attempts")
        found = followup.follow_decisions(spark, f"{root}/decisions", f"{root}/attempts", f"{root}/out", f"{root}/progress")
    got = {r.rebooking_eval_id: (r.status, r.executed_at and (r.executed_at - dt.datetime(2025, 2, 3)).days) for r in found.collect()}
    assert found.count() == len(got)
    assert got == {"in-time": ("executed", 3), "late": ("overdue", None), "failed": ("overdue", None), "early-attempt": ("executed", 2), "next": ("executed", 4)}


def test_state_is_spread_by_cores_not_by_shuffle_partitions(spark):
    root, usual = new_run_dir(spark, "test-state"), spark.conf.get("spark.sql.shuffle.partitions")
    land(spark, "property_daily", [{"property_id": "H1", "date": dt.date(2025, 1, 1), "base_inventory_rooms": 10, "rooms_sold": 3}], f"{root}/in")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        occupancy.keep_features(spark, f"{root}/in", f"{root}/out", f"{root}/progress", {})
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [p for p in Path(root.removeprefix("file:"), "progress", "state", "0").iterdir() if p.name.isdigit()]
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism
