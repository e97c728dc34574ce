"""Replayed block choices and keyed merges."""

import datetime as dt
from staysense.operators.integrity import upsert_columns
from staysense.plans.inputs import Inputs
from staysense.sources.catalog import Catalog

WEEK = dt.date(2026, 1, 12)
MINIMA = (0.5, 0.6, 0.7)


def test_upsert_changes_only_the_supplied_columns(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", " y ", None), (None, "z", 3)], "id string, note string, rooms int")
    source = spark.createDataFrame([("a", None), ("c", 7)], "id string, rooms int")
    merged = upsert_columns(target, source, ["id"])
    expected = {("a", "x", None), ("b", " y ", None), (None, "z", 3), ("c", None, 7)}
    assert {tuple(r) for r in merged.collect()} == expected
    assert {tuple(r) for r in upsert_columns(merged, source, ["id"]).collect()} == expected
