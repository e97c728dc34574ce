"""Plans that keep a task's share of the rows small however large the tables are."""

import datetime as dt

import pytest

from staysense.operators import cleaning, explore
from staysense.operators.quantiles import exact_quantiles
from staysense.plans.models import Forecasters


def planned(df) -> str:
    """The physical plan, from the last step down to the files."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def rates(spark):
    rows = [(f"R{i % 2}", float(i % 7)) for i in range(40)] + [("R0", 900.0)]
    return spark.createDataFrame(rows, "standard_room_type string, net_rate_inr double")


def test_quantiles_send_brackets_to_the_values_not_values_to_one_task(rates):
    plan = planned(exact_quantiles(rates, "net_rate_inr", [0.5], ["standard_room_type"]))
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan and "SortMergeJoin" not in plan


def test_quotes_of_a_room_type_are_not_gathered_to_find_outliers(rates):
    found = explore.rate_distribution(rates)
    plan = planned(found)
    assert "BuildLeft" not in plan and "SortMergeJoin" not in plan
    assert {r.standard_room_type: r.outliers for r in found.collect()} == {"R0": 1, "R1": 0}


@pytest.mark.parametrize("once", [cleaning.daily_rows, cleaning.distinct_rows])
def test_repeated_rows_are_compared_after_a_shuffle(spark, once):
    day = dt.date(2025, 1, 1)
    df = spark.createDataFrame([("H1", "C", day), ("H1", "C", day), ("H2", "C", day)], "property_id string, city string, date date")
    plan = planned(once(df))
    assert plan.rfind("Exchange") > plan.rfind("Aggregate") > 0
    assert sorted(r.property_id for r in once(df).collect()) == ["H1", "H2"]


def test_sellout_labels_are_not_broadcast(spark, tiny):
    assert "SortMergeJoin [property_id" in planned(Forecasters(spark, tiny).labelled_sellouts())
