"""Fixed ordinal codes for categorical hotel attributes.

These are business orderings, not frequency orderings, so they are written as
``CASE`` expressions rather than ``StringIndexer``. Matching is exact and any
other value, or null, gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysense.functions.columns import col

# City tier codes: bigger cities rank higher.
CITY_TIER_CODES = {"Tier1": 3, "Tier2": 2, "Tier3": 1}
# Room type codes, from the plainest room up.
ROOM_TYPE_CODES = {"Standard": 1, "Deluxe": 2, "Suite": 3}
# Meal plan codes: room only, bed and breakfast, half board, full board.
MEAL_PLAN_CODES = {"RO": 1, "BB": 2, "HB": 3, "FB": 4}
# Cancellation codes, from the strictest terms to the most flexible.
CANCELLATION_CODES = {"NonRefundable": 1, "PartialRefund": 2, "Refundable": 3}


def code_of(c: str | Column, codes: dict[str, int]) -> Column:
    x = col(c)
    expr = None
    for value, code in codes.items():
        expr = F.when(x == value, F.lit(code)) if expr is None else expr.when(x == value, F.lit(code))
    return expr.otherwise(F.lit(0)).cast("int")


def city_tier_code(c: str | Column = "city_tier") -> Column:
    return code_of(c, CITY_TIER_CODES)


def room_type_code(c: str | Column = "standard_room_type") -> Column:
    return code_of(c, ROOM_TYPE_CODES)


def meal_plan_code(c: str | Column = "meal_plan") -> Column:
    return code_of(c, MEAL_PLAN_CODES)


def cancellation_code(c: str | Column = "cancellation_type") -> Column:
    return code_of(c, CANCELLATION_CODES)
