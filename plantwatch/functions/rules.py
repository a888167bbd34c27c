"""Health penalty and status expressions built from ordered rule lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantwatch.config import DEFAULT_PENALTY_RULES, DEFAULT_STATUS_BANDS, LOWEST_STATUS

_COMPARE = {
    ">": lambda c, b: c > b,
    ">=": lambda c, b: c >= b,
    "<": lambda c, b: c < b,
    "<=": lambda c, b: c <= b,
}


def penalty(sensor_type: Column, value: Column, rules=DEFAULT_PENALTY_RULES) -> Column:
    """Penalty of one window average: the first rule that matches, else 0.

    A NaN average costs nothing (NaN fails every comparison).
    """
    expr = F.when(F.isnan(value) | value.isNull(), F.lit(0.0))
    for rule_type, op, bound, cost in rules:
        expr = expr.when((sensor_type == rule_type) & _COMPARE[op](value, F.lit(bound)), F.lit(float(cost)))
    return expr.otherwise(F.lit(0.0))


def status(score: Column, bands=DEFAULT_STATUS_BANDS, lowest: str = LOWEST_STATUS) -> Column:
    """Status band of a score: the first band whose lower bound it reaches."""
    expr = None
    for bound, name in bands:
        cond = score >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(lowest))
