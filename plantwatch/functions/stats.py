"""Aggregate expressions whose result does not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,18)"


def exact_mean(value: Column) -> Column:
    """Mean of a double column, NaN if any value is NaN.

    Values are summed as decimals of their shortest decimal text, so the sum
    is exact and the same for every partitioning, retry or micro-batch split
    (a double sum changes in the last digit with the order of addition).
    Where a decimal cannot hold a value or the sum (infinities, sums beyond
    1e20), the result is the double mean.
    """
    dec = value.try_cast(EXACT)
    exact = (F.try_sum(dec) / F.count(dec)).cast("double")
    return (
        F.when(F.count_if(F.isnan(value)) > 0, F.lit(float("nan")))
        .when((F.count(dec) == F.count(value)) & exact.isNotNull(), exact)
        .otherwise(F.avg(value))
    )


def mean_parts(value: Column) -> list[Column]:
    """Partial sums of a double column that ``mean_of_parts`` combines into its exact mean."""
    dec = value.try_cast(EXACT)
    return [F.count_if(F.isnan(value)).alias("_nans"), F.try_sum(dec).alias("_exact"), F.count(dec).alias("_n_exact"),
            F.sum(value).alias("_sum"), F.count(value).alias("_n")]


def mean_of_parts() -> Column:
    """The mean over groups of ``mean_parts``, equal to ``exact_mean`` over their rows."""
    whole = (F.sum("_n_exact") == F.sum("_n")) & (F.count_if(F.col("_exact").isNull() & (F.col("_n") > 0)) == 0)
    exact = (F.try_sum("_exact") / F.sum("_n")).cast("double")
    return (
        F.when(F.sum("_nans") > 0, F.lit(float("nan")))
        .when(whole & exact.isNotNull(), exact)
        .otherwise(F.sum("_sum") / F.sum("_n"))
    )
