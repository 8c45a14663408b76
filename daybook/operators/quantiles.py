"""Exact quantiles computed from a histogram, without holding a group's values in memory."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, when


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows`` and ``extra_aggs`` per group and distinct value, including null.

    Group the result by ``keys`` again to apply this module's aggregate functions.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("n_rows"), *extra_aggs)
    window = Window.partitionBy(*keys)
    n_values = F.sum(when(isnotnull(value_col), col("n_rows")))
    return counts.withColumns(
        {
            "_n_up_to": n_values.over(window.orderBy(value_col)),
            "_n_values": n_values.over(window),
        }
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Return the smallest value whose cumulative relative frequency is at least ``probability``."""
    meets_threshold = (
        col("_n_up_to") * probability.denominator
        >= col("_n_values") * probability.numerator
    )
    return F.min(when(meets_threshold, col(value_col)))


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = F.min(when(col("_n_up_to") * 2 > col("_n_values"), col(value_col)))
    return (quantile(value_col, Fraction(1, 2)) + upper_median) / 2


def mean(value_col: str) -> Column:
    return F.sum(col(value_col).cast("double") * col("n_rows")) / F.max("_n_values")


def partial_mean_aggregates(column: Column, name: str) -> list[Column]:
    """Return the sum and count to pass to :func:`histogram` for :func:`merge_partial_means`."""
    return [F.sum(column).alias(f"{name}_sum"), count(column).alias(f"{name}_count")]


def merge_partial_means(name: str) -> Column:
    return try_divide(F.sum(f"{name}_sum").cast("double"), F.sum(f"{name}_count"))
