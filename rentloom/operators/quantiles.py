"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory. This module
counts the values, sums the counts over narrow value ranges, and sorts only the few ranges that
contain a target rank. Quantile p is linearly interpolated at position p * (n - 1).
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.operators.frames import unpivot_numeric_fields, filter_not_null

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Each range spans about 0.1% of its values' magnitude; 1.5 million ranges cover all doubles.
RANGES_PER_LOG_UNIT = 1_024
RANGE = "_range"


def value_counts(
    df: DataFrame, group_by: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its count as ``weight``."""
    non_null_df = df.select(
        *group_by, F.col(value_col).cast("double").alias("value")
    ).dropna(subset="value")
    return non_null_df.groupBy(*group_by, "value").agg(F.count("*").alias("weight"))


def quantiles_of_counts(
    counts: DataFrame, group_by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and named quantiles per non-null group from :func:`value_counts`."""
    value = F.col("value")
    log_scaled = F.signum(value) * F.log1p(F.abs(value)) * RANGES_PER_LOG_UNIT
    # With no nulls left to filter out, both branches of the plan reuse the same shuffle.
    counts = filter_not_null(counts, group_by).withColumn(
        RANGE, F.zeroifnull(F.floor(log_scaled))
    )
    target_ranges = _find_quantile_ranges(counts, group_by, probabilities.values())
    running_count = F.sum("weight").over(
        Window.partitionBy(*group_by, RANGE).orderBy(value)
    )
    return (
        counts.repartition(*group_by, RANGE)
        .join(target_ranges, [*group_by, RANGE])
        .withColumn("_through", F.col("_before") + running_count)
        .groupBy(*group_by)
        .agg(
            F.max("_total").alias("value_count"),
            *[
                _interpolate_quantile(p).alias(name)
                for name, p in probabilities.items()
            ],
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles for each non-null group that has values."""
    return quantiles_of_counts(
        value_counts(df, group_by, value_col), group_by, probabilities
    )


def exact_medians(
    df: DataFrame, group_by: Sequence[str], **values: Column
) -> DataFrame:
    """Compute the median of each named expression in one pass, per non-null group with values."""
    unpivoted_df = unpivot_numeric_fields(
        df.withColumns(values), group_by, list(values)
    )
    medians = exact_quantiles(
        unpivoted_df, [*group_by, "field"], "value", {"median": 0.5}
    )
    return medians.groupBy(*group_by).agg(
        *[
            F.max(F.when(F.col("field") == name, F.col("median"))).alias(name)
            for name in values
        ]
    )


def _position(probability: float, count: Column) -> Column:
    """Compute the quantile position exactly using decimals: with doubles, 0.01 * 700 exceeds 7."""
    return F.lit(probability).cast("decimal(10, 9)") * (count - 1)


def _find_quantile_ranges(
    counts: DataFrame, group_by: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Find the ranges needed to interpolate the quantiles, with the count of values before each."""
    window = Window.partitionBy(*group_by)
    range_size = F.col("_size")
    ranges = counts.groupBy(*group_by, RANGE).agg(F.sum("weight").alias("_size"))
    preceding_count = F.sum(range_size).over(window.orderBy(RANGE)) - range_size
    range_stats = ranges.withColumns(
        {"_before": preceding_count, "_total": F.sum(range_size).over(window)}
    )
    offsets = [_position(p, F.col("_total")) - F.col("_before") for p in probabilities]
    return range_stats.filter(
        reduce(or_, [(offset > -1) & (offset < range_size) for offset in offsets])
    )


def _interpolate_quantile(probability: float) -> Column:
    position = _position(probability, F.col("_total"))
    low, high = (
        F.min(F.when(F.col("_through") > rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    fraction = (_position(probability, F.max("_total")) % 1).cast("double")
    return F.when(low == high, low).otherwise(low + (high - low) * fraction)
