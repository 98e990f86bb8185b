"""Aggregates that return null, never NaN or an error, when a statistic is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(38, 12)"


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is zero."""
    return F.try_divide(F.try_multiply(part, F.lit(100.0)), total)


def reaches_pct(part: Column, total: Column, min_pct: int) -> Column:
    """Check that ``part`` is at least ``min_pct`` percent of ``total``, without rounding error."""
    return part * 100 >= total * min_pct


def decimal_mean(value: Column, digits: int = 0, half_even: bool = True) -> Column:
    """Compute the rounded mean using decimal arithmetic.

    A sum of doubles depends on row order, so a mean on a rounding tie could round either way.
    A group falls back to doubles only if its values overflow the decimal range.
    """
    round_fn = F.bround if half_even else F.round
    exact = value.try_cast(EXACT_DECIMAL_TYPE)
    mean = F.when(
        F.count(exact) == F.count(value), F.try_divide(F.try_sum(exact), F.count(value))
    )
    return F.coalesce(
        round_fn(mean, digits).cast("double"), round_fn(F.avg(value), digits)
    )


def has_variation(value: Column) -> Column:
    """Check whether values differ. Merged partial variances of a constant may not be exactly 0."""
    return F.min(value) < F.max(value)


def sample_skewness(value: Column) -> Column:
    """Compute bias-corrected skewness; null for fewer than three values, else 0 if constant."""
    n = F.count(value).cast("double")
    corrected = F.skewness(value) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.when(has_variation(value), corrected).otherwise(0.0))


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson correlation over non-null pairs; null if either side is constant in them.

    Spark's ``corr`` raises a division error on a constant column in ANSI mode.
    """
    both_vary = has_variation(F.when(y.isNotNull(), x)) & has_variation(
        F.when(x.isNotNull(), y)
    )
    corr = F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    )
    clamped = F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
    return F.when(both_vary & ~F.isnan(corr), clamped)
