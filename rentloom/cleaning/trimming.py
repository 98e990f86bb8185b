"""Two-sided, quantile-based outlier trimming, applied to each field in sequence."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.text import or_default
from rentloom.operators.frames import unpivot_numeric_fields, stack_rows
from rentloom.operators.quantiles import exact_quantiles
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.scratch import checkpoint

TRIMMED_FIELDS = ("prix", "surface_m2")

CutoffFunction = Callable[[DataFrame, Sequence[str], str, Settings], DataFrame]


def exact_cutoffs(
    rows: DataFrame, by: Sequence[str], field: str, settings: Settings
) -> DataFrame:
    """Compute ``cut_low`` and ``cut_high`` for each group with enough values to trim."""
    probabilities = {"cut_low": settings.trim_low, "cut_high": settings.trim_high}
    return _filter_by_min_values(
        exact_quantiles(rows, by, field, probabilities), settings
    )


def estimated_cutoffs(
    rows: DataFrame, by: Sequence[str], field: str, settings: Settings
) -> DataFrame:
    """Approximate :func:`exact_cutoffs` using a quantile sketch with at most 0.01% rank error."""
    approx_quantiles = F.percentile_approx(
        field, [settings.trim_low, settings.trim_high], 10_000
    )
    cutoffs = rows.groupBy(*by).agg(
        F.count(field).alias("value_count"),
        approx_quantiles[0].alias("cut_low"),
        approx_quantiles[1].alias("cut_high"),
    )
    return _filter_by_min_values(cutoffs, settings)


def _filter_by_min_values(cutoffs: DataFrame, settings: Settings) -> DataFrame:
    return cutoffs.filter(F.col("value_count") >= settings.trim_min_values).drop(
        "value_count"
    )


def is_within_cutoffs(field: str, low: Column | float, high: Column | float) -> Column:
    """Check whether ``field`` is within the cutoffs. True if the value or both cutoffs are null."""
    return or_default(F.col(field).between(low, high), True)


def trim_outliers(
    rows: DataFrame,
    settings: Settings = DEFAULTS,
    cutoffs: CutoffFunction = exact_cutoffs,
    fields: Sequence[str] = TRIMMED_FIELDS,
) -> tuple[DataFrame, DataFrame]:
    """Trim outliers across the whole batch and return the remaining rows and a per-field report.

    Each field's cutoffs are computed from the rows left after trimming the preceding fields.
    """
    rows = checkpoint(rows)
    current_filter, report = F.lit(True), {}
    for field in fields:
        values = unpivot_numeric_fields(rows.filter(current_filter), [], [field])
        bounds = cutoffs(values, ["field"], "value", settings).first()
        low, high = (
            F.lit(bounds and bounds[name]).cast("double")
            for name in ("cut_low", "cut_high")
        )
        next_filter = current_filter & is_within_cutoffs(field, low, high)
        report[field] = {
            "value_count": F.count(F.when(current_filter, F.col(field))),
            "cut_low": low,
            "cut_high": high,
            "removed": F.count_if(current_filter & ~next_filter),
            "remaining": F.count_if(next_filter),
        }
        current_filter = next_filter
    return rows.filter(current_filter), rows.select(stack_rows("field", report))
