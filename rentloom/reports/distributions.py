"""Distribution statistics for numeric columns: profiles, histograms, box plots and hexbin plots.

These functions accept any DataFrame. Missing values must be null, not NaN.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.statistics import correlation, percentage, sample_skewness
from rentloom.operators.frames import unpivot_numeric_fields, labels, stack_rows
from rentloom.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    quantiles_of_counts,
    value_counts,
)
from rentloom.sources.scratch import checkpoint

IQR_MULTIPLIER = 1.5
MIN_VALUES_FOR_FENCES = 4


def describe(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return count, null percentage, mean, stddev, min, max, exact quartiles and skew per field."""
    values = unpivot_numeric_fields(df, [], fields)
    value = F.col("value")
    stats = values.groupBy("field").agg(
        percentage(F.count_if(value.isNull()), F.count("*")).alias("missing_pct"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_dev"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        sample_skewness(value).alias("skew"),
    )
    return (
        labels(df.sparkSession, "field", fields)
        .join(stats, "field", "left")
        .join(exact_quantiles(values, ["field"], "value", QUARTILES), "field", "left")
        .select(
            "field",
            F.zeroifnull("value_count").alias("value_count"),
            *("missing_pct", "mean_value", "std_dev", "min_value", "q1"),
            F.col("median").alias("median_value"),
            *("q3", "max_value", "skew"),
        )
    )


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram per field with the given bin count, including empty bins."""
    values = unpivot_numeric_fields(df, [], list(bins)).dropna(subset="value")
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds = values.groupBy("field").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
        F.coalesce(
            *[F.when(F.col("field") == field, bins[field]) for field in bins]
        ).alias("bins"),
    )
    low = F.col("low")
    num_bins = F.col("bins")
    span = F.col("high") - F.col("low")
    bin_no = F.least(
        F.floor(F.try_divide(num_bins * (F.col("value") - low), span)) + 1, num_bins
    )
    # Safe to broadcast: the bounds have one row per field.
    binned = values.join(F.broadcast(bounds), "field").withColumn(
        "bin_no", bin_no.cast("int")
    )
    bin_low = low + (F.col("bin_no") - 1) * span / num_bins
    return (
        bounds.withColumn("bin_no", F.explode(F.sequence(F.lit(1), num_bins)))
        .join(binned.groupBy("field", "bin_no").count(), ["field", "bin_no"], "left")
        .select(
            "field",
            "bin_no",
            bin_low.alias("bin_low"),
            (bin_low + span / num_bins).alias("bin_high"),
            F.zeroifnull("count").alias("listings"),
        )
    )


def hexagonal_density(df: DataFrame, x: str, y: str, grid_size: int = 40) -> DataFrame:
    """Count rows per hexagonal bin of ``x`` against ``y``. Both columns must be non-null.

    Cell centres form two interleaved grids; each row is assigned to the nearer of two candidates.
    ``cell_x`` and ``cell_y`` are in half steps; ``centre_x`` and ``centre_y`` are in data units.
    """
    num_bins = {x: grid_size, y: int(grid_size / math.sqrt(3))}
    bound_exprs = [F.struct(F.min(axis), F.max(axis)).alias(axis) for axis in num_bins]
    bounds = df.select(bound_exprs).first()
    low = {axis: F.lit(bounds[axis][0]).cast("double") for axis in num_bins}
    span = {axis: F.lit(bounds[axis][1]) - low[axis] for axis in num_bins}
    scaled_x, scaled_y = (
        F.zeroifnull(
            F.try_divide(num_bins[axis] * (F.col(axis) - low[axis]), span[axis])
        )
        for axis in num_bins
    )

    def squared_distance(centre_x: Column, centre_y: Column) -> Column:
        dx, dy = scaled_x - centre_x, scaled_y - centre_y
        return dx * dx + 3 * (dy * dy)

    base_centre = F.rint(scaled_x), F.rint(scaled_y)
    offset_centre = F.floor(scaled_x) + 0.5, F.floor(scaled_y) + 0.5
    is_base_nearer = squared_distance(*base_centre) < squared_distance(*offset_centre)
    centre = [
        F.when(is_base_nearer, a).otherwise(b)
        for a, b in zip(base_centre, offset_centre)
    ]
    cell_x, cell_y = ((2 * coordinate).cast("int") for coordinate in centre)
    cells = df.select(cell_x.alias("cell_x"), cell_y.alias("cell_y"))
    return cells.groupBy("cell_x", "cell_y").agg(
        (low[x] + F.col("cell_x") / 2 * span[x] / num_bins[x]).alias("centre_x"),
        (low[y] + F.col("cell_y") / 2 * span[y] / num_bins[y]).alias("centre_y"),
        F.count("*").alias("listings"),
    )


def correlations(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the lower triangle of the correlation matrix, excluding nulls pairwise."""
    cells = list(combinations(fields, 2))
    doubles = {field: F.col(field).cast("double") for field in fields}
    pairs = F.array(
        *[F.struct(doubles[a].alias("x"), doubles[b].alias("y")) for a, b in cells]
    )
    x, y = F.col("pair.x"), F.col("pair.y")
    pair_stats = (
        df.select(F.posexplode(pairs).alias("cell", "pair"))
        .groupBy("cell")
        .agg(
            F.regr_count(y, x).alias("pair_count"),
            correlation(x, y).alias("correlation"),
        )
    )
    x_fields, y_fields = (F.lit(list(names)) for names in zip(*cells))
    return (
        labels(df.sparkSession, "cell", range(len(cells)))
        .join(pair_stats, "cell", "left")
        .select(
            F.get(y_fields, "cell").alias("feature_a"),
            F.get(x_fields, "cell").alias("feature_b"),
            F.zeroifnull("pair_count").alias("pair_count"),
            "correlation",
        )
    )


def _with_fences(quartiles: DataFrame) -> DataFrame:
    iqr_margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = {
        "fence_low": F.col("q1") - iqr_margin,
        "fence_high": F.col("q3") + iqr_margin,
    }
    return quartiles.withColumns(fences)


def _is_outlier() -> Column:
    return ~F.col("value").between(F.col("fence_low"), F.col("fence_high"))


def box_plot_stats(df: DataFrame, group_cols: Sequence[str], field: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of ``field`` for each group."""
    counts = checkpoint(value_counts(df, group_cols, field))
    value = F.col("value")
    fences = _with_fences(quantiles_of_counts(counts, group_cols, QUARTILES))
    min_inlier = F.min(F.when(value >= F.col("fence_low"), value))
    max_inlier = F.max(F.when(value <= F.col("fence_high"), value))
    return (
        counts.join(fences, list(group_cols))
        .groupBy(*group_cols, "value_count", *QUARTILES)
        .agg(
            F.least(min_inlier, "q1").alias("whisker_low"),
            F.greatest(max_inlier, "q3").alias("whisker_high"),
            F.sum(F.when(_is_outlier(), F.col("weight")).otherwise(0)).alias(
                "outliers"
            ),
        )
    )


def outlier_fences(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute quartiles and Tukey fences (1.5 * IQR) for each field with enough values."""
    values = unpivot_numeric_fields(df, [], fields)
    quartiles = exact_quantiles(values, ["field"], "value", {"q1": 0.25, "q3": 0.75})
    return checkpoint(
        _with_fences(quartiles.filter(F.col("value_count") >= MIN_VALUES_FOR_FENCES))
    )


def find_outlier_rows(
    df: DataFrame, fields: Sequence[str], fences: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return each value outside its field's fences, with ``keep_cols`` from the source row."""
    # Safe to broadcast: the fences have one row per field.
    joined = unpivot_numeric_fields(df, keep_cols, fields).join(
        F.broadcast(fences), "field"
    )
    return joined.filter(_is_outlier()).select(*keep_cols, "field", "value")


def outlier_audit(df: DataFrame, fences: DataFrame, outliers: DataFrame) -> DataFrame:
    """Add each field's outlier count, and its percentage of all rows in ``df``, to ``fences``."""
    joined = fences.join(outliers.groupBy("field").count(), "field", "left")
    outlier_count = F.zeroifnull("count")
    total_rows = df.select(F.count("*")).scalar()
    metrics = {
        "outliers": outlier_count,
        "outlier_pct": percentage(outlier_count, total_rows),
    }
    return joined.withColumns(metrics).drop("count")


def missing_patterns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows for each combination of null fields."""
    patterns = df.groupBy(
        *[F.col(field).isNull().alias(field) for field in fields]
    ).count()
    return patterns.select(
        F.concat_ws(",", *[F.when(F.col(name), name) for name in fields]).alias(
            "missing_fields"
        ),
        sum(F.col(field).cast("int") for field in fields).alias("missing_count"),
        F.col("count").alias("row_count"),
        percentage("count", df.select(F.count("*")).scalar()).alias("share_pct"),
    )


def missing_shares(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for every column, regardless of type."""
    null_counts = {field: F.count_if(F.col(field).isNull()) for field in df.columns}
    rows = {
        field: {"missing": count, "missing_pct": percentage(count, F.count("*"))}
        for field, count in null_counts.items()
    }
    return df.select(stack_rows("field", rows))
