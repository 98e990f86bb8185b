"""Shared validation helpers. A rule is a named condition; each rule set is counted in one pass."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rentloom.errors import ValidationError
from rentloom.functions.text import first_matching_label
from rentloom.operators.frames import alias_columns, stack_rows

KEY_COUNT_COLUMN = "row_count"
FILL_STATUS_THRESHOLDS = {"ok": 80, "low": 40}


def count_conditions(
    df: DataFrame,
    group_cols: Sequence[str],
    conditions: Mapping[str, Column],
    key: str | None = None,
    key_conditions: Mapping[str, Column] | None = None,
    least: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``row_count`` and the number of rows matching each condition, per group.

    If ``key`` is given, rows are pre-aggregated by key in the same scan. ``key_conditions`` can
    reference the key and its row count, ``KEY_COUNT_COLUMN``, and count all rows of matching keys.
    The result also includes the group minimum of each expression in ``least``.
    """
    agg_exprs = [
        F.count("*").alias(KEY_COUNT_COLUMN),
        *[F.count_if(c).alias(n) for n, c in conditions.items()],
    ]
    agg_exprs += [F.min(value).alias(name) for name, value in (least or {}).items()]
    if key is None:
        return df.groupBy(*group_cols).agg(*agg_exprs)
    sums = {name: F.sum(name) for name in (KEY_COUNT_COLUMN, *conditions)}
    sums |= {
        name: F.sum(F.when(condition, F.col(KEY_COUNT_COLUMN)))
        for name, condition in (key_conditions or {}).items()
    }
    totals = alias_columns({name: F.zeroifnull(total) for name, total in sums.items()})
    totals += [F.min(name).alias(name) for name in least or {}]
    return (
        df.groupBy(*group_cols, key).agg(*agg_exprs).groupBy(*group_cols).agg(*totals)
    )


def is_duplicate_key() -> Column:
    """Return a condition matching keys with more than one row, for use in ``key_conditions``."""
    return F.col(KEY_COUNT_COLUMN) > 1


def with_verdict(
    counts_df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add ``failed_rule``, the name of the first failing rule, and a ``passed`` flag."""
    results_df = counts_df.withColumn(
        "failed_rule", first_matching_label(failure_conditions)
    )
    return results_df.withColumn("passed", F.col("failed_rule").isNull())


def warning_count(count_cols: Iterable[str]) -> Column:
    """Return the number of ``count_cols`` with a value greater than zero."""
    return sum((F.col(name) > 0).cast("int") for name in count_cols)


def compute_fill_rates(
    counts_df: DataFrame, fields: Sequence[str], total_col: str
) -> DataFrame:
    """Unpivot per-field counts into rows of ``field``, ``filled``, ``fill_pct`` and ``status``."""
    other_cols = [name for name in counts_df.columns if name not in fields]
    unpivoted_df = counts_df.select(
        *other_cols, stack_rows("field", {f: {"filled": F.col(f)} for f in fields})
    )
    status_conditions = {
        status: F.col("fill_pct") >= pct
        for status, pct in FILL_STATUS_THRESHOLDS.items()
    }
    rates_df = unpivoted_df.withColumn(
        "fill_pct", F.expr(f"int(100 * filled div nullif({total_col}, 0))")
    )
    return rates_df.withColumn(
        "status", first_matching_label(status_conditions, "critical")
    )


def diff_columns(df: DataFrame, expected: Iterable[str]) -> tuple[list[str], list[str]]:
    """Return sorted lists of the missing and unexpected column names."""
    expected_cols = set(expected)
    actual_cols = set(df.columns)
    return sorted(expected_cols - actual_cols), sorted(actual_cols - expected_cols)


def require_columns(
    df: DataFrame,
    required: Iterable[str],
    error_cls: type[ValidationError] = ValidationError,
) -> None:
    """Raise ``error_cls`` if a required column is missing."""
    missing, _ = diff_columns(df, required)
    if missing:
        raise error_cls("required_columns", f"missing {', '.join(missing)}")


def build_validation_error(
    result: Row, error_cls: type[ValidationError]
) -> ValidationError:
    """Build an exception with the rule name and metrics of a failed validation result."""
    metrics = result.asDict()
    rule = metrics.pop("failed_rule")
    return error_cls(
        rule, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )


def require_passed(results_df: DataFrame, error_cls: type[ValidationError]) -> None:
    """Raise ``error_cls`` if any validation result has a failed rule."""
    first_failure = results_df.filter(F.col("failed_rule").isNotNull()).first()
    if first_failure:
        raise build_validation_error(first_failure, error_cls)
