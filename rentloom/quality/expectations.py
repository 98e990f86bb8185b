"""Non-blocking data quality expectations that tolerate a given fraction of failing rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.frames import stack_rows
from rentloom.quality import rules


@dataclass(frozen=True)
class RowExpectation:
    """A row-level check that ``passes`` is true for at least a fraction ``mostly`` of rows.

    Rows where ``passes`` is null are ignored. If ``key`` is set, the condition is evaluated per
    value of that column; see ``rules.count_conditions``.
    """

    name: str
    passes: Column
    mostly: float = 1.0
    key: str | None = None

    def conditions(self) -> dict[str, Column]:
        """Return the conditions to count in each batch."""
        return {
            f"{self.name}_passing": self.passes,
            f"{self.name}_failing": ~self.passes,
        }

    def result(self) -> dict[str, Column]:
        """Build the result columns from the condition counts."""
        pass_count = F.col(f"{self.name}_passing")
        fail_count = F.col(f"{self.name}_failing")
        threshold = (pass_count + fail_count) * F.lit(self.mostly).cast(
            "decimal(10, 9)"
        )
        return {
            "evaluated": pass_count + fail_count,
            "unexpected": fail_count,
            "success": pass_count >= threshold,
        }


@dataclass(frozen=True)
class BatchExpectation:
    """A batch-level check that ``holds`` is true and each ``somewhere`` condition matches a row.

    ``holds`` may reference the batch's ``row_count``.
    """

    name: str
    holds: Column
    somewhere: tuple[Column, ...] = ()
    key = None

    def conditions(self) -> dict[str, Column]:
        """Return the conditions to count in each batch."""
        return {
            f"{self.name}_{index}": condition
            for index, condition in enumerate(self.somewhere)
        }

    def result(self) -> dict[str, Column]:
        """Build the result columns from the condition counts."""
        success = self.holds
        for count_column in self.conditions():
            success &= F.col(count_column) > 0
        null_bigint = F.lit(None).cast("bigint")
        return {"evaluated": null_bigint, "unexpected": null_bigint, "success": success}


Expectation = RowExpectation | BatchExpectation


def expect_column(df: DataFrame, column: str) -> Expectation:
    """Expect the column to exist."""
    return BatchExpectation(f"exists_{column}", F.lit(column in df.columns))


def expect_type(df: DataFrame, column: str, *types: str) -> Expectation:
    """Expect the column to exist and have one of the given types."""
    return BatchExpectation(
        f"type_{column}", F.lit(dict(df.dtypes).get(column) in types)
    )


def expect_keys(name: str, column: str, keys: Iterable[str]) -> Expectation:
    """Expect each key to appear in the map column in at least one row."""
    return BatchExpectation(
        name, F.lit(True), tuple(F.map_contains_key(column, k) for k in keys)
    )


def expect_row_count_between(min_rows: int, max_rows: int) -> Expectation:
    """Expect the batch's row count to be within the inclusive bounds."""
    return BatchExpectation("row_count", F.col("row_count").between(min_rows, max_rows))


def expect_not_null(column: str, mostly: float = 1.0) -> Expectation:
    """Expect the column's values to be non-null."""
    return RowExpectation(f"not_null_{column}", F.col(column).isNotNull(), mostly)


def expect_in_set(
    column: str, values: Iterable[object], mostly: float = 1.0
) -> Expectation:
    """Expect non-null values to be in the given set."""
    return RowExpectation(f"set_{column}", F.col(column).isin(*values), mostly)


def between(
    column: str, min_value: float, max_value: float, mostly: float = 1.0
) -> Expectation:
    """Expect non-null values to be within the inclusive bounds."""
    return RowExpectation(
        f"range_{column}", F.col(column).between(min_value, max_value), mostly
    )


def expect_regex_match(column: str, pattern: str, mostly: float = 1.0) -> Expectation:
    """Expect non-null values to contain a match for the regular expression."""
    return RowExpectation(f"match_{column}", F.col(column).rlike(pattern), mostly)


def expect_unique(column: str, mostly: float = 1.0) -> Expectation:
    """Expect non-null values to be unique within their batch."""
    is_unique = F.when(F.col(column).isNotNull(), ~rules.is_duplicate_key())
    return RowExpectation(f"unique_{column}", is_unique, mostly, key=column)


def evaluate(
    df: DataFrame, group_by: Sequence[str], suite: Sequence[Expectation]
) -> DataFrame:
    """Evaluate an expectation suite in a single scan.

    Returns ``evaluated``, ``unexpected`` and ``success`` for each batch and ``expectation``.
    """
    keys = {expectation.key for expectation in suite if expectation.key}
    if len(keys) > 1:
        raise ValueError(
            f"a suite can test one column for uniqueness, not {sorted(keys)}"
        )
    row_conditions, key_conditions = {}, {}
    for expectation in suite:
        (key_conditions if expectation.key else row_conditions).update(
            expectation.conditions()
        )
    counts_df = rules.count_conditions(
        df, group_by, row_conditions, next(iter(keys), None), key_conditions
    )
    return counts_df.select(
        *group_by, stack_rows("expectation", {e.name: e.result() for e in suite})
    )


def summarise(results_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Summarise :func:`evaluate` results per batch: pass/fail counts and failed expectations."""
    is_failed = ~F.col("success")
    failed_names = F.sort_array(F.collect_list(F.when(is_failed, F.col("expectation"))))
    return results_df.groupBy(*group_by).agg(
        F.count("*").cast("int").alias("evaluated"),
        F.count_if("success").cast("int").alias("passed"),
        F.count_if(is_failed).cast("int").alias("failed"),
        F.bool_and("success").alias("success"),
        F.array_join(failed_names, ",").alias("failed_names"),
    )
