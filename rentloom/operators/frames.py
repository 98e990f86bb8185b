"""DataFrame creation and reshaping helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentloom.functions.numbers import nan_to_null
from rentloom.schemas import TableSchema


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = {
        name: nan_to_null(name)
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    return df.withColumns(double_cols) if double_cols else df


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Allows predicate pushdown, unlike ``dropna``."""
    return df.where(reduce(and_, map(F.isnotnull, columns), F.lit(True)))


def add_missing_columns(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Add a typed null column for each schema column missing from ``df``."""
    missing_cols = {
        name: F.lit(None).cast(schema[name])
        for name in schema
        if name not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df


def labels(spark: SparkSession, name: str, values: Sequence[object]) -> DataFrame:
    """Create one row per value, so reports can include categories that have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame that Spark can read without starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the query planner recognises as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).where(F.lit(False))


def stack_rows(label_col: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Build a generator that emits one row per entry: its key as ``label_col``, then its columns."""
    structs = [
        F.struct(F.lit(name).alias(label_col), *alias_columns(row))
        for name, row in rows.items()
    ]
    return F.inline(F.array(*structs))


def unpivot_numeric_fields(
    df: DataFrame, id_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Unpivot numeric fields into ``field`` and ``value`` columns, retaining ``id_cols``."""
    values = {field: {"value": F.col(field).cast("double")} for field in fields}
    return df.select(*id_cols, stack_rows("field", values))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Spark inlines an expression into every downstream filter using it, unless it is in a generator.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*alias_columns(columns)))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on ``keys``, keeping one copy of each join key."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
