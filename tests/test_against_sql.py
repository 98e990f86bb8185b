"""Compare queries with their DuckDB reference SQL on the sample tables plus edge-case rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentloom.schemas import TABLE_SCHEMAS
from rentloom.warehouse import sql as warehouse_sql
from tests.comparing import (
    QUERIES,
    assert_same_rows,
    plan_of,
    run_sql,
    get_reference_sql,
)
from tests.odd_rows import EDGE_CASE_ROWS

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def odd_data(sample_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for table in TABLE_SCHEMAS:
        sample = pq.read_table(Path(sample_data) / f"{table}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS.get(table, []), sample.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def stored_frames(spark, monkeypatch) -> list:
    """Capture every written or checkpointed DataFrame, since the final plan omits its lineage."""
    captured_dfs = []
    dataframe_cls = type(spark.range(0))

    def spy_on(method):
        def wrapper(df, *args):
            captured_dfs.append(df)
            return method(df, *args)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(spy_on(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_on(dataframe_cls.checkpoint))
    return captured_dfs


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, odd_data, stored_frames, name):
    result_df = QUERIES[name](spark, odd_data)
    assert_same_rows(result_df, run_sql(get_reference_sql(name), odd_data))
    plans = "".join(map(plan_of, [*stored_frames, result_df]))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


@pytest.mark.parametrize(
    ("name", "id_column", "is_new", "statement"),
    [
        (
            "dim_location_upsert",
            "id_localisation",
            "outcome = 'inserted'",
            "LOCATION_MEMBERS",
        ),
        ("dim_features_upsert", "id_caracteristiques", "is_new", "FEATURE_MEMBERS"),
        ("dim_date_upsert", "id_temps", "is_new", "DATE_MEMBERS"),
    ],
)
def test_dimension_matches_reference_sql_ignoring_new_surrogate_keys(
    spark, odd_data, name, id_column, is_new, statement
):
    dim_df = QUERIES[name](spark, odd_data)
    assert dim_df.select(id_column).dropna().distinct().count() == dim_df.count()
    masked_df = dim_df.withColumn(id_column, F.when(~F.expr(is_new), F.col(id_column)))
    assert_same_rows(masked_df, run_sql(getattr(warehouse_sql, statement), odd_data))
