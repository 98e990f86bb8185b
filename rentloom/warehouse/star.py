"""Loading, denormalization and referential integrity checks for the reporting star schema.

These joins use no broadcast hints. Spark broadcasts a dimension if its size on disk is small
enough, and otherwise shuffles both sides and splits skewed partitions.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.concurrency import run_concurrently
from rentloom.errors import IntegrityError
from rentloom.functions.text import or_default
from rentloom.operators.frames import (
    labels,
    stack_rows,
    union_all,
    add_missing_columns,
    replace_nan_with_null,
)
from rentloom.quality.rules import require_columns
from rentloom.schemas import LISTING_SCHEMA, STORE_TABLES
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.store import Draft, Version
from rentloom.sources.tables import read_table
from rentloom.vocabulary import MONTHLY
from rentloom.warehouse import dimensions
from rentloom.warehouse.dates import require_date_keys
from rentloom.warehouse.dimensions import DIMENSIONS, FACT_TABLE
from rentloom.warehouse.loads import SortOrder, upsert_table

STAR_TABLES = STORE_TABLES["star"]

Star = Mapping[str, DataFrame]


def read_star(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = STAR_TABLES
) -> Star:
    """Read the star schema tables from a data directory, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in tables}


def read_star_version(version: Version) -> Star:
    """Read the star schema tables from a single store version, keyed by table name."""
    return {table: replace_nan_with_null(version.read(table)) for table in STAR_TABLES}


def load_dimensions(
    draft: Draft, listings: DataFrame, order: SortOrder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert all three dimensions and return the listings with their surrogate keys."""
    conformed_df = add_missing_columns(listings, {"prix_type": "string"})
    require_columns(conformed_df, LISTING_SCHEMA)
    keyed_df = dimensions.with_natural_keys(conformed_df, settings)
    require_date_keys(keyed_df)
    # Record the high-water marks first so the three upserts do not each scan the fact table.
    dimensions.max_referenced_keys(draft)
    upserts = [
        partial(dimensions.upsert_dimension, draft, d, keyed_df, order)
        for d in DIMENSIONS
    ]
    run_concurrently(draft.spark, upserts)
    for dimension in DIMENSIONS:
        keyed_df = dimensions.with_surrogate_key(
            keyed_df, dimension, draft.read(dimension.table)
        )
    return keyed_df.withColumn("prix_type", or_default("prix_type", MONTHLY))


def load_star(
    draft: Draft, listings: DataFrame, order: SortOrder, settings: Settings = DEFAULTS
) -> None:
    """Upsert cleaned listings into the dimension and fact tables in the same transaction."""
    upsert_table(
        draft,
        FACT_TABLE,
        load_dimensions(draft, listings, order, settings),
        order,
        settings,
    )


def flatten(star: Star) -> DataFrame:
    """Left join the fact table to every dimension. Unmatched keys yield null dimension columns."""
    joined_df = star[FACT_TABLE]
    for dimension in DIMENSIONS:
        joined_df = joined_df.join(star[dimension.table], dimension.id_column, "left")
    return joined_df


def build_integrity_report(star: Star) -> DataFrame:
    """Count null foreign keys, orphaned facts and unused members for each dimension.

    The fact table is scanned once and aggregated by key, so only distinct keys are shuffled.
    """
    foreign_keys = stack_rows(
        "dimension", {d.table: {"key": F.col(d.id_column)} for d in DIMENSIONS}
    )
    sources = [
        labels(
            star[FACT_TABLE].sparkSession, "dimension", [d.table for d in DIMENSIONS]
        ),
        star[FACT_TABLE].select(foreign_keys, F.lit(1).alias("fact")),
        *[
            star[d.table].selectExpr(
                f"'{d.table}' dimension", f"{d.id_column} key", "1 member"
            )
            for d in DIMENSIONS
        ],
    ]
    key_counts = (
        union_all(sources)
        .groupBy("dimension", "key")
        .agg(F.count("fact").alias("facts"), F.count("member").alias("members"))
    )
    fact_count = F.col("facts")
    member_count = F.col("members")
    has_key = F.col("key").isNotNull()
    is_orphan = has_key & (member_count == 0)
    report = key_counts.groupBy("dimension").agg(
        F.sum(fact_count).alias("facts"),
        F.sum(F.when(~has_key, fact_count).otherwise(0)).alias("null_keys"),
        F.sum(F.when(is_orphan, fact_count).otherwise(0)).alias("orphans"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.sum(member_count).alias("members"),
        F.sum(F.when(fact_count == 0, member_count).otherwise(0)).alias(
            "unused_members"
        ),
    )
    return report.withColumn("passed", F.col("orphans") == 0)


def orphan_error(report: DataFrame) -> IntegrityError | None:
    """Return an error listing dimensions that failed :func:`build_integrity_report`, or None."""
    failed = report.filter(~F.col("passed")).collect()
    counts = ", ".join(
        sorted(f"{row.dimension} ({row.orphans} facts)" for row in failed)
    )
    return (
        IntegrityError("no_orphans", f"keys without a member in {counts}")
        if failed
        else None
    )


def require_integrity(star: Star) -> None:
    """Raise :class:`IntegrityError`, listing the affected dimensions, if any fact is orphaned."""
    if error := orphan_error(build_integrity_report(star)):
        raise error
