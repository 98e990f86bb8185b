"""Reconciliation of the star schema and the feature store against the upstream clean store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.text import empty_to_null, first_matching_label, or_default
from rentloom.operators.grouping import sort_aggregate
from rentloom.schemas import FEATURE_FIELDS
from rentloom.settings import DEFAULTS, Settings
from rentloom.vocabulary import MONTHLY
from rentloom.warehouse.dimensions import with_natural_keys
from rentloom.warehouse.migrations import apply_schema_changes
from rentloom.warehouse.star import Star, flatten

COMPARED_FIELDS = [
    field for field in FEATURE_FIELDS if field not in ("lien", "scraped_at")
]


def reconcile(
    clean_df: DataFrame,
    star: Star,
    features_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per ``store`` and link whose ``problem`` is 'missing', 'extra' or 'stale'.

    A stored row is stale if reloading the clean row would change it; ``differing`` lists the
    mismatched columns. Null links are ignored, and duplicate links use the row with the highest id.
    """
    expected_facts = with_natural_keys(clean_df, settings)
    expected_facts = expected_facts.withColumn(
        "prix_type", or_default("prix_type", MONTHLY)
    )
    actual_facts = flatten(star).withColumnRenamed("id_annonce", "id")
    actual_features = apply_schema_changes(features_df, "feature_store")
    return _compare(
        "star", expected_facts, actual_facts, [*COMPARED_FIELDS, "date_jour"]
    ).union(
        _compare(
            "feature_store", clean_df, actual_features, [*COMPARED_FIELDS, "scraped_at"]
        )
    )


def _compare(
    store: str, expected_df: DataFrame, actual_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare rows by link. One aggregation deduplicates and pairs them in a single shuffle."""
    expected_df, actual_df = (
        df.dropna(subset="lien").select("lien", F.struct("id", *columns).alias(side))
        for side, df in (("wanted", expected_df), ("held", actual_df))
    )
    combined_df = expected_df.unionByName(actual_df, allowMissingColumns=True)
    paired_df = sort_aggregate(
        combined_df,
        ["lien"],
        F.max("wanted").alias("wanted"),
        F.max("held").alias("held"),
    )

    expected, actual = F.col("wanted"), F.col("held")
    mismatches = [
        F.when(~expected[name].eqNullSafe(actual[name]), name)
        for name in sorted(columns)
    ]
    differing = F.when(
        expected.isNotNull() & actual.isNotNull(),
        empty_to_null(F.concat_ws(",", *mismatches)),
    )
    problems = {
        "missing": actual.isNull(),
        "extra": expected.isNull(),
        "stale": differing.isNotNull(),
    }
    return paired_df.select(
        F.lit(store).alias("store"),
        "lien",
        first_matching_label(problems).alias("problem"),
        differing.alias("differing"),
    ).dropna(subset="problem")
