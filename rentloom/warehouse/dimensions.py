"""Dimension definitions and upsert logic for the star schema."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.errors import IntegrityError
from rentloom.functions.listings import floor_key
from rentloom.functions.text import empty_to_null, has_text, or_default
from rentloom.functions.times import calendar_fields
from rentloom.operators.frames import null_safe_join, alias_columns
from rentloom.operators.grouping import keep_first
from rentloom.operators.upsert import generate_surrogate_id, outcome
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.store import Draft
from rentloom.vocabulary import OTHER
from rentloom.warehouse.dates import with_date_key
from rentloom.warehouse.loads import SortOrder, highest_ids
from rentloom.warehouse.migrations import apply_schema_changes

log = logging.getLogger(__name__)

FACT_TABLE = "fact_annonce"


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its surrogate key, natural key and attribute aggregates.

    ``attributes`` takes the batch's sort key and returns the aggregates for each member. If
    ``refreshed`` is set, existing members are overwritten with the new values (SCD type 1).
    """

    table: str
    id_column: str
    keys: tuple[str, ...]
    attributes: Callable[[Column], dict[str, Column]]
    refreshed: bool = False


def _location_attributes(order: Column) -> dict[str, Column]:
    region = F.max_by("region_label", order)
    return {
        "quartier_known": has_text("quartier"),
        "region_label": or_default(empty_to_null(region), OTHER),
        "is_grande_ville": or_default(F.max_by("is_grande_ville", order), False),
    }


LOCATION = Dimension(
    "dim_localisation",
    "id_localisation",
    ("ville", "quartier"),
    _location_attributes,
    refreshed=True,
)
FEATURES = Dimension(
    "dim_caracteristiques",
    "id_caracteristiques",
    ("nb_chambres", "nb_salles_bain", "etage"),
    lambda _: {},
)
DATE = Dimension(
    "dim_temps", "id_temps", ("date_jour",), lambda _: calendar_fields("date_jour")
)
DIMENSIONS = (LOCATION, FEATURES, DATE)


def with_natural_keys(listings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the natural keys of all three dimensions, normalized to their stored format."""
    return with_date_key(listings, settings).withColumns(
        {
            "ville": or_default("ville"),
            "quartier": or_default("quartier"),
            "nb_chambres": F.col("nb_chambres").try_cast("bigint"),
            "nb_salles_bain": F.col("nb_salles_bain").try_cast("bigint"),
            "etage": floor_key("etage"),
        }
    )


def upsert_dimension(
    draft: Draft, dimension: Dimension, keyed: DataFrame, order: SortOrder
) -> DataFrame:
    """Upsert a batch's members into the draft's dimension and validate its keys before commit.

    Returns all dimension rows with their ``outcome`` and the count of matching batch ``listings``.
    """
    existing_df = apply_schema_changes(draft.read(dimension.table), dimension.table)
    max_id = existing_df.select(F.max(dimension.id_column)).first()[0] or 0
    # Never reuse a missing member's id: its orphaned facts would join to the new member.
    max_id = max(max_id, max_referenced_keys(draft).get(dimension.id_column, 0))
    merged_df = draft.replace(
        dimension.table, _merge(dimension, existing_df, keyed, order, max_id)
    )
    draft.narrow(dimension.table)
    require_unique(dimension, merged_df)
    return merged_df


def deduplicate_members(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Deduplicate members by natural key, keeping the smallest id, which new facts reference."""
    return keep_first(members, dimension.keys, [dimension.id_column])


def max_referenced_keys(draft: Draft) -> dict[str, int]:
    """Return the highest surrogate key the fact table has ever referenced in each dimension."""
    return highest_ids(draft, FACT_TABLE) if FACT_TABLE in draft.tables else {}


def _merge(
    dimension: Dimension,
    existing_df: DataFrame,
    keyed: DataFrame,
    order: SortOrder,
    max_id: int,
) -> DataFrame:
    attributes = dimension.attributes(F.struct(*order))
    incoming_df = keyed.groupBy(*dimension.keys).agg(
        F.count("*").alias("listings"), *alias_columns(attributes)
    )
    join_condition = [
        F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in dimension.keys
    ]
    in_batch = F.col("listings").isNotNull()
    in_table = F.col(dimension.id_column).isNotNull()
    use_incoming = in_batch if dimension.refreshed else ~in_table
    merged_columns = {
        name: F.when(use_incoming, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}"))
        for name in (*dimension.keys, *attributes)
    }
    return (
        existing_df.alias("old")
        .join(incoming_df.alias("new"), join_condition, "full")
        .select(
            F.coalesce(dimension.id_column, generate_surrogate_id(max_id)).alias(
                dimension.id_column
            ),
            *alias_columns(merged_columns),
            outcome(in_batch, in_table).alias("outcome"),
            F.zeroifnull("listings").alias("listings"),
        )
    )


def require_unique(dimension: Dimension, merged_df: DataFrame) -> None:
    """Raise if a surrogate key is duplicated, or if an inserted member duplicates a natural key.

    Pre-existing duplicate natural keys only log a warning, since facts may reference either row.
    """
    natural_key = F.struct(*dimension.keys)
    is_existing = F.col("outcome") != "inserted"
    duplicate_ids, duplicate_keys, existing_duplicates = merged_df.select(
        F.count("*") - F.count_distinct(dimension.id_column),
        F.count("*") - F.count_distinct(natural_key),
        F.count_if(is_existing) - F.count_distinct(F.when(is_existing, natural_key)),
    ).first()
    if duplicate_ids or duplicate_keys > existing_duplicates:
        detail = f"{dimension.table} would repeat {duplicate_ids} ids and {duplicate_keys} natural keys"
        raise IntegrityError("unique_members", detail)
    if existing_duplicates:
        log.warning(
            "%s already repeats %d natural keys", dimension.table, existing_duplicates
        )


def with_surrogate_key(
    keyed: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Add the dimension's surrogate key to each listing. An unmatched listing fails the job."""
    lookup_df = members.groupBy(*dimension.keys).agg(
        F.min(dimension.id_column).alias("_id")
    )
    surrogate_key = F.coalesce(
        "_id", F.raise_error(f"a listing has no member in {dimension.table}")
    )
    joined_df = null_safe_join(keyed, lookup_df, dimension.keys, "left")
    return joined_df.withColumn(dimension.id_column, surrogate_key).drop("_id")
