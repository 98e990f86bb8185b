"""Schema migrations for stored tables."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.schemas import TABLE_SCHEMAS
from rentloom.sources.store import Store
from rentloom.vocabulary import MONTHLY, OTHER

log = logging.getLogger(__name__)

APPLIED_MIGRATIONS_KEY = "migrations"
RETIRED_COLUMNS = ("annee_construction", "age_bien")


@dataclass(frozen=True)
class AddColumn:
    """Migration that adds a column from the table's current schema if it is missing."""

    table: str
    column: str
    default: object = None

    @property
    def name(self) -> str:
        """The identifier recorded in the store once this migration is applied."""
        return f"{self.table}: add {self.column}"

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the column with its default value, unless it already exists."""
        if self.column in df.columns:
            return df
        data_type = TABLE_SCHEMAS[self.table][self.column]
        return df.withColumn(self.column, F.lit(self.default).cast(data_type))


@dataclass(frozen=True)
class DropColumn:
    """Migration that drops a retired column if it exists."""

    table: str
    column: str

    @property
    def name(self) -> str:
        """The identifier recorded in the store once this migration is applied."""
        return f"{self.table}: drop {self.column}"

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop the column if it exists."""
        return df.drop(self.column)


SchemaChange = AddColumn | DropColumn

SCHEMA_CHANGES: tuple[SchemaChange, ...] = (
    AddColumn("clean_annonces", "prix_type", MONTHLY),
    *[
        AddColumn("clean_annonces", column)
        for column in (
            "prix_par_m2",
            "categorie_prix",
            "region_label",
            "is_grande_ville",
        )
    ],
    AddColumn("dim_localisation", "quartier_known", False),
    AddColumn("dim_localisation", "region_label", OTHER),
    AddColumn("dim_localisation", "is_grande_ville", False),
    AddColumn("fact_annonce", "prix_type", MONTHLY),
    AddColumn("fact_annonce", "lien"),
    AddColumn("feature_store", "prix_type", MONTHLY),
    *[
        DropColumn(table, column)
        for table in (
            "raw_annonces",
            "clean_annonces",
            "dim_caracteristiques",
            "feature_store",
        )
        for column in RETIRED_COLUMNS
    ],
)


def apply_schema_changes(
    df: DataFrame, table: str, changes: Iterable[SchemaChange] = SCHEMA_CHANGES
) -> DataFrame:
    """Apply the schema changes for ``table`` to ``df`` in order."""
    for change in changes:
        if change.table == table:
            df = change.apply(df)
    return df


def migrate(
    store: Store, changes: Iterable[SchemaChange] = SCHEMA_CHANGES
) -> list[str]:
    """Apply the store's pending schema changes atomically and return their names.

    Only tables whose columns actually change are rewritten.
    """
    version = store.version()
    applied = version.notes.get(APPLIED_MIGRATIONS_KEY, [])
    pending = [
        c for c in changes if c.table in version.tables and c.name not in applied
    ]
    names = [change.name for change in pending]
    if pending:
        with store.transaction() as draft:
            for table in list(draft.tables):
                existing_df = draft.read(table)
                migrated_df = apply_schema_changes(existing_df, table, pending)
                if migrated_df.columns != existing_df.columns:
                    draft.replace(table, migrated_df)
            draft.notes[APPLIED_MIGRATIONS_KEY] = applied + names
        log.info("applied %d schema changes to %s", len(names), store.root)
    return names
