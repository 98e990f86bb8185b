"""Batch loads into staging, the clean store and the feature store, keyed by listing link."""

import logging
from collections.abc import Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rentloom.errors import ValidationError
from rentloom.functions.numbers import nan_to_null
from rentloom.operators.grouping import deduplicate_by_key
from rentloom.operators.upsert import BatchKeyFilter, generate_surrogate_id, upsert
from rentloom.quality.rules import require_columns
from rentloom.schemas import (
    FACT_KEYS,
    FEATURE_FIELDS,
    LISTING_SCHEMA,
    STAGED_FIELDS,
    TABLE_SCHEMAS,
)
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.bronze import with_text_fields
from rentloom.sources.store import Draft, Version
from rentloom.vocabulary import MONTHLY
from rentloom.warehouse.migrations import apply_schema_changes

log = logging.getLogger(__name__)

SortOrder = Sequence[Column | str]

LINK = "lien"
STAGING = "raw_annonces"

# Store metadata keys for the listings table
HIGHEST_IDS = "highest_ids"
LINKS_ARE_UNIQUE = "links_are_unique"
RUN_PATH = "run_path"

# Retried runs leave rows in staging whose ids are not in load time order.
STORED_ORDER = {STAGING: ("loaded_at",)}

# Compact a table's small files to the target size once their count reaches this threshold.
MAX_SMALL_FILES = 64
SMALL_FILE_BYTES = 16 << 20
GOOD_FILE_BYTES = 128 << 20


def upsert_table(
    draft: Draft,
    table: str,
    batch: DataFrame,
    order: SortOrder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert a batch into the draft's table, keeping the last row in ``order`` for each link.

    Writes the table with its current schema and returns all its rows with their ``outcome``.

    The first load merges the whole table, which may contain duplicate links. Later loads rewrite
    only the files containing a link from the batch, and shuffle only the affected rows.
    """
    existing_df = apply_schema_changes(draft.read(table), table).select(
        *TABLE_SCHEMAS[table]
    )
    new_id = generate_surrogate_id(highest_ids(draft, table)[existing_df.columns[0]])
    affected_df = existing_df
    passthrough_df = existing_df.limit(0)
    unaffected_paths = []
    if draft.notes.get(LINKS_ARE_UNIQUE) and draft.paths(table):
        key_filter = BatchKeyFilter(batch, LINK)
        affected_paths, unaffected_paths = _split_affected_files(
            draft, table, key_filter
        )
        rewrite_df = draft.read_paths(table, affected_paths)
        affected_df = key_filter.affected(rewrite_df)
        passthrough_df = key_filter.others(rewrite_df)

    merged_df = upsert(
        affected_df,
        batch,
        LINK,
        order,
        loaded_at=settings.now,
        new_id=new_id,
        stored_order=STORED_ORDER.get(table, ()),
    )
    kept_outcome = {"outcome": F.lit("kept")}
    rows = merged_df.unionByName(passthrough_df.withColumns(kept_outcome))
    id_observation = Observation()
    written_df = draft.replace(
        table, rows.observe(id_observation, *_max_id_aggregates(draft, table))
    )
    # The outcome applies to this load only, so exclude it from the table schema.
    draft.narrow(table)
    draft.keep(table, unaffected_paths + draft.paths(table))
    draft.notes[LINKS_ARE_UNIQUE] = True
    draft.notes[HIGHEST_IDS] = id_observation.get
    return written_df.unionByName(
        draft.read_paths(table, unaffected_paths).withColumns(kept_outcome)
    )


def _split_affected_files(
    draft: Draft, table: str, key_filter: BatchKeyFilter
) -> tuple[list[str], list[str]]:
    """Return the table's affected and unaffected file paths, found by scanning the link column.

    Small files are compacted first if there are at least ``MAX_SMALL_FILES`` of them.
    """
    sizes = _file_sizes(draft.read(table).select("_metadata"))
    small_files = {
        path: size for path, size in sizes.items() if size < SMALL_FILE_BYTES
    }
    if len(small_files) >= MAX_SMALL_FILES:
        rows = draft.read_paths(table, sorted(small_files))
        draft.keep(table, sorted(sizes.keys() - small_files.keys()))
        draft.append(
            table, rows.coalesce(ceil(sum(small_files.values()) / GOOD_FILE_BYTES))
        )
        sizes = _file_sizes(draft.read(table).select("_metadata"))
    affected_files = _file_sizes(
        key_filter.affected(draft.read(table).select(LINK, "_metadata"))
    )
    return sorted(affected_files), sorted(sizes.keys() - affected_files.keys())


def _file_sizes(rows: DataFrame) -> dict[str, int]:
    """Return the size in bytes of each source file of ``rows``, keyed by path."""
    files = (
        rows.select("_metadata.file_path", "_metadata.file_size").distinct().collect()
    )
    return {unquote(uri): size for uri, size in files}


def highest_ids(draft: Draft, table: str) -> dict[str, int]:
    """Return the high-water marks of the listings table's id and dimension key columns.

    The table is scanned once. After that, each load updates the values in the store metadata.
    """
    if HIGHEST_IDS not in draft.notes:
        _record_max_ids(draft, table, draft.read(table))
    return draft.notes[HIGHEST_IDS]


def _record_max_ids(draft: Draft, table: str, rows: DataFrame) -> None:
    draft.notes[HIGHEST_IDS] = (
        rows.select(_max_id_aggregates(draft, table)).first().asDict()
    )


def _max_id_aggregates(draft: Draft, table: str) -> list[Column]:
    """Build a max aggregate for each id column, bounded below by its recorded high-water mark."""
    id_column, *other_columns = TABLE_SCHEMAS[table]
    columns = [id_column, *set(other_columns) & set(FACT_KEYS)]
    max_ids = draft.notes.get(HIGHEST_IDS, {})
    return [
        F.greatest(F.max(name), F.lit(max_ids.get(name, 0))).alias(name)
        for name in columns
    ]


def stage_run(
    draft: Draft, batch: DataFrame, order: SortOrder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append a run's rows to staging, keeping the last row in ``order`` for each link.

    A run only reads its own rows, so rows from earlier runs need not be rewritten. Returns the
    written rows, including any extra batch columns, which are excluded from the table schema.
    """
    load_columns = {
        "id": generate_surrogate_id(highest_ids(draft, STAGING)["id"]),
        "loaded_at": settings.now,
    }
    written_df = draft.append(
        STAGING, deduplicate_by_key(batch, LINK, order).withColumns(load_columns)
    )
    draft.narrow(STAGING)
    draft.notes |= {LINKS_ARE_UNIQUE: False, RUN_PATH: draft.paths(STAGING)[-1]}
    _record_max_ids(draft, STAGING, written_df)
    return written_df


def read_staged_run(version: Version) -> DataFrame:
    """Read the rows of the latest :func:`stage_run`, regardless of later changes to staging."""
    return version.read_paths(STAGING, [version.notes[RUN_PATH]])


def load_staging(
    draft: Draft, batch: DataFrame, order: SortOrder, settings: Settings = DEFAULTS
) -> None:
    """Upsert rows into staging, leaving one row per link across all runs."""
    upsert_table(draft, STAGING, batch, order, settings)


def truncate_staging(draft: Draft) -> None:
    """Remove all rows from staging. Its ids identify silver rows, so they are never reused."""
    highest_ids(draft, STAGING)
    draft.keep(STAGING, [])


def to_staging_rows(records: DataFrame) -> DataFrame:
    """Expand ``record`` into the staging string columns and drop rows with an error.

    A missing price type key defaults to monthly: crawlers that predate it only saw monthly rents.
    """
    other_columns = [name for name in records.columns if name != "record"]
    price_type = F.when(F.map_contains_key("record", "prix_type"), F.col("prix_type"))
    rows = with_text_fields(records).withColumn(
        "prix_type", price_type.otherwise(MONTHLY)
    )
    return rows.filter(F.col("error").isNull()).select(*other_columns, *STAGED_FIELDS)


def load_clean(
    draft: Draft, batch: DataFrame, order: SortOrder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert cleaned listings into the clean store. Raises if a required column is missing."""
    require_columns(batch, LISTING_SCHEMA)
    return upsert_table(draft, "clean_annonces", batch, order, settings)


def load_features(
    draft: Draft, batch: DataFrame, order: SortOrder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert cleaned listings into the feature store.

    Raises if the batch is missing a required column, is empty or has no prices to train on.
    """
    require_columns(batch, FEATURE_FIELDS)
    row_count, priced_count = batch.select(
        F.count("*"), F.count(nan_to_null("prix"))
    ).first()
    if not row_count:
        raise ValidationError(
            "not_empty", "the batch for the feature store has no rows"
        )
    if not priced_count:
        raise ValidationError(
            "any_price", f"none of the batch's {row_count} rows has a price"
        )
    log.info(
        "feature store: %d of %d loaded rows have a price", priced_count, row_count
    )
    return upsert_table(draft, "feature_store", batch, order, settings)
