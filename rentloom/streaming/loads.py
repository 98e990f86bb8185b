"""Streaming loads for staging, clean listings, the star schema and the fetch queue.

Per-link state is never evicted by a watermark, because a listing can reappear at any time.
"""

from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentloom.cleaning.fields import to_typed_listings
from rentloom.concurrency import run_concurrently
from rentloom.harvest.links import is_rental_link
from rentloom.operators.membership import build_bloom_filter, probe_bloom_filter
from rentloom.quality.landed import validate_files
from rentloom.schemas import FACT_FIELDS, FACT_KEYS, LISTING_SCHEMA
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.bronze import explode_records, parse_files
from rentloom.sources.scratch import checkpoint, materialize
from rentloom.sources.store import Draft, Store, Version
from rentloom.streaming import sinks
from rentloom.streaming.sinks import KeyedTable
from rentloom.warehouse import star
from rentloom.warehouse.dimensions import DIMENSIONS
from rentloom.warehouse.loads import to_staging_rows

STAGED = KeyedTable("staged", "lien", ("file_path", "-seq"))
LISTINGS = KeyedTable("listings", "lien", ("loaded_at", "id"))
FACTS = KeyedTable("facts", "lien", ("snapshot_at", "row_id"))
FAILED_FILES = "failed_files"
DROPPED_ROWS = "dropped_rows"
QUEUE = "queue"


def stage_files(
    files_df: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Load valid landing files into ``STAGED``; log the rest and their failed rule in ``FAILED_FILES``."""

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        checkpointed_df = checkpoint(batch)
        failed_df = checkpointed_df.filter("NOT passed").drop("records")
        tasks = [
            partial(
                STAGED.upsert,
                draft,
                to_staging_rows(explode_records(checkpointed_df.filter("passed"))),
            ),
            partial(sinks.append_log, draft, FAILED_FILES, failed_df),
        ]
        run_concurrently(draft.spark, tasks)

    validated_df = validate_files(parse_files(files_df), settings, incremental=True)
    return sinks.start(validated_df, store, apply_batch, interval)


def clean_listings(
    staged_df: DataFrame,
    cities_df: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest valid row per link into ``LISTINGS``; count rejects in ``DROPPED_ROWS``.

    Median imputation and outlier trimming are skipped because they would depend on the batch.
    """

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        df = checkpoint(batch)
        is_valid = F.col("reason") == "kept"
        dropped_counts_df = (
            df.filter(~is_valid).groupBy("reason").agg(F.count("*").alias("row_count"))
        )
        audit_df = dropped_counts_df.withColumn(
            "batch", F.lit(draft.notes[sinks.BATCH]).cast("bigint")
        )
        tasks = [
            partial(LISTINGS.upsert, draft, df.filter(is_valid).drop("reason")),
            partial(sinks.append_log, draft, DROPPED_ROWS, audit_df),
        ]
        run_concurrently(draft.spark, tasks)

    reason = F.when(F.col("lien").isNull(), "no_link").otherwise(F.col("verdict"))
    typed_df = to_typed_listings(staged_df, cities_df, settings)
    validated_df = typed_df.select(
        "id", *LISTING_SCHEMA, "loaded_at", reason.alias("reason")
    ).drop("etage")
    return sinks.start(validated_df, store, apply_batch, interval)


def stream_into_star(
    snapshots_df: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream snapshots into the star schema; each batch commits dimensions and facts atomically."""

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        for dimension in DIMENSIONS:
            draft.declare(dimension.table)
        facts_df = star.load_dimensions(draft, checkpoint(batch), FACTS.order, settings)
        FACTS.upsert(
            draft, facts_df.select("row_id", "snapshot_at", *FACT_KEYS, *FACT_FIELDS)
        )

    return sinks.start(snapshots_df, store, apply_batch, interval)


def streamed_star(version: Version) -> star.Star:
    """Read the tables written by :func:`stream_into_star` for the star schema's views and checks."""
    dimension_dfs = {
        dimension.table: version.read(dimension.table) for dimension in DIMENSIONS
    }
    return {
        star.FACT_TABLE: FACTS.read(version).withColumn("id_annonce", F.col("row_id")),
        **dimension_dfs,
    }


def queue_new_links(
    anchors_df: DataFrame,
    history_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append rental links to ``QUEUE`` unless they are in the history or already queued.

    Spark's state store deduplicates links across batches, so the queue is never read. A Bloom filter
    of the history, built when the stream starts, identifies links that are definitely new. Only
    possible matches are checked against the history; batches without any skip that lookup.
    """

    @cache
    def get_bloom_filter() -> DataFrame:
        return materialize(build_bloom_filter(history_df, "lien"))

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        incoming_df = materialize(
            probe_bloom_filter(
                materialize(batch), "url", get_bloom_filter(), "maybe_known"
            )
        )
        candidates_df = incoming_df.filter("maybe_known")
        if not candidates_df.isEmpty():
            existing_df = history_df.select(F.col("lien").alias("url")).join(
                candidates_df, "url", "left_semi"
            )
            incoming_df = incoming_df.join(existing_df.distinct(), "url", "left_anti")
        sinks.append_log(draft, QUEUE, incoming_df.select("url"))

    # Unlike dropDuplicates, an aggregate combines hot keys (promoted links) before the shuffle.
    links_df = anchors_df.filter(is_rental_link(F.col("href"))).withColumn(
        "batch", F.current_timestamp()
    )
    links_by_url = links_df.groupBy(F.col("href").alias("url"))
    links_by_url = links_by_url.agg(
        F.min("batch").alias("first"), F.max("batch").alias("last")
    )
    new_links_df = links_by_url.filter("first = last").select("url")
    return sinks.start(new_links_df, store, apply_batch, interval, "update")
