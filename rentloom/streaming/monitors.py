"""Streaming metrics, refreshed after every micro-batch."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentloom.errors import JobError
from rentloom.functions.listings import names_a_city
from rentloom.functions.statistics import reaches_pct
from rentloom.functions.text import has_text, or_default
from rentloom.functions.times import parse_time
from rentloom.quality.rules import count_conditions
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.store import Draft, Store
from rentloom.streaming import sinks
from rentloom.streaming.sinks import KeyedTable
from rentloom.vocabulary import SUSPECT_DAILY

log = logging.getLogger(__name__)

# A day's row count only increases, so the highest count identifies its latest metrics.
DAILY_QUALITY = KeyedTable("days", "scrape_day", ("row_count",))
LINK_VERSIONS = KeyedTable("link_versions", "lien", ("snapshot_at", "row_id"))
PRICE_COUNTS = "price_counts"
CITY_PRICES = "city_prices"

PRICE_POINT_SCHEMA = {"ville": "string", "prix_type": "string", "prix": "double"}
PRICE_DELTA_SCHEMA = {**PRICE_POINT_SCHEMA, "listings": "bigint"}
LINK_VERSION_SCHEMA = {
    "lien": "string",
    "snapshot_at": "timestamp_ntz",
    "row_id": "bigint",
    **PRICE_POINT_SCHEMA,
}
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def track_city_prices(
    snapshots_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``CITY_PRICES`` as re-scraped listings replace their earlier versions.

    Each batch is joined to the stored current version of each link to find superseded prices.
    The store also tracks the listing count per price, so even the minimum and maximum stay
    exact without re-aggregating unchanged listings.
    """
    tables = store.version().tables
    if PRICE_COUNTS in tables and LINK_VERSIONS.name not in tables:
        raise JobError(
            f"the store at {store.root} lacks {LINK_VERSIONS.name}; start in a new folder"
        )

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        draft.declare(PRICE_COUNTS, PRICE_DELTA_SCHEMA)
        draft.declare(LINK_VERSIONS.name, LINK_VERSION_SCHEMA)
        existing_df = draft.read(LINK_VERSIONS.name)
        deltas_df = _price_count_deltas(existing_df, LINK_VERSIONS.upsert(draft, batch))
        valid_deltas_df = deltas_df.dropna().filter(F.col("prix_type") != SUSPECT_DAILY)
        counts_df = (
            draft.read(PRICE_COUNTS)
            .unionByName(valid_deltas_df)
            .groupBy(*PRICE_POINT_SCHEMA)
            .agg(F.sum("listings").alias("listings"))
            .filter(F.col("listings") > 0)
        )
        draft.replace(
            CITY_PRICES, _aggregate_city_prices(draft.replace(PRICE_COUNTS, counts_df))
        )

    versions_df = snapshots_df.dropna(subset="lien").select(*LINK_VERSION_SCHEMA)
    return sinks.start(versions_df, store, apply_batch, interval)


def _price_count_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return count deltas for new or updated links: +1 at the new price, -1 at any previous one."""

    def to_deltas(versions_df: DataFrame, name: str, count_delta: int) -> DataFrame:
        delta = F.struct(
            *PRICE_POINT_SCHEMA, F.lit(count_delta).alias("listings")
        ).alias(name)
        return versions_df.select(
            "lien", F.struct(*LINK_VERSIONS.order).alias(f"{name}_order"), delta
        )

    current_df = LINK_VERSIONS.winners(
        existing_df.join(incoming_df, "lien", "left_semi")
    )
    joined_df = to_deltas(incoming_df, "new", 1).join(
        to_deltas(current_df, "old", -1), "lien", "left"
    )
    updates_df = joined_df.filter("old_order IS NULL OR new_order > old_order")
    return updates_df.select(F.inline(F.array("new", "old")))


def _aggregate_city_prices(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("ville", "prix_type").agg(
        F.sum("listings").alias("nb_annonces"),
        (F.sum(F.col("prix") * F.col("listings")) / F.sum("listings")).alias(
            "prix_moyen"
        ),
        F.min("prix").alias("prix_min"),
        F.max("prix").alias("prix_max"),
    )


def monitor_daily_quality(
    staged_df: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Track completeness per scrape day in ``DAILY_QUALITY``; alert on low price or city fill rates.

    The state is one row per day, so no watermark is needed and late rows are always counted.
    """
    event_time = F.col("_time")
    row_count = F.col("row_count")
    parsed_df = staged_df.withColumn("_time", parse_time("scraped_at"))
    conditions = {
        "with_prix": has_text("prix"),
        "with_surface": has_text("surface"),
        "with_ville": names_a_city("ville"),
        "late_rows": F.col("loaded_at") > event_time + F.expr(LATENESS_THRESHOLD),
    }
    day = or_default(event_time.cast("date").cast("string"), "unknown")
    counts_df = count_conditions(
        parsed_df.withColumn("scrape_day", day), ["scrape_day"], conditions
    )
    is_healthy = reaches_pct(
        F.least("with_prix", "with_ville"), row_count, settings.min_raw_fill_pct
    )

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        alert_count = DAILY_QUALITY.upsert(draft, batch).filter("alert").count()
        if alert_count:
            log.warning(
                "%d refreshed scrape days lack most prices or cities", alert_count
            )

    metrics_df = counts_df.withColumn("alert", ~is_healthy)
    return sinks.start(metrics_df, store, apply_batch, interval, "update")
