"""Join crawl visits to fetched pages and report the status of every visit."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.concurrency import run_concurrently
from rentloom.functions.statistics import percentage
from rentloom.functions.text import first_matching_label
from rentloom.functions.times import iso_text
from rentloom.harvest.links import walk_crawls
from rentloom.harvest.pages import with_page_fields
from rentloom.operators.frames import alias_columns
from rentloom.operators.grouping import keep_last
from rentloom.quality import rules
from rentloom.schemas import SCRAPED_FIELDS
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.scratch import checkpoint
from rentloom.sources.tables import read_table
from rentloom.vocabulary import DAILY

VISIT_STATUSES = ("unfetched", "failed", "invalid", "kept")
FILL_RATES = {
    "quartier_pct": "quartier",
    "surface_pct": "surface",
    "rooms_pct": "nb_chambres",
    "baths_pct": "nb_salles_bain",
    "year_pct": "annee_construction",
}
MONITORED_FIELDS = ("prix", "ville", *FILL_RATES.values())


def read_saved_crawls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the result page anchors and fetched listing pages from ``data_dir``."""
    pages = read_table(spark, data_dir, "listing_pages", spread=True)
    return read_table(spark, data_dir, "crawl_links"), pages


def visit_pages(
    anchors: DataFrame,
    pages: DataFrame,
    history: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join each crawled link to its latest fetch in that crawl and assign a ``status``.

    Fields are extracted first so the shuffle moves a few short strings instead of full pages.
    A link occurs at most once per result page of its crawl, so the join has no hot key.
    """

    def get_latest_fetches() -> DataFrame:
        page_fields = with_page_fields(pages)
        return checkpoint(
            keep_last(page_fields, ["crawl_id", "url"], ["fetched_at", "fetch_id"])
        )

    tasks = [partial(walk_crawls, anchors, history, settings), get_latest_fetches]
    crawl_links, latest_fetches = run_concurrently(pages.sparkSession, tasks)
    status_conditions = {
        "known": F.col("known"),
        "unfetched": F.col("fetch_id").isNull(),
        "failed": F.col("fetch_error") != "",
        "invalid": (F.col("prix") == "") | (F.col("ville") == ""),
    }
    visits = crawl_links.join(latest_fetches, ["crawl_id", "url"], "left")
    return visits.withColumn("status", first_matching_label(status_conditions, "kept"))


def to_bronze_records(visits: DataFrame) -> DataFrame:
    """Convert successful visits with a price and a city to bronze records."""
    return visits.filter(F.col("status") == "kept").select(
        "crawl_id",
        "visit_no",
        *SCRAPED_FIELDS,
        F.col("url").alias("lien"),
        iso_text(F.col("fetched_at")).alias("scraped_at"),
    )


def fill_rates(records: DataFrame) -> DataFrame:
    """Compute fill rate and ``status`` per crawl and monitored field, and count ``daily`` rents."""
    filled = {field: F.col(field) != "" for field in MONITORED_FIELDS}
    counts = rules.count_conditions(
        records, ["crawl_id"], filled | {"daily": F.col("prix_type") == DAILY}
    )
    return rules.compute_fill_rates(counts, MONITORED_FIELDS, "row_count")


def field_summary(records: DataFrame) -> DataFrame:
    """Report each crawl's daily rent count and monitored fields with low or critical fill rates."""

    def list_fields(status: str) -> Column:
        has_status = F.col("status") == status
        names = [
            F.max(F.when(has_status & (F.col("field") == f), f))
            for f in MONITORED_FIELDS
        ]
        return F.concat_ws(",", *names).alias(f"{status}_fields")

    per_crawl = fill_rates(records).groupBy("crawl_id", "daily")
    return per_crawl.agg(list_fields("low"), list_fields("critical"))


def summarise_crawls(
    anchors: DataFrame, visits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the early-stop flag, visit counts and fill rates for each crawl in ``anchors``."""
    is_valid = F.col("status") == "kept"
    counts = {
        "visits": F.count_if(~F.col("known")),
        **{status: F.count_if(F.col("status") == status) for status in VISIT_STATUSES},
        "daily": F.count_if(is_valid & (F.col("prix_type") == DAILY)),
    }
    rates = {
        name: percentage(F.count_if(is_valid & (F.col(field) != "")), counts["kept"])
        for name, field in FILL_RATES.items()
    }
    stopped_early = F.count_if("in_last_streak") >= settings.stop_after_known
    # A placeholder row per anchor retains crawls that reached no links without affecting counts.
    all_crawls = visits.unionByName(
        anchors.select("crawl_id"), allowMissingColumns=True
    )
    return all_crawls.groupBy("crawl_id").agg(
        stopped_early.alias("stopped_early"),
        *alias_columns(counts),
        *alias_columns(rates),
    )
