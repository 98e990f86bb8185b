"""Predefined queries over crawled links and fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.harvest import crawls, links, markup
from rentloom.harvest.pages import with_page_fields
from rentloom.operators.membership import build_bloom_filter, probe_bloom_filter
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.tables import read_table
from rentloom.sources.workspace import Workspace
from rentloom.vocabulary import ATTRIBUTE_LABELS


def _read_page_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    pages = read_table(spark, data_dir, "listing_pages", spread=True)
    return with_page_fields(pages).select("fetch_id", *fields)


def select_listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental listing links on each saved result page, ranked by position."""
    return links.ordered_rental_links(read_table(spark, data_dir, "crawl_links"))


def incremental_crawl_cut(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each crawl's new links, stopping at ``stop_after_known`` consecutive known links."""
    anchors = read_table(spark, data_dir, "crawl_links")
    history = read_table(spark, data_dir, "clean_annonces")
    return links.links_to_fetch(links.walk_crawls(anchors, history, settings))


def page_title_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, price type and price text from each fetched page."""
    return _read_page_fields(spark, data_dir, "titre", "prix_type", "prix")


def page_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the district and city from each fetched page."""
    return _read_page_fields(spark, data_dir, "quartier", "ville")


def page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract surface, rooms, bathrooms, floor and year from each page's attribute boxes."""
    return _read_page_fields(spark, data_dir, *ATTRIBUTE_LABELS)


def crawl_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the early-stop flag, visit counts by status and fill rates for each crawl."""
    anchors, pages = crawls.read_saved_crawls(spark, data_dir)
    history = read_table(spark, data_dir, "clean_annonces")
    visits = crawls.visit_pages(anchors, pages, history, settings)
    return crawls.summarise_crawls(anchors, visits, settings)


def html_element_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links and visible element text from saved raw HTML, in document order."""
    return markup.explode_elements(read_table(spark, data_dir, "pages", spread=True))


def approx_known_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check crawled links against a Bloom filter of known URLs (no false negatives).

    The filter is persisted in the ``known_links`` store, so later crawls need not scan the history.
    """
    store = Workspace(spark, root=out_dir).store("known_links")
    history = read_table(spark, data_dir, "clean_annonces")
    with store.transaction() as txn:
        bloom_filter = txn.replace("bloom_filter", build_bloom_filter(history, "lien"))
    anchors = read_table(spark, data_dir, "crawl_links").dropna(subset="href")
    crawl_count = F.count_distinct("crawl_id").alias("crawls")
    crawled_urls = anchors.groupBy(F.col("href").alias("url")).agg(crawl_count)
    return probe_bloom_filter(crawled_urls, "url", bloom_filter, "maybe_known")
