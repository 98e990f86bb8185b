"""Identify a crawl's rental listing links and determine which ones to fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.text import contains_any, or_default
from rentloom.operators.grouping import salted_lookup
from rentloom.operators.ordering import rank_positions, with_running_total
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.scratch import materialize
from rentloom.vocabulary import PROPERTY_URL_WORDS

PAGE_KEY = ["crawl_id", "page_no"]


def is_rental_link(href: Column) -> Column:
    """Check whether a link is a rental listing. "location" alone could also match car rentals."""
    is_property_rental = href.contains("location") & contains_any(
        href, PROPERTY_URL_WORDS
    )
    return href.endswith(".htm") & (href.contains("louer") | is_property_rental)


def rental_links(anchors: DataFrame) -> DataFrame:
    """Deduplicate rental links per result page, returning each ``url`` and its ``first_pos``."""
    rentals = anchors.filter(is_rental_link(F.col("href"))).withColumnRenamed(
        "href", "url"
    )
    return rentals.groupBy(*PAGE_KEY, "url").agg(F.min("link_pos").alias("first_pos"))


def ordered_rental_links(anchors: DataFrame) -> DataFrame:
    """Return :func:`rental_links` with ``page_order``, the 1-based rank within each page."""
    ranked = rank_positions(rental_links(anchors), PAGE_KEY, "first_pos", "page_order")
    return ranked.withColumn("page_order", F.col("page_order").cast("int"))


def known_urls(history: DataFrame) -> DataFrame:
    """Return distinct URLs from the clean store (not staging, which is truncated after a run)."""
    return history.select(F.col("lien").alias("url")).dropna().distinct()


def walk_crawls(
    anchors: DataFrame, history: DataFrame | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the links each crawl reaches, with a ``known`` flag and a ``visit_no``.

    A crawl stops before its first page without rental links, or after ``stop_after_known``
    consecutive known links, since all later links are older. ``visit_no`` is a running count of
    new links, so consecutive known links share a value and both cutoffs can be found by
    aggregation. If ``history`` is None, every link is treated as new.
    """
    links = rental_links(anchors.filter(F.col("page_no") >= 1))
    if history is None:
        links = links.withColumn("known", F.lit(False))
    else:
        known_links = known_urls(history).withColumn("known", F.lit(True))
        links = salted_lookup(links, known_links, ["url"], PAGE_KEY).fillna(
            {"known": False}
        )
    is_new = (~F.col("known")).cast("int")
    visits = with_running_total(
        links, ["crawl_id"], ["page_no", "first_pos"], is_new, "visit_no"
    )

    cutoffs = _first_missing_page(visits).join(
        _first_streak_cutoff(visits, settings), "crawl_id", "left"
    )
    # Materialize the cutoffs so Spark can broadcast them if small, or else split a skewed crawl.
    visits = visits.join(materialize(cutoffs), "crawl_id", "left")
    within_streak_cutoff = or_default(F.col("visit_no") <= F.col("last_visit"), True)
    return visits.filter(
        (F.col("page_no") < F.col("missing_page")) & within_streak_cutoff
    ).select(
        "crawl_id",
        F.col("visit_no").cast("int"),
        "page_no",
        "url",
        "known",
        F.expr("known AND visit_no <=> last_visit").alias("in_last_streak"),
    )


def links_to_fetch(crawl_links: DataFrame) -> DataFrame:
    """Filter :func:`walk_crawls` output to the new links that must be fetched."""
    return crawl_links.filter(~F.col("known")).select(
        "crawl_id", "visit_no", "page_no", "url"
    )


def _first_missing_page(crawl_links: DataFrame) -> DataFrame:
    """Find each crawl's first missing page, which must be page 1 or follow an existing page."""
    page_no = F.col("page_no").cast("bigint")
    candidates = F.explode(F.array(F.lit(1), page_no, page_no + 1)).alias(
        "missing_page"
    )
    return (
        crawl_links.select(*PAGE_KEY)
        .distinct()
        .select(*PAGE_KEY, candidates)
        .groupBy("crawl_id", "missing_page")
        .agg(F.bool_or(F.col("missing_page") == page_no).alias("present"))
        .filter(~F.col("present"))
        .groupBy("crawl_id")
        .agg(F.min("missing_page").alias("missing_page"))
    )


def _first_streak_cutoff(crawl_links: DataFrame, settings: Settings) -> DataFrame:
    streaks = crawl_links.filter("known").groupBy("crawl_id", "visit_no").count()
    qualifying_streaks = streaks.filter(F.col("count") >= settings.stop_after_known)
    return qualifying_streaks.groupBy("crawl_id").agg(
        F.min("visit_no").alias("last_visit")
    )
