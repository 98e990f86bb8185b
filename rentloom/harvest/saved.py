"""Convert crawls saved as raw HTML into the harvest inputs: anchors and listing pages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentloom.functions.text import or_default
from rentloom.harvest import markup
from rentloom.harvest.links import PAGE_KEY, is_rental_link
from rentloom.operators.grouping import keep_first
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import read_table

# Maximum number of times the crawler tries to fetch a result page.
MAX_ATTEMPTS = 3


def read_html_crawls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Read the anchors and listing pages from the ``saved_pages`` table in ``data_dir``."""
    pages = read_table(spark, data_dir, "saved_pages", spread=True)
    return extract_result_anchors(pages, settings), listing_pages(pages)


def extract_result_anchors(
    pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract ``link_pos`` and ``href`` for every link on each result page, including hidden links.

    Uses the first successful fetch attempt that contains a rental link. A page with no such
    attempt yields one row with a null link, so its crawl still appears in reports.
    """

    def to_absolute_url(elem: Column) -> Column:
        is_relative = elem.href.startswith("/") & ~elem.href.startswith("//")
        return F.when(is_relative, F.concat(F.lit(settings.site), elem.href)).otherwise(
            elem.href
        )

    attempt_no = F.row_number().over(
        Window.partitionBy(PAGE_KEY).orderBy("fetched_at", "page_id")
    )
    html = F.when(or_default("fetch_error") == "", F.col("html")).alias("html")
    attempts = pages.dropna(subset="page_no").select(
        *PAGE_KEY, attempt_no.alias("attempt"), html
    )
    eligible_attempts = attempts.filter(F.col("attempt") <= MAX_ATTEMPTS)
    parsed = markup.parse_pages(eligible_attempts, resolve_links=False)

    hrefs = F.array_compact(F.transform("elements", to_absolute_url))
    candidates = parsed.withColumn(
        "hrefs", F.when(F.exists(hrefs, is_rental_link), hrefs)
    )
    candidates = candidates.select(*PAGE_KEY, "attempt", "hrefs")
    selected = keep_first(candidates, PAGE_KEY, [F.col("hrefs").isNull(), "attempt"])
    anchors = selected.select(
        *PAGE_KEY, F.posexplode_outer("hrefs").alias("link_pos", "href")
    )
    return materialize(anchors.withColumn("link_pos", F.col("link_pos") + 1))


def listing_pages(pages: DataFrame) -> DataFrame:
    """Parse each listing page fetch into ``elements``, which is null if the page has no ``h1``."""
    attempts = pages.filter(F.col("page_no").isNull()).drop("page_no")
    return markup.with_elements(attempts).withColumnRenamed("page_id", "fetch_id")
