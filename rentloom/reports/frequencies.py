"""Label frequencies, top-N rankings and listing volume over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.numbers import all_digits
from rentloom.operators.frames import stack_rows, union_all, with_columns_evaluated_once
from rentloom.operators.ordering import number_rows, with_running_total, get_top_rows
from rentloom.reports.distributions import box_plot_stats

# A HyperLogLog sketch with 2^14 registers has a standard error below 1%.
HLL_LG_CONFIG_K = 14


def unpivot_labels(df: DataFrame, fields: Sequence[str], *keep_cols: str) -> DataFrame:
    """Unpivot text fields into ``field`` and ``label`` columns, dropping null labels."""
    pairs = stack_rows("field", {field: {"label": F.col(field)} for field in fields})
    return df.select(*keep_cols, pairs).dropna(subset="label")


def _with_rank(df: DataFrame, metric_col: str, rank_col: str) -> DataFrame:
    """Rank each field's labels by ``metric_col`` descending. Scales to high-cardinality fields."""
    keyed = df.withColumn("_negated", -F.col(metric_col))
    ranked = with_running_total(
        keyed, ["field"], ["_negated", "label"], F.lit(1), rank_col
    )
    return ranked.select(*df.columns, F.col(rank_col).cast("int"))


def count_labels(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows per field and label as ``listings``. Suitable for high-cardinality free text."""
    return (
        unpivot_labels(df, fields)
        .groupBy("field", "label")
        .agg(F.count("*").alias("listings"))
    )


def rank_labels_by_frequency(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each label's row count, share and frequency rank within its field."""
    ranked = _with_rank(count_labels(df, fields), "listings", "frequency_rank")
    # Safe to broadcast: the totals have one row per field.
    totals = F.broadcast(ranked.groupBy("field").agg(F.sum("listings").alias("total")))
    return ranked.join(totals, "field").selectExpr(
        "field", "label", "listings", "listings / total AS share", "frequency_rank"
    )


def price_box_plot_stats(listings: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute price box plot statistics per field and label, ranked by median price."""
    stats = box_plot_stats(
        unpivot_labels(listings, fields, "prix"), ["field", "label"], "prix"
    )
    ranked = _with_rank(stats, "median", "median_rank")
    return ranked.withColumnsRenamed(
        {"value_count": "listings", "median": "median_prix"}
    )


def most_frequent(df: DataFrame, field: str, limit: int) -> DataFrame:
    """Return a field's ``limit`` most frequent non-null values, smaller values first on ties."""
    counts = df.dropna(subset=field).groupBy(field).agg(F.count("*").alias("listings"))
    return get_top_rows(counts, [F.desc("listings"), field], limit)


def highest_prices(staged: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` staged rows by price, parsed from the digits in the price text."""
    parsed = with_columns_evaluated_once(
        staged, {"prix_digits": all_digits("prix").try_cast("bigint")}
    )
    candidates = parsed.dropna(subset="prix_digits").select(
        "id", "prix_digits", "titre", "prix", "ville", "lien"
    )
    return get_top_rows(candidates, [F.desc("prix_digits"), "id"], limit)


def scrape_throughput(listings: DataFrame) -> DataFrame:
    """Compute the scrape duration and listings per minute for each run."""
    runs = listings.groupBy("run_id").agg(
        F.count("*").alias("listings"),
        F.min("scraped_at").alias("started_at"),
        F.max("scraped_at").alias("ended_at"),
    )
    seconds = (
        (F.col("ended_at") - F.col("started_at")).cast("decimal(20, 6)").cast("double")
    )
    durations = runs.withColumn("duration_minutes", seconds / 60)
    return durations.withColumn(
        "listings_per_minute", F.try_divide("listings", "duration_minutes")
    )


def number_by_scrape_time(listings: DataFrame) -> DataFrame:
    """Assign global row numbers ordered by scrape time (nulls last), then by id."""
    order = [F.asc_nulls_last("scraped_at"), F.asc("id")]
    return number_rows(listings.select("id", "scraped_at"), order, "listing_num")


def distinct_links_by_period(staged: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct link counts per day, per month and overall.

    HyperLogLog sketches are built once at daily grain, then merged for monthly and overall counts.
    """
    # Hash the links first because the sketch ignores empty strings.
    link_hash = F.when(F.col("lien").isNotNull(), F.xxhash64("lien"))
    daily = staged.groupBy(F.col("loaded_at").cast("date").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count("lien").alias("with_lien"),
        F.hll_sketch_agg(link_hash, HLL_LG_CONFIG_K).alias("sketch"),
    )
    link_count = F.zeroifnull(F.sum("with_lien"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    aggregates = [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        link_count.alias("with_lien"),
        F.least(estimate, link_count).alias("distinct_liens"),
    ]
    day = F.col("day").cast("string")
    rollups = [
        daily.groupBy(day.alias("period")).agg(*aggregates),
        daily.groupBy(F.substring_index(day, "-", 2).alias("period")).agg(*aggregates),
        daily.select(F.lit("all").alias("period"), *aggregates),
    ]
    return union_all(rollups)
