"""Exploratory profiling of scraped records before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.numbers import all_digits, plain_number
from rentloom.functions.statistics import correlation, percentage, sample_skewness
from rentloom.functions.text import strip
from rentloom.operators.frames import unpivot_numeric_fields, labels
from rentloom.operators.quantiles import exact_quantiles, value_counts
from rentloom.reports.scopes import filter_scraped_properties
from rentloom.sources.scratch import checkpoint

MEDIAN_IMPUTED_FIELDS = ("surface", "nb_chambres", "nb_salles_bain")
MODE_IMPUTED_FIELDS = ("etage",)
ATTRIBUTE_FIELDS = (*MEDIAN_IMPUTED_FIELDS, *MODE_IMPUTED_FIELDS, "annee_construction")
NUMERIC_FIELDS = ("prix", *ATTRIBUTE_FIELDS)


def parse_numbers_strictly(records: DataFrame) -> DataFrame:
    """Strictly parse numeric fields from text to show how much is usable without cleaning."""
    return records.select(
        "lien",
        "ville",
        F.lower(strip("prix_type")).alias("prix_type"),
        all_digits("prix").cast("double").alias("prix"),
        *[plain_number(field).alias(field) for field in ATTRIBUTE_FIELDS],
    )


def extra_rows(df: DataFrame, key: str) -> DataFrame:
    """Count duplicate rows beyond the first per key, treating null as a single key value."""
    return df.select(
        (F.count("*") - F.count_distinct(F.struct(key))).alias("extra_rows")
    )


def _imputation_values(parsed: DataFrame) -> DataFrame:
    """Return at most one fill value per field: the median, or the mode for the floor number."""
    values = unpivot_numeric_fields(parsed, [], MEDIAN_IMPUTED_FIELDS)
    medians = exact_quantiles(values, ["field"], "value", {"fill_value": 0.5}).drop(
        "value_count"
    )
    counts = value_counts(
        unpivot_numeric_fields(parsed, [], MODE_IMPUTED_FIELDS), ["field"]
    )
    mode = F.min_by("value", F.struct(-F.col("weight"), "value"))
    return medians.unionByName(counts.groupBy("field").agg(mode.alias("fill_value")))


def profile_numeric_fields(parsed: DataFrame) -> DataFrame:
    """Profile nulls and skew per field, plus post-imputation mean, median and price correlation."""
    value = F.col("value")
    values = unpivot_numeric_fields(parsed, ["ville", "prix"], NUMERIC_FIELDS)
    fill_values = F.broadcast(checkpoint(_imputation_values(parsed)))
    null_count = F.count_if(value.isNull())
    raw_stats = values.groupBy("field").agg(
        null_count.alias("missing"),
        percentage(null_count, F.count("*")).alias("missing_pct"),
        sample_skewness(value).alias("skew"),
    )
    imputed = filter_scraped_properties(values).join(fill_values, "field", "left")
    imputed = imputed.withColumn("value", F.coalesce(value, "fill_value"))
    imputed_stats = imputed.groupBy("field").agg(
        F.avg(value).alias("mean_value"),
        correlation(value, F.col("prix")).alias("corr_prix"),
    )
    medians = exact_quantiles(imputed, ["field"], "value", {"median_value": 0.5})

    profile = labels(parsed.sparkSession, "field", NUMERIC_FIELDS)
    for stats in (raw_stats, fill_values, imputed_stats, medians):
        profile = profile.join(stats, "field", "left")
    return profile.select(
        "field",
        F.zeroifnull("missing").alias("missing"),
        *(
            "missing_pct",
            "skew",
            "fill_value",
            "mean_value",
            "median_value",
            "corr_prix",
        ),
    )
