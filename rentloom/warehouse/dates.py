"""Date key derivation and validation. A single unparseable date rejects the whole batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.errors import ValidationError
from rentloom.functions.times import parse_time
from rentloom.operators.frames import union_all, with_columns_evaluated_once
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.scratch import materialize

RUN_KEYS = ["run_id"]


def _has_string_timestamps(df: DataFrame) -> bool:
    return dict(df.dtypes)["scraped_at"] == "string"


def with_date_key(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``date_jour`` from ``scraped_at`` (``settings.now`` if null). Unparseable values yield null."""
    scraped_at = F.col("scraped_at")
    if not _has_string_timestamps(df):
        return df.withColumn(
            "date_jour", F.coalesce(scraped_at, settings.now).cast("date")
        )
    timestamp = F.when(scraped_at.isNull(), settings.now).otherwise(
        parse_time(scraped_at)
    )
    return with_columns_evaluated_once(df, {"date_jour": timestamp.cast("date")})


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows from :func:`with_date_key` that have a null date key."""
    return df.filter(F.col("date_jour").isNull())


def require_date_keys(df: DataFrame) -> None:
    """Raise if any date key is null. Typed timestamps cannot fail parsing, so they skip the scan."""
    if _has_string_timestamps(df):
        row_count, valid_count = df.select(F.count("*"), F.count("date_jour")).first()
        if valid_count < row_count:
            raise ValidationError(
                "readable_dates",
                f"rejected {row_count - valid_count} of {row_count} rows",
            )


def filter_accepted_runs(df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Keep only rows from runs with no rejected rows.

    The failed run IDs are materialized first so Spark can broadcast them if they are few. Otherwise
    it shuffles both sides, which lets it split the skewed partition of a large run.
    """
    return df.join(
        materialize(rejected_df.select(RUN_KEYS).distinct()), RUN_KEYS, "left_anti"
    )


def summarize_run_outcomes(
    df: DataFrame, rejected_df: DataFrame, written_df: DataFrame
) -> DataFrame:
    """Summarize each run with counts of input, rejected and written rows, and distinct dates written."""
    rejected_ids_df = rejected_df.select(*RUN_KEYS, F.col("id").alias("rejected_id"))
    events_df = union_all(
        [
            df.select(*RUN_KEYS, "id"),
            rejected_ids_df,
            written_df.select(*RUN_KEYS, "date_jour"),
        ]
    )
    return events_df.groupBy(RUN_KEYS).agg(
        F.count("id").alias("row_count"),
        F.count("rejected_id").alias("rejected"),
        F.min("rejected_id").alias("first_rejected_id"),
        (F.count("rejected_id") == 0).alias("committed"),
        F.count("date_jour").alias("rows_written"),
        F.count_distinct("date_jour").alias("dates_written"),
    )
