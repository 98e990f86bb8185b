"""Train/test splits, cross-validation folds and statistics computed on training data only."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.statistics import has_variation
from rentloom.operators.frames import null_safe_join
from rentloom.operators.ordering import number_rows
from rentloom.operators.quantiles import quantiles_of_counts, value_counts
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.scratch import checkpoint

TRAIN, TEST = "train", "test"


def split_name(settings: Settings = DEFAULTS) -> Column:
    """Assign 'test' or 'train' by hashing the id; deterministic across runs and task retries."""
    bucket = F.pmod(F.xxhash64("id", F.lit(settings.seed)), F.lit(100))
    return F.when(bucket < settings.test_pct, TEST).otherwise(TRAIN)


def with_split(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the :func:`split_name` column."""
    return df.withColumn("split_name", split_name(settings))


def part(df: DataFrame, name: str) -> DataFrame:
    """Return the rows in the named split."""
    return df.filter(F.col("split_name") == name)


def standardise(
    df: DataFrame, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Standardise features using the mean and population standard deviation of ``train_df``.

    Constant features are only centred.
    """

    def build_stats_expr(name: str) -> Column:
        scale = F.when(has_variation(F.col(name)), F.stddev_pop(name)).otherwise(1.0)
        return F.struct(F.avg(name), scale).alias(name)

    stats = (
        train_df.select(*[build_stats_expr(name) for name in features]).first().asDict()
    )
    scaled = {
        name: (F.col(name) - mean) / stddev for name, (mean, stddev) in stats.items()
    }
    return df.withColumns(scaled)


def with_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Add a 1-based ``fold`` column by contiguous id range; the first folds take the remainder."""
    numbered = number_rows(df, ["id"], "_number")
    fold_size, remainder = divmod(numbered.count(), n_folds)
    fold_ends = accumulate(fold_size + (fold < remainder) for fold in range(n_folds))
    fold = sum((F.col("_number") > end).cast("int") for end in fold_ends) + 1
    return numbered.withColumn("fold", fold).drop("_number")


def compute_training_counts(
    counts: DataFrame, group_cols: Sequence[str], n_folds: int
) -> DataFrame:
    """Convert per-fold value counts into each fold's training counts; fold 0 uses all rows."""
    other_folds = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(n_folds)), F.col("fold"))
    )
    return (
        counts.withColumn("fold", other_folds)
        .groupBy("fold", *group_cols, "value")
        .agg(F.sum("weight").alias("weight"))
    )


def compute_target_encodings(
    folds_df: DataFrame, key: str, label: str, n_folds: int
) -> DataFrame:
    """Compute the median training label per fold and non-null key, excluding held-out labels.

    Keys with no training rows fall back to the median of all the fold's training rows.
    """
    counts = checkpoint(value_counts(folds_df, ["fold", key], label))
    key_medians = quantiles_of_counts(
        compute_training_counts(counts, [key], n_folds), ["fold", key], {"own": 0.5}
    )
    fold_medians = quantiles_of_counts(
        compute_training_counts(counts, [], n_folds), ["fold"], {"overall": 0.5}
    )
    all_folds = F.explode(F.sequence(F.lit(0), F.lit(n_folds))).alias("fold")
    fold_key_pairs = counts.select(key).dropna().distinct().select(all_folds, key)
    # The overall medians have one row per fold, so they are safe to broadcast.
    return (
        null_safe_join(fold_key_pairs, key_medians, ["fold", key], "left")
        .join(F.broadcast(fold_medians.drop("value_count")), "fold", "left")
        .select(
            "fold",
            key,
            F.zeroifnull("value_count").alias("train_rows"),
            F.coalesce("own", "overall").alias("encoding"),
        )
    )
