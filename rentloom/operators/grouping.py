"""Skew-safe operators for deduplicating rows and joining group aggregates back to them.

Both use aggregations rather than windows: partial aggregation before the shuffle reduces a hot key
to one row per task. The join back uses a salted key. A group's aggregates are replicated only for
the salts present in its rows, so most groups need a single copy while a hot key is distributed
across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.frames import null_safe_join, alias_columns

SALT = "_salt"
SALTS_PER_PARTITION = 8
MAX_SALTS = 8_192
ID_BLOCK_BITS = 10


def sort_aggregate(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply ``groupBy(keys).agg(aggregates)``, tuned for sort-based aggregation.

    Sorting is fast when keys differ in their first eight bytes, but listing URLs share a prefix.
    A hash of the key is therefore used as the first grouping column.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    return hashed_df.groupBy("_hash", *keys).agg(*aggregates).drop("_hash")


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by``, with any named group aggregates.

    Null keys compare equal. ``order_by`` must break all ties for the result to be deterministic.
    """
    return _keep_one_per_key(
        df, keys, F.max_by(_payload(df, keys), F.struct(*order_by)), aggregates
    )


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Like :func:`keep_last`, but return the first row per key by ``order_by``."""
    return _keep_one_per_key(
        df, keys, F.min_by(_payload(df, keys), F.struct(*order_by)), aggregates
    )


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], **aggregates: Column
) -> DataFrame:
    """Like :func:`keep_last`, but keep all null-key rows, distinguishing them by ``order_by``."""
    keyed_df = df.withColumn("_apart", F.when(F.col(key).isNull(), F.struct(*order_by)))
    return keep_last(keyed_df, [key, "_apart"], order_by, **aggregates).drop("_apart")


def _payload(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in keys])


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    selected_row: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    aggregated_df = sort_aggregate(
        df, keys, selected_row.alias("_winner"), *alias_columns(aggregates)
    )
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return aggregated_df.select(*columns, *aggregates)


def id_block(row_id: str) -> Column:
    """Bucket adjacent ids together for salting, so that small groups need few salts."""
    return F.shiftright(row_id, ID_BLOCK_BITS)


def with_salt(
    rows: DataFrame, keys: Sequence[str], salt_by: Sequence[Column | str]
) -> DataFrame:
    """Add a salt column derived from ``salt_by``, so it is deterministic across task retries."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(
        F.xxhash64(*salt_by),
        F.lit(min(SALTS_PER_PARTITION * num_partitions, MAX_SALTS)),
    )
    return rows.withColumn(SALT, F.xxhash64(bucket, *keys))


def collect_salts() -> Column:
    """Return an aggregate that collects a group's distinct salts (at most ``MAX_SALTS``)."""
    return F.collect_set(SALT).alias(SALT)


def join_by_salt(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join :func:`with_salt` rows to one row per key containing :func:`collect_salts`."""
    replicated_df = groups.withColumn(SALT, F.explode(SALT))
    return null_safe_join(rows, replicated_df, [SALT, *keys], how).drop(SALT)


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
) -> DataFrame:
    """Left-join rows to a lookup table with unique keys that may be too large to broadcast."""
    rows = with_salt(rows, keys, salt_by)
    matched_df = sort_aggregate(rows, keys, collect_salts()).join(lookup_df, list(keys))
    return join_by_salt(rows, matched_df, keys, "left")


def find_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    **aggregates: Column,
) -> DataFrame:
    """Return rows with duplicate keys, adding a ``copies`` count and any named group aggregates.

    Null keys compare equal. With ``how="left"``, unique rows are also kept, with null aggregates.
    """
    rows = with_salt(rows, keys, [id_block(row_id)])
    groups = sort_aggregate(
        rows,
        keys,
        F.count("*").alias("copies"),
        *alias_columns(aggregates),
        collect_salts(),
    )
    return join_by_salt(rows, groups.filter(F.col("copies") > 1), keys, how)
