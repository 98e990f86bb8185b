"""Shared DataFrame helpers for corpus operators: row keys, salted joins and training samples."""

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.grouping import keep_first
from rentloom.sources.scratch import materialize

# About 50 MB as a broadcast table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000
SHARES_PER_PARTITION = 4
MIN_ROWS_PER_SALT = 64
BUCKETS_PER_SHARE = 16

DRAWS = 1 << 48


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with '' and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def document_key() -> Column:
    """Build a sortable key that distinguishes documents even with null or duplicate IDs."""
    # Keep it nullable like a materialized key, or a join would cast it and lose its partitioning.
    text = F.col("text").cast("string")
    digest = F.when(text.isNotNull(), F.xxhash64(text))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    )


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions with the added ``columns``."""
    return docs.select(
        F.struct("*").alias("row"), *[c.alias(n) for n, c in columns.items()]
    )


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    fields = rows.schema["row"].dataType.names
    replaced = {name.lower() for name in result_cols}
    names = [
        *(None if name.lower() in replaced else name for name in fields),
        *result_cols,
    ]
    flat = rows.select("row.*", *result_cols).toDF(
        *[f"c{i}" for i in range(len(names))]
    )
    return flat.select(
        [F.col(f"c{i}").alias(name) for i, name in enumerate(names) if name]
    )


def select_rows(
    docs: DataFrame,
    input_cols: Sequence[str],
    selector: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows chosen by ``selector`` unchanged, exposing only ``input_cols`` by name."""
    aliases = [
        name if name in input_cols else f"_other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return selector(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Expects materialized, fixed-width rows."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting skewed keys.

    ``count_col`` in ``lookup`` holds each key's row count. A hot key, one that exceeds the target
    rows per salt, gets a proportional number of salts, and its rows are assigned one by hashing the
    ``spread`` columns. Only hot keys are broadcast, and they cannot outnumber the skew buckets.
    """
    lookup = materialize(lookup)
    rows_per_salt = _rows_per_salt(
        rows, lookup.select(F.sum(count_col)).first()[0] or 0
    )
    n_salts = F.ceil(F.col(count_col) / rows_per_salt)
    hot_keys = F.broadcast(
        lookup.filter(F.col(count_col) > rows_per_salt).select(
            key, n_salts.alias("salts")
        )
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(*spread), "salts"))
    salted = rows.join(hot_keys, key, "left").withColumn("salt", salt).drop("salts")
    replicated = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def salted_join_by_bucket_counts(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`salted_join` of materialized rows to a table without per-key counts.

    Rows are counted per hash bucket of ``keys``, which needs only a few counts per shuffle
    partition regardless of key cardinality. Whole buckets are salted, so the lookup table grows by
    at most an eighth. The join keys must have the same types on both sides.
    """
    bucket = F.pmod(
        F.xxhash64(*keys), F.lit(BUCKETS_PER_SHARE * _num_skew_buckets(rows))
    ).alias("bucket")
    buckets, counts = map(np.asarray, rows.groupBy(bucket).count().toArrow())
    n_salts = -(-counts // _rows_per_salt(rows, int(counts.sum())))
    hot_buckets = pa.table(
        {"bucket": buckets[n_salts > 1], "salts": n_salts[n_salts > 1]}
    )
    hot_buckets = F.broadcast(rows.sparkSession.createDataFrame(hot_buckets))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = (
            df.select("*", bucket)
            .join(hot_buckets, "bucket", "left")
            .fillna({"salts": 1})
        )
        return bucketed.withColumn("salt", salt).drop("bucket", "salts")

    salted = with_salt(rows, F.pmod(F.xxhash64(*spread), "salts"))
    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    return salted.join(replicated, [*keys, "salt"]).drop("salt")


def _num_skew_buckets(rows: DataFrame) -> int:
    return SHARES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _rows_per_salt(rows: DataFrame, total: int) -> int:
    return max(ceil(total / _num_skew_buckets(rows)), MIN_ROWS_PER_SALT)


def unambiguous_labels(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id`` in ``docs`` whose non-null labels are all 0 or all 1."""
    label = F.col("label").cast("int")
    doc_labels = labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("most")
    )
    doc_labels = doc_labels.filter("label = most AND label IN (0, 1)").drop("most")
    return doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")


def collect_sample(
    rows: DataFrame,
    candidates: DataFrame,
    max_rows: int,
    seed: int,
    max_bytes: int | None = None,
) -> pa.Table:
    """Collect one row for each of up to ``max_rows`` candidates, joined on ``doc_id``.

    Candidates are sampled in seeded hash order. ``max_bytes`` caps the total text size without
    truncating any text. Both limits are applied using hashes and sizes, before rows are collected.
    """
    sample_hash = F.pmod(
        F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed)), F.lit(DRAWS)
    )
    # Downsample first so that each task does not emit its own max_rows candidates.
    fraction = min(1.0, (1.2 * max_rows + 100) / max(candidates.count(), 1))
    downsampled = candidates.withColumn("draw", sample_hash).filter(
        F.col("draw") < fraction * DRAWS
    )
    selected = F.broadcast(downsampled.distinct().orderBy("draw").limit(max_rows))
    sample = keep_first(rows.join(selected, "doc_id"), ["draw"], rows.columns)
    if max_bytes is not None:
        size = F.octet_length("text")
        sample = materialize(sample.filter(size <= max_bytes))
        hashes, sizes = map(
            np.asarray, sample.select("draw", size).toArrow().sort_by("draw")
        )
        cutoff = hashes[np.cumsum(sizes) <= max_bytes].max(initial=-1)
        sample = sample.filter(F.col("draw") <= int(cutoff))
    return sample.toArrow().sort_by("draw")
