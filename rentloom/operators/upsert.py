"""Upsert a batch into a stored table by business key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.text import first_matching_label
from rentloom.operators.frames import replace_nan_with_null
from rentloom.operators.grouping import deduplicate_by_key

# A broadcast table with this many 64-bit hashes takes about 200 MB.
MAX_BROADCAST_KEYS = 4_000_000


def generate_surrogate_id(last_id: int) -> Column:
    """Generate surrogate ids above ``last_id``. Partitions use separate ranges, so ids have gaps."""
    return F.monotonically_increasing_id() + (last_id + 1)


def outcome(is_in_batch: Column, was_stored: Column) -> Column:
    """Label a row's upsert outcome as 'updated', 'inserted' or 'kept'."""
    return first_matching_label(
        {"updated": is_in_batch & was_stored, "inserted": is_in_batch}, "kept"
    )


class BatchKeyFilter:
    """Identifies the stored rows that a batch may affect, without a shuffle.

    The batch's key hashes are broadcast if they fit within the limit; otherwise all rows are
    treated as affected. A hash collision only sends an extra row through the merge.
    """

    def __init__(self, batch: DataFrame, key: str):
        self.are_few = batch.count() <= MAX_BROADCAST_KEYS
        self._hashes = F.broadcast(batch.select(F.xxhash64(key).alias("_batch_key")))
        self._match = F.col(key).isNotNull() & (F.xxhash64(key) == F.col("_batch_key"))

    def affected(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the batch."""
        return (
            stored_df.join(self._hashes, self._match, "left_semi")
            if self.are_few
            else stored_df
        )

    def others(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows not selected by :meth:`affected`."""
        if not self.are_few:
            return stored_df.limit(0)
        return stored_df.join(self._hashes, self._match, "left_anti")


def upsert(
    stored_df: DataFrame,
    batch: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    *,
    loaded_at: Column,
    new_id: Column,
    stored_order: Sequence[str] = (),
) -> DataFrame:
    """Merge a batch into ``stored_df``, whose first column must be its id, and add ``outcome``.

    For each key, the last batch row by ``order_by`` overwrites the stored values, preserving the id
    and setting ``loaded_at``. Stored rows are deduplicated to the last by ``stored_order``, then
    id. All rows with a null key are kept, and NaN is replaced with null. ``order_by`` must be
    unique across batch rows.
    """
    id_col, *value_cols = [name for name in stored_df.columns if name != "loaded_at"]
    incoming_df = batch.select(
        *value_cols, loaded_at.alias("loaded_at"), F.struct(*order_by).alias("_order")
    )
    combined_df = replace_nan_with_null(
        stored_df.unionByName(incoming_df, allowMissingColumns=True)
    )
    precedence = ["_order", *stored_order, id_col]
    merged_df = deduplicate_by_key(
        combined_df, key, precedence, _stored_id=F.max(id_col)
    )
    stored_id = F.col("_stored_id")
    return merged_df.withColumns(
        {
            id_col: F.coalesce(stored_id, new_id),
            "outcome": outcome(F.col("_order").isNotNull(), stored_id.isNotNull()),
        }
    ).select(*stored_df.columns, "outcome")
