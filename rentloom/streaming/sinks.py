"""Sinks that commit micro-batches to a store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentloom.operators.frames import create_empty_df
from rentloom.operators.grouping import deduplicate_by_key
from rentloom.operators.upsert import BatchKeyFilter
from rentloom.sources import files
from rentloom.sources.store import Draft, Store, Version

BATCH = "batch"
MAX_PARTS = 32


def start(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[Draft, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch in one transaction, triggered every ``interval``.

    The checkpoint is kept in the store's directory so the two stay in sync. Without an interval, the
    call blocks until all available input is processed; the output tables then exist, even if empty.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        commit_once(store, batch, batch_id, apply_batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(commit)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=f"{store.root}/_stream")
    if not interval:
        query.awaitTermination()
        if not store.version().number:
            with store.transaction() as draft:
                draft.notes[BATCH] = -1
                apply_batch(draft, create_empty_df(store.spark, stream_df.schema))
    return query


def commit_once(
    store: Store,
    batch: DataFrame,
    batch_id: int,
    apply_batch: Callable[[Draft, DataFrame], None],
) -> None:
    """Commit a batch idempotently, skipping replays such as after a crash before checkpointing."""
    if store.version().notes.get(BATCH, -1) >= batch_id:
        # Spark must still evaluate the batch to update its state store.
        batch.write.format("noop").mode("append").save()
        return
    with store.transaction() as draft:
        draft.notes[BATCH] = batch_id
        apply_batch(draft, batch)


def append_log(draft: Draft, table: str, rows: DataFrame) -> None:
    """Append rows to a table, compacting recent parts as needed to limit their number."""
    draft.append(table, rows)
    _compact(draft, table, lambda df: df.hint("rebalance"))


def _compact(draft: Draft, table: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Compact a table's most recent parts once it has more than ``MAX_PARTS``.

    An older part is included only when the combined size of the newer parts reaches its own, so a
    large part is not rewritten until the table has doubled in size.
    """
    parts = draft.paths(table)
    if len(parts) <= MAX_PARTS:
        return
    sizes = [files.size(draft.spark, part) for part in parts]
    eligible_indices = [
        i for i in range(len(parts) - 1) if sizes[i] <= sum(sizes[i + 1 :])
    ]
    start_index = min(eligible_indices, default=len(parts) - 2)
    recent_df = draft.read_paths(table, parts[start_index:])
    draft.keep(table, parts[:start_index])
    draft.append(table, merge(recent_df))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of the latest row per key, ranked by the SQL expressions in ``order``.

    Rewriting a large table for every small batch is too expensive, so each batch is deduplicated
    and appended as a new part, and recent parts are periodically compacted. Reads merge only the
    keys that occur after the first part. Ordering comes from the data, so a late-arriving row
    never replaces a newer one. All rows with a null key are kept.
    """

    name: str
    key: str
    order: Sequence[str]

    def upsert(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Upsert rows into the table and return the deduplicated batch as written."""
        written_df = draft.append(self.name, self.winners(rows))
        _compact(draft, self.name, self.winners)
        return written_df

    def read(self, version: Version) -> DataFrame:
        """Read the table's merged rows as of ``version``."""
        parts = version.paths(self.name)
        if len(parts) <= 1:
            return version.read(self.name)
        base_df, recent_df = (
            version.read_paths(self.name, paths) for paths in (parts[:1], parts[1:])
        )
        key_filter = BatchKeyFilter(recent_df, self.key)
        return key_filter.others(base_df).union(
            self.winners(key_filter.affected(base_df).union(recent_df))
        )

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows, keeping the latest for each key."""
        return deduplicate_by_key(rows, self.key, [F.expr(expr) for expr in self.order])
