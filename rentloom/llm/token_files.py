"""Read and write a corpus as seekable Zstandard files of token ids, sorted by document id.

One task tokenises each id range and writes it as size-limited files in the
:mod:`rentloom.llm.seekable` format. Every task attempt uses unique file names, and readers only see
files listed in the folder's ``manifest`` table. Spark commits that table, so lost executors and
speculative tasks can leave orphan files behind, but never a corrupt or partially written corpus.

The folder may be any path or URI that both Spark and ``pyarrow.fs`` can access from every node.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentloom.llm.batches import (
    Batches,
    bounded_slices,
    chunks,
    map_batches,
    lengths_to_offsets,
)
from rentloom.llm.encoders import Encoder, worker_encoder
from rentloom.llm.rows import text_or_empty
from rentloom.llm.seekable import TokenFile, write_documents
from rentloom.sources import files

MANIFEST_SCHEMA = "part long, piece long, file string, n_documents long, n_tokens long, min_id long, max_id long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
CHUNK_BYTES = 4 << 20
TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenFormat:
    """Tokenizer, compression and file size settings for token files."""

    # Path to a JSON file for the tokenizers library. It only needs to exist on the driver.
    tokenizer_file: str
    end_id: int
    # Enable for tokenizers that split on whitespace and discard it; see WordEncoder.
    by_word: bool = False
    level: int = 3
    # Roll over to a new file after the document that reaches either limit. The document limit
    # bounds the seek table, which writers and readers hold in memory.
    tokens_per_file: int = 1 << 28
    documents_per_file: int = 1 << 20


def write_token_files(docs: DataFrame, folder: str, token_format: TokenFormat) -> None:
    """Write each row's tokens, followed by ``end_id``, to a folder with no existing manifest.

    A null or empty text produces only ``end_id``. Null ids sort first, and rows with duplicate ids
    are all kept, ordered by text hash. Other columns are not written, and an empty input produces
    no token files.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    definition = Path(token_format.tokenizer_file).read_text(encoding="utf-8")
    write_fn = partial(
        _write_part, folder, spark.sparkContext.broadcast(definition), token_format
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())
    keyed = texts.withColumn("digest", F.xxhash64("text"))
    ordered = keyed.repartitionByRange("doc_id", "digest").sortWithinPartitions(
        "doc_id", "digest"
    )
    map_batches(ordered, write_fn, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read tokenised documents, optionally filtered to ``doc_ids``, and verify their checksums.

    Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). Files whose id range contains no requested id are
    pruned, and only the frames of requested documents are read.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # An unpartitioned window is fine here: the manifest has only one small row per file.
    offset = F.sum("n_tokens").over(Window.orderBy("part", "piece")) - F.col("n_tokens")
    entries = manifest.withColumn("start", offset).repartition(max(manifest.count(), 1))
    wanted = None if doc_ids is None else np.array(doc_ids, np.int64)
    return map_batches(entries, partial(_read_parts, folder, wanted), DOCUMENTS_SCHEMA)


def _write_part(
    folder: str, definition: Broadcast, token_format: TokenFormat, batches: Batches
) -> Batches:
    text_chunks = chunks(batches, size=CHUNK_BYTES)
    first_chunk = next(text_chunks, None)
    if first_chunk is None:
        return
    encoder = worker_encoder(definition.value, token_format.by_word)
    byte_width = 2 if max(encoder.highest_id, token_format.end_id) < 1 << 16 else 4
    documents = _encoded(
        chain([first_chunk], text_chunks), encoder, token_format.end_id
    )

    partition_id = TaskContext.get().partitionId()
    filesystem, path = files.resolve_arrow_path(folder)
    filesystem.create_dir(path)
    for file_idx, first_doc in enumerate(documents):
        name = files.unique_name(f"tokens-{partition_id:06d}-{file_idx:05d}") + ".zst"
        file_docs = _take_until_file_full(chain([first_doc], documents), token_format)
        with filesystem.open_output_stream(
            f"{path}/{name}", None, buffer_size=CHUNK_BYTES
        ) as sink:
            doc_ids, n_tokens = write_documents(
                sink, file_docs, byte_width, token_format.level
            )
        id_range = pc.min_max(pa.array(doc_ids, pa.int64()))
        entry = {
            "part": partition_id,
            "piece": file_idx,
            "file": name,
            "n_documents": len(doc_ids),
        }
        entry |= {
            "n_tokens": n_tokens,
            "min_id": id_range["min"],
            "max_id": id_range["max"],
        }
        yield pa.RecordBatch.from_pylist([entry])


def _take_until_file_full(
    documents: Iterator[tuple], token_format: TokenFormat
) -> Iterator[tuple]:
    """Yield documents until a per-file limit is reached, leaving the rest in the iterator."""
    n_tokens = 0
    for n_docs, (doc_id, tokens) in enumerate(documents, 1):
        yield doc_id, tokens
        n_tokens += len(tokens)
        if (
            n_tokens >= token_format.tokens_per_file
            or n_docs >= token_format.documents_per_file
        ):
            return


def _encoded(text_chunks: Batches, encoder: Encoder, end_id: int) -> Iterator[tuple]:
    for chunk in text_chunks:
        encoded = encoder.encode(chunk["text"])
        ends = np.cumsum(encoded.value_lengths())
        tokens = np.insert(encoded.flatten().to_numpy().astype(np.uint32), ends, end_id)
        split_indices = ends[:-1] + np.arange(1, len(ends))
        yield from zip(
            chunk["doc_id"].to_pylist(), np.split(tokens, split_indices), strict=True
        )


def _read_parts(folder: str, wanted: np.ndarray | None, batches: Batches) -> Batches:
    filesystem, path = files.resolve_arrow_path(folder)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        if wanted is None or _may_contain_ids(entry, wanted):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as source:
                yield from _read_file(TokenFile(source), entry["start"], wanted)


def _may_contain_ids(entry: dict, wanted: np.ndarray) -> bool:
    min_id, max_id = entry["min_id"], entry["max_id"]
    return min_id is not None and bool(((min_id <= wanted) & (wanted <= max_id)).any())


def _read_file(file: TokenFile, base_offset: int, wanted: np.ndarray | None) -> Batches:
    token_offsets = base_offset + lengths_to_offsets(file.n_tokens)
    doc_indices = np.arange(len(file.doc_ids))
    if wanted is not None:
        doc_indices = np.flatnonzero(pc.is_in(file.doc_ids, pa.array(wanted)))
    for batch_slice in bounded_slices(file.n_tokens[doc_indices], TOKENS_PER_BATCH):
        batch_indices = doc_indices[batch_slice]
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids.take(batch_indices),
                "start": token_offsets[batch_indices],
                "n_tokens": file.n_tokens[batch_indices],
                "ids": [
                    tokens.astype("<u4").tobytes()
                    for tokens in file.read(batch_indices)
                ],
            }
        )
