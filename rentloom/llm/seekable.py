"""Token file I/O in the Zstandard seekable format, with one independent frame per document.

    document frames   one per document: its token IDs, little-endian, two or four bytes wide
    index frame       skippable: width (u8), count (u32), IDs (i64 each), ID null flags (u8 each),
                      and a checksum of the preceding fields (u32)
    seek table        skippable: per frame its size, its decompressed size and the low 32 bits of
                      its content's XXH64 (u32 each); then frames (u32), flags (u8), magic (u32)

Any Zstandard tool can decompress a file into a plain stream of token IDs. A format-aware reader
loads the seek table from the end of the file and decompresses only the requested documents.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from rentloom.errors import JobError
from rentloom.llm.batches import lengths_to_offsets

# The magic numbers and the checksum flag of the seekable format.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

FRAME_HEADER = struct.Struct("<II")
INDEX_HEADER = struct.Struct("<BI")
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")


class CorruptFileError(JobError):
    """Raised when a token file is truncated, malformed or fails checksum validation."""


def write_documents(
    sink: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    width: int,
    level: int,
) -> tuple[list[int | None], int]:
    """Write (doc_id, tokens) pairs as a complete file. Return the IDs and the total token count."""
    compressor = zstandard.ZstdCompressor(level)
    entries, doc_ids, n_tokens = bytearray(), [], 0
    for doc_id, tokens in documents:
        content = tokens.astype(f"<u{width}", copy=False).tobytes()
        entries += ENTRY.pack(
            sink.write(compressor.compress(content)),
            len(content),
            _compute_checksum(content),
        )
        doc_ids.append(doc_id)
        n_tokens += len(tokens)

    index = INDEX_HEADER.pack(width, len(doc_ids))
    index += np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes()
    index += bytes(doc_id is None for doc_id in doc_ids)
    index += _compute_checksum(index).to_bytes(4, "little")
    entries += ENTRY.pack(
        sink.write(_pack_skippable_frame(SKIPPABLE_MAGIC, index)),
        0,
        _compute_checksum(b""),
    )
    entries += FOOTER.pack(len(doc_ids) + 1, HAS_CHECKSUMS, FOOTER_MAGIC)
    sink.write(_pack_skippable_frame(SEEK_TABLE_MAGIC, entries))
    return doc_ids, n_tokens


class TokenFile:
    """Random-access reader for a token file. Initialization reads only the seek table and index."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        n_frames, flags, magic = FOOTER.unpack(self._tail(FOOTER.size))
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC) or not n_frames:
            raise CorruptFileError("the file does not end in a seek table")
        seek_table = self._tail(n_frames * ENTRY.size + FOOTER.size)
        compressed_sizes, content_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4", 3 * n_frames).reshape(-1, 3).T
        )
        self._offsets = lengths_to_offsets(compressed_sizes)
        if self._offsets[-1] + FRAME_HEADER.size + len(seek_table) != source.size():
            raise CorruptFileError("the seek table does not match the size of the file")

        index = self._frames(n_frames - 1, n_frames)[FRAME_HEADER.size :]
        if _compute_checksum(index[:-4]) != int.from_bytes(index[-4:], "little"):
            raise CorruptFileError("the index does not match its checksum")
        self.width, n_docs = INDEX_HEADER.unpack_from(index)
        ids = np.frombuffer(index, "<i8", n_docs, INDEX_HEADER.size).copy()
        is_null = np.frombuffer(index, bool, n_docs, INDEX_HEADER.size + ids.nbytes)
        self.doc_ids = pa.array(ids, mask=is_null)
        self.n_tokens = content_sizes[:n_docs].astype(np.int64) // self.width

    def read(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield checksum-verified tokens per document index, coalescing adjacent reads."""
        decompressor = zstandard.ZstdDecompressor()
        for run in filter(
            len, np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1)
        ):
            compressed = memoryview(self._frames(run[0], run[-1] + 1))
            offsets = self._offsets[run[0] : run[-1] + 2] - self._offsets[run[0]]
            for frame_idx, start, end in zip(
                run, offsets[:-1], offsets[1:], strict=True
            ):
                try:
                    content = decompressor.decompress(compressed[start:end])
                except zstandard.ZstdError as error:
                    raise CorruptFileError(
                        f"frame {frame_idx} cannot be decompressed"
                    ) from error
                if _compute_checksum(content) != self._checksums[frame_idx]:
                    raise CorruptFileError(
                        f"frame {frame_idx} does not match its checksum"
                    )
                yield np.frombuffer(content, f"<u{self.width}")

    def _frames(self, start: int, end: int) -> bytes:
        return self.source.read_at(
            self._offsets[end] - self._offsets[start], self._offsets[start]
        )

    def _tail(self, size: int) -> bytes:
        if size > self.source.size():
            raise CorruptFileError("the file is shorter than its seek table")
        return self.source.read_at(size, self.source.size() - size)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return FRAME_HEADER.pack(magic, len(payload)) + payload


def _compute_checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
