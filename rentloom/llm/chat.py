"""Format the turns of each conversation as a single training text with a loss mask.

String concatenation is vectorised. For each batch of turns, NumPy derives the output position of
every byte from the cumulative lengths of the markers, roles and texts. The bytes are then
scattered into one preallocated Arrow buffer, which backs the output column.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.llm.batches import (
    Batches,
    chunks,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    string_bytes,
)
from rentloom.llm.rows import broadcast_if_small, text_or_empty
from rentloom.sources.scratch import materialize

PIECE_KEY = ("conv_id", "section", "piece")
PIECE_SCHEMA = (
    "conv_id long, section long, piece long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
DIGESTS_PER_BATCH = 4_096
MAX_TURNS = 128

ESCAPE = "\\"
ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    Within roles and texts, backslashes are doubled, and markers and ``reserved`` strings are
    escaped with a backslash after their first character. This prevents text from injecting a turn.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)
    # Whether the loss mask includes the closing marker of turns from ``learned_roles``.
    learn_closing: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "control strings need two or more characters and no backslash"
            )
        if any(
            control[0] in other[1:]
            for control in self.controls
            for other in self.controls
        ):
            raise ValueError(
                "the first character of a control string may not occur inside one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped in roles and texts."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, strings: pa.Array) -> pa.Array:
        """The strings without any control string in them."""
        strings = pc.replace_substring(strings, ESCAPE, 2 * ESCAPE)
        for control in self.controls:
            strings = pc.replace_substring(
                strings, control, control[0] + ESCAPE + control[1:]
            )
        return strings

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the original role and text of each turn in a formatted piece."""
        for turn in formatted.split(self.closing)[:-1]:
            role, _, text = turn.removeprefix(self.opening).partition(self.separator)
            yield unescape(role), unescape(text)


DEFAULT_TEMPLATE = ChatTemplate()


def unescape(escaped: str) -> str:
    """Undo the escaping applied by :meth:`ChatTemplate.escape`."""
    return ESCAPE_PATTERN.sub(r"\1", escaped)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into :data:`PIECE_SCHEMA` rows.

    A conversation normally produces one row. So that none has to fit in a single task, turn
    numbers are bucketed into a ``section`` per ``max_turns``, and sections with more rows than that
    are split into pieces. Concatenating them in section (nulls last) and piece order gives the full
    conversation. ``loss_spans`` are the end-exclusive code point ranges of the piece to train on.

    Turns are ordered by number with nulls last, then by role and text; duplicates are preserved.
    A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation,
    and other columns are ignored.
    """
    return _format_rows(_assign_sections(turns, max_turns), template, max_turns)


def _assign_sections(turns: DataFrame, max_turns: int) -> DataFrame:
    turn = F.col("turn").cast("long")
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.floor(turn / max_turns).alias("section"),
        turn.alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty(),
    )


def _format_rows(
    sectioned_df: DataFrame, template: ChatTemplate, max_turns: int
) -> DataFrame:
    sort_cols = ["turn", "role", "text"]
    row_index = (
        F.row_number().over(
            Window.partitionBy("conv_id", "section").orderBy(*sort_cols)
        )
        - 1
    )
    piece_cols = {
        "piece": F.floor(row_index / max_turns),
        "opens": row_index % max_turns == 0,
    }
    sorted_df = sectioned_df.withColumns(piece_cols).sortWithinPartitions(
        "conv_id", "section", *sort_cols
    )
    return map_batches(sorted_df, partial(_format_partition, template), PIECE_SCHEMA)


def _format_partition(template: ChatTemplate, batches: Batches) -> Batches:
    """Format a partition, buffering each chunk's last piece since it may continue in the next."""
    pending: list[pa.RecordBatch] = []
    for chunk in chunks(batches):
        start_rows = np.flatnonzero(chunk["opens"])
        if len(start_rows):
            complete_batch = pa.concat_batches([*pending, chunk[: start_rows[-1]]])
            pending, chunk = [], chunk[start_rows[-1] :]
            if len(complete_batch):
                yield _assemble_pieces(complete_batch, template)
        pending.append(chunk)
    if pending:
        yield _assemble_pieces(pa.concat_batches(pending), template)


def _assemble_pieces(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    segments = [
        pa.repeat(template.opening, len(turns)),
        template.escape(turns["role"]),
        pa.repeat(template.separator, len(turns)),
        template.escape(turns["text"]),
        pa.repeat(template.closing, len(turns)),
    ]
    start_rows = np.flatnonzero(turns["opens"])
    row_offsets = np.append(start_rows, len(turns))

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(s) for s in segments]).ravel()
    )
    loss_roles = pa.array(template.learned_roles, turns["role"].type)
    loss_rows = np.flatnonzero(pc.is_in(turns["role"], loss_roles))
    closing_indices = (loss_rows + 1) * len(segments) - 1
    piece_starts = char_offsets[start_rows * len(segments)][
        offsets_to_segment_ids(row_offsets)[loss_rows]
    ]
    starts = char_offsets[closing_indices - 1] - piece_starts
    ends = char_offsets[closing_indices + template.learn_closing] - piece_starts
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])

    return pa.record_batch(
        {
            **{name: turns[name].take(start_rows) for name in PIECE_KEY},
            "n_turns": np.diff(row_offsets),
            "text": _interleave(segments, row_offsets),
            "loss_spans": pa.ListArray.from_arrays(
                np.searchsorted(loss_rows, row_offsets), spans
            ),
        }
    )


def _interleave(segments: list[pa.Array], row_offsets: np.ndarray) -> pa.Array:
    """Concatenate ``segments`` in row-major order into one string per ``row_offsets`` range."""
    sources = [string_bytes(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in sources])
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for column, (data, _) in enumerate(sources):
        output[concat_ranges(starts[:, column], lengths[:, column])] = data
    piece_offsets = pa.py_buffer(offsets[row_offsets * len(segments)])
    return pa.LargeStringArray.from_buffers(
        len(row_offsets) - 1, piece_offsets, buffer
    ).cast("string")


def conversation_digests(
    pieces: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted pieces into :data:`DIGEST_SCHEMA` rows for auditing against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text under the loss mask. Partial SHA-256 hashes cannot be merged, so all
    pieces of a conversation stream sequentially through a single task.
    """
    sort_cols = [F.col(name).asc_nulls_last() for name in PIECE_KEY]
    return _compute_digests(
        pieces.repartition("conv_id").sortWithinPartitions(*sort_cols), template
    )


def round_trip_digests(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Fuse :func:`format_conversations` and :func:`conversation_digests` to save a shuffle.

    Only conversations split into multiple pieces are repartitioned after formatting.
    """
    sectioned_df = _assign_sections(turns, max_turns)
    section = F.struct("section")
    is_split = (F.min(section) != F.max(section)) | (F.count("*") > max_turns)
    split_ids_df = (
        sectioned_df.groupBy(F.col("conv_id").alias("cut_id"))
        .agg(is_split.alias("is_cut"))
        .filter("is_cut")
    )
    split_ids_df, join_condition = broadcast_if_small(
        materialize(split_ids_df)
    ), F.expr("conv_id <=> cut_id")
    single_piece_df, multi_piece_df = (
        _format_rows(
            sectioned_df.join(split_ids_df, join_condition, how), template, max_turns
        )
        for how in ("left_anti", "left_semi")
    )
    return _compute_digests(single_piece_df, template).union(
        conversation_digests(multi_piece_df, template)
    )


def _compute_digests(sorted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def digest_partition(batches: Batches) -> Batches:
        rows = (row for chunk in chunks(batches) for row in chunk.to_pylist())
        digests = (
            {
                "conv_id": pa.scalar(conv_id, pa.int64()),
                **_digest_conversation(pieces, template),
            }
            for conv_id, pieces in groupby(rows, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(batch)
            for batch in batched(digests, DIGESTS_PER_BATCH)
        )

    return map_batches(
        sorted_df.select("conv_id", "text", "loss_spans"),
        digest_partition,
        DIGEST_SCHEMA,
    )


def _digest_conversation(pieces: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for piece in pieces:
        formatted_chars += len(piece["text"])
        for role, text in template.parse(piece["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in piece["loss_spans"]:
            text = unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
