"""Test token file round trips, selective reads and handling of deliberately corrupted files."""

import io
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentloom.llm import encoders
from rentloom.llm.seekable import CorruptFileError, TokenFile, write_documents
from rentloom.llm.token_files import TokenFormat, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    frame,
    prose,
    text_hash,
    tokenizer_file,
    with_conflicting_columns,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    " ",
    "\n",
    "'s",
    "<|endoftext|>",
    "\N{COMBINING ACUTE ACCENT}",
    "Σ",
    "\x85",
    "\x1c",
    "A1",
]


@pytest.fixture(scope="module")
def word_encoder():
    return encoders.WordEncoder(Path(tokenizer_file(BY_WORD)).read_text())


def make_small_token_file() -> bytes:
    sink = io.BytesIO()
    write_documents(
        sink, [(None, np.arange(50)), (7, np.arange(3)), (9, np.arange(9))], 2, 3
    )
    return sink.getvalue()


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=4,
    )
)
def test_word_encoder_matches_full_text_tokenization(word_encoder, texts):
    expected = [
        word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert word_encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids(word_encoder, monkeypatch):
    monkeypatch.setattr(encoders, "MAX_REMEMBERED_BYTES", 20_000)
    for text in (prose(seed, 300) for seed in range(30)):
        expected = word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert word_encoder.encode(pa.array([text])).to_pylist() == [expected]
    assert word_encoder.known.nbytes <= 20_000


@pytest.mark.parametrize(("name", "end_id"), [(BY_WORD, 1), (BY_BYTE, 70_000)])
def test_documents_round_trip_in_id_order(like_a_cluster, tmp_path, name, end_id):
    rows = EDGE_CASE_ROWS + [(n, prose(n, n)) for n in range(40, 0, -1)]
    docs_df = with_conflicting_columns(frame(like_a_cluster, rows))
    output_dir = str(tmp_path / "a folder")
    write_token_files(
        docs_df, output_dir, TokenFormat(tokenizer_file(name), end_id, name == BY_WORD)
    )
    # Simulate an orphaned partial file from a failed task attempt.
    Path(output_dir, "tokens-000000-lost.zst").write_bytes(b"cut off")
    actual = read_token_files(like_a_cluster, output_dir).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    offset = 0
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, text_hash(row[1])))
    assert len(list(Path(output_dir).glob("*.zst"))) > 3
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        assert row == (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        offset += len(ids)

    subset_df = read_token_files(
        like_a_cluster, output_dir, [3, 2_000, 999_999]
    ).orderBy("start")
    assert subset_df.collect() == [row for row in actual if row.doc_id in (3, 2_000)]


@pytest.mark.parametrize("limit", [{"tokens_per_file": 10}, {"documents_per_file": 3}])
def test_rolls_over_to_new_file_at_size_limit(spark, tmp_path, limit):
    docs_df = frame(spark, [(n, "a b c") for n in range(8)])
    write_token_files(
        docs_df, str(tmp_path), TokenFormat(tokenizer_file(BY_WORD), 1, **limit)
    )
    token_files = [
        TokenFile(pa.BufferReader(p.read_bytes()))
        for p in sorted(tmp_path.glob("*.zst"))
    ]
    assert [file.doc_ids.to_pylist() for file in token_files] == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7],
    ]
    offsets_df = read_token_files(spark, str(tmp_path)).select("doc_id", "start")
    assert sorted(offsets_df.collect()) == [(n, 4 * n) for n in range(8)]


def test_standard_zstd_reader_returns_raw_token_stream():
    stream = zstandard.ZstdDecompressor().stream_reader(
        make_small_token_file(), read_across_frames=True
    )
    assert np.frombuffer(stream.read(), "<u2").tolist() == [
        *range(50),
        *range(3),
        *range(9),
    ]


def test_corrupt_frame_does_not_affect_other_documents():
    corrupted = bytearray(make_small_token_file())
    corrupted[30] ^= 1
    file = TokenFile(pa.BufferReader(corrupted))
    assert file.doc_ids.to_pylist() == [None, 7, 9] and file.n_tokens.tolist() == [
        50,
        3,
        9,
    ]
    assert [len(tokens) for tokens in file.read(np.array([2, 1]))] == [9, 3]
    with pytest.raises(CorruptFileError, match="frame 0"):
        list(file.read(np.array([0])))


@pytest.mark.parametrize(
    "damage",
    [
        lambda b: b[:-1],
        lambda b: b[1:],
        lambda b: b"",
        lambda b: b[:-80] + b"\xff" + b[-79:],
    ],
)
def test_corrupt_metadata_tables_raise_on_open(damage):
    with pytest.raises(CorruptFileError):
        TokenFile(pa.BufferReader(damage(make_small_token_file())))


def test_empty_corpus_writes_no_token_files(spark, tmp_path):
    write_token_files(
        frame(spark, []), str(tmp_path), TokenFormat(tokenizer_file(BY_WORD), 1)
    )
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == []
        == list(tmp_path.glob("*.zst"))
    )
