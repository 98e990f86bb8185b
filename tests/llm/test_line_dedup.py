"""Test the suffix array against a naive sort and line deduplication against a reference implementation."""

from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from random import Random

from rentloom.llm.line_dedup import remove_repeated_lines
from rentloom.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    frame,
    with_conflicting_columns,
)
from tests.llm.plain import reference_line_dedup

LONG_LINE = "a line that is long enough to count as a run all by itself"


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = Random(0)
    sequences = [rng.choices(range(3), k=rng.randrange(12)) for _ in range(25)]
    sequences += [[1] * 13, [1] * 13, [0, 2] * 6, [0, 2] * 6 + [1], [2**62], []]
    sequences_df = frame(
        spark, enumerate(sequences), "sequence long, symbols array<long>"
    )
    actual = build_suffix_array(sequences_df, first_depth=2).orderBy("rank").collect()

    suffixes = sorted(
        ([*symbols[position:], -1 - sequence_id], sequence_id, position)
        for sequence_id, symbols in enumerate(sequences)
        for position in range(len(symbols))
    )
    lcp_lengths = [0] + [len(commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)]
    assert actual == [
        (*suffix[1:], rank, lcp_lengths[rank]) for rank, suffix in enumerate(suffixes)
    ]


def test_line_dedup_matches_reference(spark):
    rng = Random(1)
    line_pool = ["a", "b", " b\r", "c", "d", "", LONG_LINE]
    samples = [
        rng.choices([*line_pool, f"own {n}"], k=rng.randrange(15)) for n in range(80)
    ]
    rows = [
        (n, "\n".join(lines))
        for n, lines in enumerate(samples + samples[:10] + [["a"] * 12])
    ]
    rows += [rows[3], (None, rows[5][1]), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(frame(spark, rows))
    deduped_df = remove_repeated_lines(docs_df, min_lines=3, long_line_chars=50)

    expected = reference_line_dedup(rows, min_lines=3, long_line_chars=50)
    assert row_multiset(
        deduped_df, "doc_id", "text", "n_lines", "n_removed"
    ) == Counter(map(expected.get, rows))
    assert set(deduped_df.columns) == {*docs_df.columns, "n_removed", "longest_run"}


def test_keeps_first_occurrence_and_reports_longest_run(spark):
    texts = [
        "top\nA\nB\nC\nend",
        "A\nB\n\nC\nD",
        "B\nC\nD\nown",
        "A\nalone",
        "new",
        "p\nq",
        "p\nq",
    ]
    actual = (
        remove_repeated_lines(frame(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        texts[0],
        "\nD",
        "own",
        "A\nalone",
        "new",
        "p\nq",
        "",
    ]
    assert [row.longest_run for row in actual] == [3, 3, 3, 1, 0, 2, 2]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_lines(frame(spark, [])).collect() == []


def test_scales_to_documents_with_many_lines(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [(1, long_text), (2, f"top\n{long_text}\nend"), (3, "same\n" * 100)]
    actual = remove_repeated_lines(frame(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [long_text, "top\nend", "same\n"]
    assert [row.longest_run for row in actual] == [20_000, 20_000, 99]
