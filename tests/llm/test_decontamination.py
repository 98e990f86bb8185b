"""Test the containment search against a brute-force comparison of all item-document pairs."""

from collections import Counter
from random import Random

import pytest
import regex

from rentloom.llm.decontamination import (
    SearchConfig,
    decontaminate,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    row_multiset,
    frame,
    prose,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
BENCHMARK = [
    (n, prose(100 + n, size)) for n, size in enumerate([5, 9, 14, 24, 40, 70, 300])
]
EDGE_CASE_ITEMS = [
    (20, None),
    (21, ""),
    (22, "two words"),
    (None, prose(1, 60)),
    BENCHMARK[3],
]


def shingles(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\pL\pN\pM]+", (text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def make_contaminated_documents() -> list[tuple[int, str]]:
    """Embed benchmark items in filler text, randomly truncating, splitting or varying case and punctuation."""
    rng, rows = Random(0), []
    for doc_id in range(150):
        words = rng.choice(BENCHMARK)[1].split()
        words = words[: round(len(words) * rng.uniform(0.7, 1.1))]
        words.insert(rng.randrange(len(words)), prose(doc_id, rng.choice([0, 0, 500])))
        passage = rng.choice([" ", "\n", " — "]).join(words)
        passage = rng.choice([passage, passage.upper()])
        rows.append((doc_id, f"{prose(doc_id + 500, rng.randrange(400))} «{passage}»"))
    return [*rows, (150, f"{LONG_TEXT} {BENCHMARK[1][1]}")]


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(max_index_bytes=12_000)]
)
def test_leaks_match_brute_force_with_single_or_multiple_index_blocks(spark, search):
    docs = make_contaminated_documents() + EDGE_CASE_ROWS[:-1]
    items = BENCHMARK + EDGE_CASE_ITEMS
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in docs]
    item_shingles = [(item_id, shingles(text)) for item_id, text in items if text]
    scores = {
        (d, i, len(doc & item) / len(item))
        for d, doc in doc_shingles
        for i, item in item_shingles
    }
    expected = Counter(leak for leak in scores if leak[2] >= 0.8)
    assert (
        any(containment == 0.8 for *_, containment in scores)
        and 50 < len(expected) < 140
    )
    assert (
        row_multiset(
            find_leaks(frame(spark, docs), frame(spark, items, ITEM_SCHEMA), search)
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_rows_sharing_a_doc_id_are_flagged_independently(
    like_a_cluster, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("rentloom.llm.rows.MAX_BROADCAST_ROWS", broadcast_limit)
    spark, leak = like_a_cluster, BENCHMARK[2][1]
    clean_rows = [
        (1, prose(5, 50)),
        (None, prose(6, 50)),
        (2, None),
        (2, None),
        (3, "two words more"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [*clean_rows, (1, leak), (1, leak), (None, leak)])
    )
    items_df = with_conflicting_columns(
        frame(spark, BENCHMARK + EDGE_CASE_ITEMS, ITEM_SCHEMA)
    )

    clean_df = decontaminate(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and row_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(clean_rows)
    flags = row_multiset(
        flag_contaminated(docs_df, items_df),
        "contaminated",
        "n_items",
        "containment",
        "key",
    )
    assert flags == {(False, 0, 0.0, "mine"): 5, (True, 1, 1.0, "mine"): 3}


def test_empty_tables_have_no_leaks(spark):
    assert (
        decontaminate(frame(spark, [(1, "a")]), frame(spark, [], ITEM_SCHEMA)).count()
        == 1
    )
    assert (
        find_leaks(frame(spark, []), frame(spark, BENCHMARK, ITEM_SCHEMA)).collect()
        == []
    )
    assert (
        find_leaks(
            frame(spark, [(1, None)]), frame(spark, BENCHMARK, ITEM_SCHEMA)
        ).collect()
        == []
    )
