"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from collections import Counter
from collections.abc import Iterable
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rentloom.llm import components, golay, rows, simhash
from tests.comparing import plan_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    frame,
    prose,
    with_conflicting_columns,
)
from tests.llm.plain import UINT64_MASK, fingerprint, to_int64


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> set[frozenset]:
    component_of = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_of[a]:
            component_of |= dict.fromkeys(
                component_of[a] | component_of[b], component_of[a] | component_of[b]
            )
    return set(component_of.values())


def pairs_within_distance(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def test_words_within_hamming_distance_two_share_golay_index():
    words = np.random.default_rng(0).integers(1 << golay.LENGTH, size=500)
    indices = golay.nearby_indices(words)
    assert (
        set((indices >= 0).sum(axis=1)) == {1, 6}
        and indices.max() < 1 << golay.INDEX_BITS
    )
    for mask_a, mask_b in combinations(
        [0, *(1 << bit for bit in range(golay.LENGTH))], 2
    ):
        neighbor_indices = golay.nearby_indices(words ^ mask_a ^ mask_b)
        assert (
            (
                (indices[:, :, None] == neighbor_indices[:, None])
                & (indices[:, :, None] >= 0)
            )
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(2, 10**6), (2, 8), (2, 1), (1, 1), (0, 8)]
)
def test_edges_give_same_components_as_brute_force(
    spark, monkeypatch, distance, bucket_limit
):
    monkeypatch.setattr(simhash, "MAX_JOINED_BUCKET", bucket_limit)
    rng, fingerprints = Random(1), set()
    for cluster_size in [2] * 150 + [5] * 30 + [300]:
        center = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randrange(4)) for _ in range(cluster_size)
        )
        fingerprints |= {
            to_int64(center ^ sum(1 << bit for bit in bits)) for bits in bit_flips
        }
    edges_df = simhash.link_fingerprints(
        frame(spark, zip(fingerprints), "fingerprint long"), distance
    )
    assert reference_components(
        fingerprints, edges_df.collect()
    ) == reference_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_merges_components_across_shards(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_SHARD", 30)
    edges = [(n, n + 1) for n in range(60) if n % 12] + [
        (-1, n) for n in range(100, 125)
    ]
    labels_pdf = components.label_components(
        frame(spark, edges, "a long, b long")
    ).toPandas()
    actual = {frozenset(nodes) for _, nodes in labels_pdf.groupby("component").node}
    assert labels_pdf.node.is_unique and actual == reference_components(
        np.unique(edges), edges
    )


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    original = prose(7, 1_500)
    near_duplicates = [(n, f"{original} {prose(n, n % 8 * 4)}") for n in range(60)]
    return [*near_duplicates, (None, original), (70, "TWO\twords"), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("rows_per_salt", [1, 10**6])
def test_groups_match_brute_force(spark, documents, monkeypatch, rows_per_salt):
    monkeypatch.setattr(rows, "MIN_ROWS_PER_SALT", rows_per_salt)
    hashed_docs = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    fingerprints = {value for _, value in hashed_docs}
    expected = Counter()
    groups = reference_components(fingerprints, pairs_within_distance(fingerprints, 2))
    assert max(map(len, groups)) > 3
    for group in groups:
        members = [row for row in hashed_docs if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((*row, min_doc_id) for row in members)
    assert (
        row_multiset(simhash.find_near_duplicate_groups(frame(spark, documents)))
        == expected
    )


def test_keeps_one_unmodified_row_per_group(like_a_cluster, documents):
    docs_df = with_conflicting_columns(frame(like_a_cluster, documents))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert "Exchange" not in plan_of(deduped_df).partition("LeftSemi")[0]
    fingerprints = {fingerprint(text) for _, text in documents}
    actual = row_multiset(deduped_df, "doc_id", "text")
    assert deduped_df.columns == docs_df.columns and actual <= Counter(set(documents))
    assert len(actual) == len(
        reference_components(fingerprints, pairs_within_distance(fingerprints, 2))
    )
    assert {documents[0], (70, "TWO\twords"), (1_000, None)} <= set(actual)


def test_empty_corpus_returns_no_rows_and_unsupported_distance_raises(spark):
    assert simhash.drop_near_duplicates(frame(spark, [])).collect() == []
    with pytest.raises(ValueError, match="from 0 to 2"):
        simhash.link_fingerprints(frame(spark, [], "fingerprint long"), 3)
