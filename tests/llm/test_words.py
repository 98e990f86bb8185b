"""Tests for NumPy tokenization against a pure Python reference, and for shared operator helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rentloom.llm import rows
from rentloom.llm.batches import bounded_slices
from rentloom.llm.words import hash_strings, split_words
from tests.llm.corpus import row_multiset, frame, words_of


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.text("ab \n\x0bé\x00\N{NO-BREAK SPACE}", max_size=12), max_size=6))
def test_split_words_matches_regex_tokenizer(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    tokens = words.vocabulary.take(words.ids).cast(pa.string()).to_pylist()
    assert tokens == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_no_hash_collisions_for_strings_differing_by_one_or_two_bytes():
    mutations = [(position, byte) for position in range(40) for byte in b"\x00bA\xe1"]
    strings = set()
    for size in (7, 8, 9, 16, 24, 32, 33):
        for first in mutations:
            for second in mutations:
                overrides = dict([first, second])
                strings.add(
                    bytes(overrides.get(position, ord("a")) for position in range(size))
                )
    assert len(set(hash_strings(pa.array(list(strings))))) == len(strings)


def test_bounded_slices_limits_size_without_dropping_oversized_items():
    slices = bounded_slices(np.array([2, 2, 9, 0, 1, 3]), 4)
    assert [(part.start, part.stop) for part in slices] == [(0, 2), (2, 3), (3, 6)]


def test_salted_join_distributes_hot_key_across_partitions(like_a_cluster):
    skewed_df = like_a_cluster.range(6_000).selectExpr(
        "id", "greatest(id - 2999, 0) AS k"
    )
    lookup_df = skewed_df.groupBy("k").count().where("k <> 7")
    joined_df = rows.salted_join(skewed_df, lookup_df, "k", "count", ["id"], "left")
    assert row_multiset(joined_df, "count") == {
        (3_000,): 3_000,
        (1,): 2_999,
        (None,): 1,
    }
    assert (
        max(row_multiset(joined_df.selectExpr("spark_partition_id()")).values()) < 1_200
    )


def test_sample_is_bounded_deterministic_and_excludes_ambiguous_labels(spark):
    docs = spark.range(1_000).selectExpr("id AS doc_id", "repeat('x', 10) AS text")
    label_rows = [
        *((n, n % 2) for n in range(3, 2_000)),
        (0, None),
        (1, 0),
        (1, 1),
        (None, 1),
    ]
    labels = frame(spark, label_rows, "doc_id long, label int")
    labelled = rows.unambiguous_labels(labels, docs)
    full_sample = rows.collect_sample(docs.union(docs), labelled, 5_000, seed=1)
    actual = full_sample.sort_by("doc_id").to_pydict()
    assert list(zip(actual["doc_id"], actual["label"])) == label_rows[:997]
    assert (
        rows.collect_sample(docs, labelled, 20, 1).to_pylist()
        == full_sample[:20].to_pylist()
    )
    assert (
        rows.collect_sample(docs, labelled, 20, 1, 55).to_pylist()
        == full_sample[:5].to_pylist()
    )


def test_salted_join_by_bucket_counts_distributes_hot_key_across_partitions(
    like_a_cluster,
):
    skewed_df = like_a_cluster.range(60_000).selectExpr(
        "id", "array(if(id % 2 = 0, -1, id)) AS k"
    )
    lookup_df = like_a_cluster.range(-1, 50_000).selectExpr(
        "array(id) AS k", "id AS found"
    )
    joined_df = rows.salted_join_by_bucket_counts(skewed_df, lookup_df, ["k"], ["id"])
    actual = joined_df.selectExpr(
        "id", "found", "spark_partition_id() AS task"
    ).toPandas()
    expected = [
        (n, n if n % 2 else -1) for n in range(60_000) if n < 50_000 or n % 2 == 0
    ]
    assert sorted(zip(actual.id, actual.found)) == expected
    assert actual.task.value_counts().max() < 30_000 / 2
