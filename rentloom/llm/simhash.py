"""SimHash near-deduplication: group documents whose 64-bit fingerprints differ in at most two bits.

Each fingerprint is split into three segments. Two bit flips leave at least one segment unchanged,
and the next segment differs in at most two bits, which Golay fuzzy hashing tolerates. A bucket key
therefore combines one exact segment with a nearby codeword index of the next, giving up to 18 keys
of at least 33 bits. Distinct fingerprints are joined on these keys and checked by Hamming distance.

Identical fingerprints are deduplicated first. Large buckets use multi-probe matching instead of a
self-join: fingerprints are grouped by probe keys at most one bit away, which caps each group at 65
fingerprints without losing connectivity.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm import golay
from rentloom.llm.batches import (
    Batches,
    annotate,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from rentloom.llm.components import label_components
from rentloom.llm.rows import pack_rows, document_key, salted_join, unpack_rows
from rentloom.llm.words import split_words, xxh64_spans
from rentloom.sources.scratch import materialize

BITS = 64
# (bit offset, width) of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MAX_DISTANCE = 2
# Buckets with more fingerprints than this use multi-probe matching instead of a self-join.
MAX_JOINED_BUCKET = 64

BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return the ``doc_id``, bigint ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest id reachable over edges with a Hamming distance of at most
    ``max_distance``, or null if all ids in the component are null. Null and empty texts have
    fingerprint 0 and are matched normally. Duplicate rows are preserved; other columns are dropped.
    """
    hashed = _fingerprint_documents(docs, shingle_words)
    distinct = materialize(_with_components(hashed, max_distance))
    components = distinct.groupBy("component").agg(
        F.min("first").doc_id.alias("component_id"), F.count("*").alias("members")
    )
    labelled = salted_join(
        distinct, components, "component", "members", ["fingerprint"]
    )
    labelled = labelled.select("fingerprint", "copies", "component_id")
    labelled_docs = salted_join(hashed, labelled, "fingerprint", "copies", ["key"])
    return labelled_docs.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, unchanged.

    Ties on id are broken by text hash. If both are equal, an arbitrary tied row is kept.
    """
    distinct = _with_components(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    min_keys = distinct.groupBy("component").agg(
        F.min("first").dropFields("unnamed").alias("key")
    )
    canonical_docs = pack_rows(docs, key=document_key()).join(
        min_keys, "key", "left_semi"
    )
    return unpack_rows(canonical_docs.dropDuplicates(["key"]))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are space-joined words with ASCII letters lowercased. Every occurrence is counted.
    """
    words = split_words(pc.ascii_lower(texts))
    starts = lengths_to_offsets(words.ends - words.starts + 1)
    normalized = np.full(starts[-1], ord(" "), np.uint8)
    is_word_byte = np.ones(starts[-1], bool)
    is_word_byte[starts[1:] - 1] = False
    normalized[is_word_byte] = words.data[words.in_word]

    first_words, lengths, offsets = words.shingles(shingle_words)
    hashes = xxh64_spans(
        normalized, starts[first_words], starts[first_words + lengths] - 1
    )
    bins = offsets_to_segment_ids(offsets) * 256
    bit_counts = [
        np.bincount(bins + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def link_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) between ``fingerprint`` values within ``max_distance`` bits.

    Some matching pairs may be omitted, but the connected components are the same as with all pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys cover distances from 0 to {MAX_DISTANCE}")
    fingerprints = distinct.select("fingerprint")
    keyed = map_batches(
        fingerprints, _generate_golay_keys, "bucket long, fingerprint long"
    )
    diff_mask = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    buckets = (
        keyed.groupBy("bucket")
        .agg(F.count("*").alias("size"), diff_mask)
        .filter("size > 1")
    )
    members = materialize(
        salted_join(keyed, buckets, "bucket", "size", ["fingerprint"])
    )

    is_small = F.col("size") <= MAX_JOINED_BUCKET
    a, b = (
        members.filter(is_small).select("bucket", F.col("fingerprint").alias(s))
        for s in "ab"
    )
    small_bucket_pairs = a.join(b, "bucket").filter("a < b").select("a", "b")
    candidates = small_bucket_pairs.unionByName(
        _link_by_multi_probe(members.filter(~is_small))
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return candidates.filter(distance.between(1, max_distance)).distinct()


def _generate_golay_keys(batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            fingerprints >> offset & ((1 << width) - 1) for offset, width in SEGMENTS
        ]
        for segment_index, exact_segment in enumerate(segments):
            indices = golay.nearby_indices(
                segments[(segment_index + 1) % len(segments)]
            )
            rows, columns = np.nonzero(indices >= 0)
            prefix = (
                segment_index << golay.LENGTH | exact_segment[rows]
            ) << golay.INDEX_BITS
            buckets = prefix | indices[rows, columns]
            yield pa.record_batch(
                {"bucket": buckets, "fingerprint": fingerprints[rows]}
            )


def _link_by_multi_probe(members: DataFrame) -> DataFrame:
    """Link large-bucket fingerprints to one hub per probe key, probing at most one bit away.

    Only bits that vary within one of a fingerprint's buckets can produce a match. A fingerprint
    equal to the probe key becomes the hub, which also preserves the edges of distance 1.
    """
    fingerprint = F.col("fingerprint")
    probe = F.col("point")
    matches = F.col("met")
    diff_masks = members.groupBy(fingerprint).agg(F.bit_or("varying").alias("varying"))
    flip_masks = F.lit(np.append(0, 1 << np.arange(BITS)))
    probe_masks = F.filter(
        flip_masks, lambda mask: F.col("varying").bitwiseAND(mask) == mask
    )
    probes = F.explode(
        F.transform(probe_masks, lambda mask: fingerprint.bitwiseXOR(mask))
    )
    groups = diff_masks.select(fingerprint, probes.alias("point")).groupBy(probe)
    groups = groups.agg(F.collect_list(fingerprint).alias("met")).filter(
        F.size(matches) > 1
    )
    hub = F.when(F.array_contains(matches, probe), probe).otherwise(
        F.array_min(matches)
    )
    return groups.select(
        hub.alias("a"), F.explode(F.array_remove(matches, hub)).alias("b")
    )


def _compute_fingerprint_column(shingle_words: int, texts: pa.Array) -> dict:
    return {"fingerprint": compute_fingerprints(texts, shingle_words)}


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute and materialize each row's ``key`` and ``fingerprint``."""
    texts = docs.select(document_key().alias("key"), "text")
    hashed = annotate(
        texts, partial(_compute_fingerprint_column, shingle_words), "fingerprint long"
    )
    return materialize(hashed.drop("text"))


def _with_components(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Return the row count (``copies``), ``first`` key and ``component`` per fingerprint."""
    min_key = F.min(
        F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key.*")
    ).alias("first")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(min_key, F.count("*").alias("copies"))
    )
    labels = label_components(link_fingerprints(distinct, max_distance))
    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "fingerprint"))
