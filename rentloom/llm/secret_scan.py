"""Secret detection: three regexes, plus a conditional random field (CRF) for what they miss.

The CRF assigns BIO (begin, inside, outside) tags to alphanumeric tokens. It is trained on synthetic
secrets injected into a small sample of the corpus, so it needs no labels.
Scanning is a single pass over the texts without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rentloom.llm.batches import annotate
from rentloom.llm.crf import (
    BEGIN,
    INSIDE,
    OUTSIDE,
    LinearChainCRF,
    fit_crf,
    tagged_spans,
)
from rentloom.llm.rows import collect_sample, text_or_empty
from rentloom.llm.secret_examples import ExampleGenerator
from rentloom.llm.secret_features import HASH_BITS, token_features
from rentloom.llm.words import ALPHANUMERIC, split_words

# Maps each kind to a regex whose last group is the secret, and that group's minimum length.
PATTERNS = {
    "assign": (
        rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        rb"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 16),
    "hex": (rb"([0-9a-f]{32,})", 32),
}
TAGGED = "tagged"
MIN_TAGGED_BYTES = 6
KINDS = (*PATTERNS, TAGGED)
SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long>>"


def train_tagger(
    docs: DataFrame,
    max_rows: int = 1_000,
    max_bytes: int = 4 << 20,
    examples: int = 5_000,
    seed: int = 42,
) -> LinearChainCRF:
    """Train the tagger on ``examples`` synthetic texts with injected secrets.

    The prose comes from a hash sample of whole documents, capped by ``max_rows`` and ``max_bytes``.
    Training also works on an empty corpus.
    """
    texts = docs.select("doc_id", text_or_empty())
    sample = collect_sample(texts, texts.select("doc_id"), max_rows, seed, max_bytes)
    return fit_tagger(sample["text"].to_pylist(), examples, seed)


def fit_tagger(prose: Sequence[str], examples: int, seed: int) -> LinearChainCRF:
    """Inject secrets into ``prose`` and fit the CRF on both injected spans and regex matches."""
    texts, injected_spans = zip(
        *ExampleGenerator(prose, seed).examples(examples), strict=True
    )
    text_array = pa.array(texts)
    tokens = split_words(text_array, ALPHANUMERIC)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text, spans, offset in zip(
        texts, injected_spans, tokens.text_offsets[:-1], strict=True
    ):
        regex_spans = [
            match.span(match.re.groups)
            for _, match in _find_pattern_matches(text.encode())
        ]
        for start, end in regex_spans + spans:
            first = np.searchsorted(tokens.ends, offset + start, "right")
            span_tags = tags[first : np.searchsorted(tokens.starts, offset + end)]
            span_tags[:], span_tags[:1] = INSIDE, BEGIN
    return fit_crf(
        token_features(text_array, tokens),
        tags,
        tokens.bounds,
        1 << HASH_BITS,
        seed=seed,
    )


def find_secrets(docs: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Add a ``secrets`` column of spans: ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start, then in :data:`KINDS` order. Different kinds may overlap, and the
    tagger never removes a regex span. A regex span covers the whole match, so an assignment span
    starts at its keyword. Null or empty text has no spans.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)
    return annotate(docs, partial(_scan, tagger_bc), SECRETS_SCHEMA)


def scan_texts(
    texts: pa.Array, tagger: LinearChainCRF
) -> list[list[tuple[str, int, int]]]:
    """Return the secret spans in each text, as described in :func:`find_secrets`."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    spans = [
        [
            (match.start(), kind_idx, match.end())
            for kind_idx, match in _find_pattern_matches(text)
        ]
        for text in raw
    ]
    tokens = split_words(texts, ALPHANUMERIC)
    tags = tagger.decode(token_features(texts, tokens), tokens.bounds)
    for first, last in zip(*tagged_spans(tags, tokens.bounds), strict=True):
        text_idx = tokens.owners[first]
        offset = tokens.text_offsets[text_idx]
        start = tokens.starts[first] - offset
        end = tokens.ends[last] - offset
        if end - start >= MIN_TAGGED_BYTES:
            spans[text_idx].append((start, KINDS.index(TAGGED), end))
    return [
        _to_code_point_spans(text, text_spans)
        for text, text_spans in zip(raw, spans, strict=True)
    ]


def _scan(tagger: Broadcast, texts: pa.Array) -> dict:
    return {"secrets": scan_texts(texts, tagger.value)}


def _find_pattern_matches(text: bytes) -> Iterator[tuple[int, re.Match]]:
    """Yield (kind index, match) for each regex match whose secret meets the minimum length."""
    for kind_idx, (pattern, min_length) in enumerate(PATTERNS.values()):
        for match in re.finditer(pattern, text):
            if len(match[match.re.groups]) >= min_length:
                yield kind_idx, match


def _to_code_point_spans(
    text: bytes, spans: list[tuple[int, int, int]]
) -> list[tuple[str, int, int]]:
    byte_offsets = sorted(
        {offset for start, _, end in spans for offset in (start, end)}
    )
    lengths = (
        len(text[a:b].decode(errors="replace")) for a, b in pairwise([0, *byte_offsets])
    )
    char_offsets = dict(zip(byte_offsets, accumulate(lengths), strict=True))
    return [
        (KINDS[kind_idx], char_offsets[start], char_offsets[end])
        for start, kind_idx, end in sorted(spans)
    ]
