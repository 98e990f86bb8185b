"""Test secret scanning. All credentials are fake test data and grant no access."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from rentloom.llm import crf
from rentloom.llm.secret_examples import ExampleGenerator
from rentloom.llm.secret_scan import (
    TAGGED,
    find_secrets,
    fit_tagger,
    scan_texts,
    train_tagger,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    frame,
    prose,
    with_conflicting_columns,
)
from tests.llm.plain import pattern_spans

HEX = "0123456789abcdef" * 2
PATTERN_TEXTS = [
    f'é🏠 Token = "{HEX}" and AKIA{"Q7" * 6}, not AKIA{"Q" * 11}',
    f"API_KEY':'12345678' password=1234567 passwd:token=abcdefgh {HEX[1:]}",
    f"secret\t= abcdefghij to\N{KELVIN SIGN}en=abcdefghij {HEX}{HEX}g{HEX}",
    f"{LONG_TEXT} apikey   =   a/b+c_d.e=f-g",
]


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger([prose(seed, 200) for seed in range(50)], examples=3_000, seed=1)


def path_scores(emissions: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    return {
        path: emissions[np.arange(len(path)), path].sum()
        + sum(transitions[pair] for pair in pairwise([crf.OUTSIDE, *path, crf.OUTSIDE]))
        for path in product(crf.TAGS, repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(20))
def test_decode_returns_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 5, 5, 6, 12])
    weights = rng.normal(size=(12, 3)) + np.outer(rng.choice([0, 6], 12), [1, 0, 0])
    model = crf.LinearChainCRF(weights, rng.normal(size=(3, 3)))
    tags = model.decode(np.arange(12)[None], offsets)
    for start, end in pairwise(np.unique(offsets)):
        scores_by_path = path_scores(weights[start:end], model.transitions)
        assert tuple(tags[start:end]) == max(scores_by_path, key=scores_by_path.get)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 4, 5, 7])
    emissions = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((7, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        scores_by_path = path_scores(emissions[start:end], transitions)
        for path, score in scores_by_path.items():
            prob = np.exp(score) / np.exp(list(scores_by_path.values())).sum()
            marginals[np.arange(start, end), path] += prob
            np.add.at(
                transition_counts, ([crf.OUTSIDE, *path], [*path, crf.OUTSIDE]), prob
            )
    actual_marginals, actual_transition_counts = crf.expected_counts(
        emissions, offsets, transitions
    )
    np.testing.assert_allclose(actual_marginals, marginals)
    np.testing.assert_allclose(actual_transition_counts, transition_counts)


def test_tagger_has_high_recall_and_precision_on_held_out_examples(tagger):
    generator = ExampleGenerator(
        [prose(90, 400).encode("ascii", "ignore").decode()], seed=2
    )
    texts, ground_truth = zip(*generator.examples(500))
    recall_hits, precision_hits = [], []
    for true_spans, spans in zip(ground_truth, scan_texts(pa.array(texts), tagger)):
        tagged_spans = [(start, end) for kind, start, end in spans if kind == TAGGED]
        recall_hits += [
            any(a < end and start < b for a, b in tagged_spans)
            for start, end in true_spans
        ]
        precision_hits += [
            any(a < end and start < b for a, b in true_spans)
            for start, end in tagged_spans
        ]
    assert np.mean(recall_hits) > 0.95 and np.mean(precision_hits) > 0.97


def test_tagger_detects_complete_secrets_missed_by_patterns(tagger):
    token = "ghp_" + "x7Kq2Lm9Zt4R" * 3
    password = "tR8vq2Wm5xZ1"
    text = f"{prose(70, 30)} {token} {prose(71, 30)}\npwd: {password}\n{prose(72, 30)}"
    code = 'result2 = parseHeader(KEY1, value_2[i], "utf-8") + offset1\n' * 3
    secret_spans, false_positives = scan_texts(
        pa.array([text, f"{prose(73, 5_000)}\n{code}"]), tagger
    )
    assert [(kind, text[a:b]) for kind, a, b in secret_spans] == [
        (TAGGED, token),
        (TAGGED, password),
    ]
    assert false_positives == []


def test_pattern_spans_have_exact_code_point_offsets_for_edge_cases(spark, tagger):
    rows = [*EDGE_CASE_ROWS[:-1], *enumerate(PATTERN_TEXTS)]
    actual = find_secrets(
        with_conflicting_columns(frame(spark, rows)), tagger
    ).collect()
    assert [(row.doc_id, row.text, row["a.b"]) for row in actual] == [
        (*r, "mine") for r in rows
    ]
    for row in actual:
        assert [tuple(s) for s in row.secrets if s.kind != TAGGED] == pattern_spans(
            row.text or ""
        )
    assert [kind for kind, _, _ in pattern_spans(PATTERN_TEXTS[0])] == [
        "assign",
        "hex",
        "access",
    ]


def test_assignment_span_starts_at_keyword(tagger):
    text = f'é🏠 Token = "{HEX}" password: 1234567 apikey=12345678'
    (spans,) = scan_texts(pa.array([text]), tagger)
    assert [
        (kind, text[start:end]) for kind, start, end in spans if kind != TAGGED
    ] == [
        ("assign", f'Token = "{HEX}'),
        ("hex", HEX),
        ("assign", "apikey=12345678"),
    ]


def test_tagger_trains_on_empty_corpus(spark):
    empty_df = frame(spark, [])
    assert find_secrets(empty_df, train_tagger(empty_df, examples=50)).collect() == []
