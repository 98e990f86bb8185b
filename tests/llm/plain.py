"""Pure-Python reference implementations of the operators, used to compute expected test results."""

import re

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.corpus import ascii_lower, words_of

UINT64_MASK = (1 << 64) - 1


def reference_line_dedup(
    rows: list[tuple], min_lines: int, long_line_chars: int
) -> dict[tuple, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines, removed = text.split("\n") if text else [], set()
        content_lines = [
            (n, line.strip(" \t\r\x0b\x0c")) for n, line in enumerate(lines)
        ]
        content_lines = [(n, line) for n, line in content_lines if line]
        for start, (_, first_line) in enumerate(content_lines):
            run_length = 1 if len(first_line) >= long_line_chars else min_lines
            line_numbers, run = zip(*content_lines[start : start + run_length])
            if len(run) == run_length:
                removed |= set(line_numbers) if run in seen else set()
                seen.add(run)
        deduped_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results[doc_id, text] = (doc_id, deduped_text, len(lines), len(removed))
    return results


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(f"(?ai){assign_regex}", text)
        if len(m[2]) > 7
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 15
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 31
    ]
    return sorted(spans, key=lambda span: span[1])


def to_int64(value: int) -> int:
    return int.from_bytes((value & UINT64_MASK).to_bytes(8), signed=True)


def fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return to_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )
