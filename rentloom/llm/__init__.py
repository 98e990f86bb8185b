"""Prepare text corpora for LLM training: filtering, deduplication, mixing and token files.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise, null text is treated as empty, text is never truncated, empty input produces
empty output, other columns pass through, and output columns overwrite input columns of the same
name.
"""
