"""Test the built-in corpus queries and the pipeline on the sample tables plus edge-case documents."""

import hashlib
import shutil
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rentloom.llm import queries, sql
from rentloom.sources.scratch import materialize
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    row_multiset,
    frame,
    tokenizer_file,
    with_conflicting_columns,
    words_of,
)
from tests.llm.plain import (
    UINT64_MASK,
    fingerprint,
    pattern_spans,
    reference_line_dedup,
)
from tests.rows import collect_by_key


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def data(sample_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    for table in ("labels", "benchmark"):
        shutil.copy(Path(sample_data, f"{table}.parquet"), data_dir)
    sample = pq.read_table(Path(sample_data, "documents.parquet"))
    edge_case_rows = [
        {"doc_id": 10**9 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )
    held_out_ids = [
        doc_id for doc_id in documents["doc_id"].to_pylist() if fold(doc_id, 7) == 2
    ]
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(pa.table({"doc_id": held_out_ids}), data_dir / "held_out.parquet")
    return str(data_dir)


def column_by_id(data_dir: str, table: str, column: str) -> dict:
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


def test_language_model_scores(spark, data):
    scores_df = materialize(queries.language_model_scores(spark, data))
    assert_same_rows(scores_df.drop("score"), run_sql(sql.UNIGRAM_SCORES, data))
    held_out_pdf = scores_df.where("held_out").toPandas()
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9


def test_quality_verdicts(spark, data):
    results_df = queries.quality_verdicts(spark, data)
    assert_same_rows(
        results_df.drop("kept", "score"), run_sql(sql.TEXT_STATISTICS, data)
    )
    labels = column_by_id(data, "labels", "quality")
    predictions = collect_by_key(results_df.where("NOT base_failed"), "doc_id", "kept")
    assert (
        sum(
            is_kept != labels.get(doc_id, is_kept)
            for doc_id, is_kept in predictions.items()
        )
        <= 2
    )


def test_benchmark_contamination(spark, data):
    expected = run_sql(sql.SHINGLE_CONTAINMENT, data)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, data), expected)


def test_quality_scores_predict_held_out_labels(spark, data):
    scores_df = queries.quality_scores(spark, data)
    labels = column_by_id(data, "labels", "quality")
    rows_by_id = collect_by_key(scores_df, "doc_id")
    assert all(
        row.held_out == (fold(doc_id, 5) == 0) for doc_id, row in rows_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())
    is_correct = [
        rows_by_id[n].predicted == label
        for n, label in labels.items()
        if rows_by_id[n].held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_secret_spans(spark, data):
    rows_by_id = collect_by_key(queries.secret_spans(spark, data), "doc_id")
    for doc_id, text in column_by_id(data, "documents", "text").items():
        regex_spans = [":".join(map(str, span)) for span in pattern_spans(text or "")]
        row = rows_by_id[doc_id]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(regex_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(regex_spans)
        assert set(regex_spans) <= set(row.spans.split(","))
    assert 10 < sum(bool(row.spans) for row in rows_by_id.values()) < 50


def test_simhash_groups(spark, data):
    texts = column_by_id(data, "documents", "text")
    expected = {
        doc_id: f"{fingerprint(text) & UINT64_MASK:016x}"
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_key(queries.simhash_groups(spark, data), "doc_id", "fingerprint")
        == expected
    )


def test_deduplicated_lines(spark, data):
    rows = list(column_by_id(data, "documents", "text").items())
    expected = reference_line_dedup(rows, min_lines=2, long_line_chars=100).values()
    assert set(
        row_multiset(queries.deduplicated_lines(spark, data).drop("longest_run"))
    ) == set(expected)


def test_token_file_index(spark, data):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    offset, expected = 0, []
    for doc_id, text in sorted(column_by_id(data, "documents", "text").items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert sorted(queries.token_file_index(spark, data).collect()) == expected


def test_source_mix(spark, data):
    mixed_pdf = queries.source_mix(spark, data).toPandas()
    corpus_pdf = pq.read_table(f"{data}/documents.parquet").to_pandas()
    corpus_pdf["n_tokens"] = [
        len(words_of(text)) + 1 for text in corpus_pdf.text.fillna("")
    ]
    before, after = (
        pdf.groupby("source", dropna=False).n_tokens.sum()
        for pdf in (corpus_pdf, mixed_pdf)
    )
    assert (
        after.sum() == pytest.approx(before.sum(), rel=0.02)
        and after.std() < before.std()
    )


def test_each_filter_stage_drops_rows_without_modifying_the_rest(spark, data):
    sample_df = spark.read.parquet(f"{data}/documents.parquet")
    edge_case_df = frame(spark, EDGE_CASE_ROWS[len(EDGE_CASE_TEXTS) :])
    docs_df = with_conflicting_columns(
        sample_df.unionByName(edge_case_df, allowMissingColumns=True)
    )
    *filters, (_, write_tokens) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = materialize(stage(spark, docs_df, data))
        assert filtered_df.dtypes == docs_df.dtypes and row_multiset(
            filtered_df
        ) < row_multiset(docs_df)
        assert filtered_df.count() > 0.8 * docs_df.count()
        docs_df = filtered_df

    index_pdf = write_tokens(spark, docs_df, data).orderBy("start").toPandas()
    assert (
        len(index_pdf) == docs_df.count()
        and index_pdf.doc_id.dropna().is_monotonic_increasing
    )
    assert (index_pdf.n_tokens.cumsum() == index_pdf.start + index_pdf.n_tokens).all()


def test_all_stages_handle_invalid_utf8(spark, data):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql(
        "SELECT -1 AS doc_id, string(x'61FF20E282') AS text, 'web' AS source"
    )
    *filters, (_, write_tokens) = corpus_pipeline.STAGES
    for _, stage in filters:
        assert stage(spark, docs_df, data).selectExpr("hex(text)").collect() == [
            ("61FF20E282",)
        ]
    assert write_tokens(spark, docs_df, data).first().n_tokens > 1


def test_pipeline_runs_on_empty_tables(spark, data, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        empty_table = pq.read_schema(f"{data}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
