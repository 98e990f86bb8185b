"""Predefined queries over a data directory's ``documents``, ``labels`` and ``benchmark`` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.errors import JobError
from rentloom.llm.decontamination import flag_contaminated
from rentloom.llm.line_dedup import remove_repeated_lines
from rentloom.llm.lm_scoring import score_documents, train_language_model
from rentloom.llm.mixing import mix_sources
from rentloom.llm.quality_classifier import score_quality, train_classifier
from rentloom.llm.quality_rules import apply_rules, fit_rules, with_statistics
from rentloom.llm.secret_scan import PATTERNS, find_secrets, train_tagger
from rentloom.llm.simhash import find_near_duplicate_groups
from rentloom.llm.token_files import TokenFormat, read_token_files, write_token_files
from rentloom.sources.scratch import materialize, new_folder
from rentloom.sources.tables import read_as_stored

MIN_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(7) == 2
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.maxent.shortlist.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources at the same corpus size, returning one row per document and epoch."""
    return mix_sources(read_as_stored(spark, data_dir, "documents", spread=True))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; also count and hash the regex spans."""
    docs = _read_texts(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(docs, train_tagger(docs)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and coverage."""
    benchmark = read_as_stored(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality rules."""
    statistics = materialize(with_statistics(_read_texts(spark, data_dir)).drop("text"))
    scored = apply_rules(
        statistics, fit_rules(statistics, _read_quality_labels(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that appeared earlier in the corpus from each document's text."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and return an index of their contents."""
    return export_tokens(read_as_stored(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, holding out one of five label folds."""
    return classify_quality(_read_texts(spark, data_dir), data_dir).select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def classify_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 is good) from a model trained on four of five folds."""
    labels = _read_quality_labels(docs.sparkSession, data_dir).filter(
        _assign_fold(5) != 0
    )
    scored = score_quality(docs, train_classifier(docs, labels))
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's offset, token count and CRC-32.

    ``output_dir`` defaults to a new directory under the shared scratch directory, and
    ``tokenizer_dir`` to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise JobError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    output_dir = output_dir or new_folder(docs.sparkSession, "tokens")
    tokenizer_file = str(Path(tokenizer_dir, TOKENIZER_FILE))
    write_token_files(
        docs, output_dir, TokenFormat(tokenizer_file, END_ID, by_word=True)
    )
    exported = read_token_files(docs.sparkSession, output_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_as_stored(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_as_stored(spark, data_dir, "labels")
    return labels.select("doc_id", F.col("quality").alias("label"))


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``; a null ID is treated as an empty string."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n_folds
