"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenise raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is materialized as Parquet before the next stage starts to avoid recomputation.

All stages but the last only filter rows, preserving values and extra columns. Null and empty texts
are treated as duplicates of each other, repeated rows are removed during deduplication, and empty
tables pass through.
"""

from pyspark.sql import DataFrame, SparkSession

from rentloom.llm.decontamination import decontaminate
from rentloom.llm.mixing import MixTarget, mix_sources
from rentloom.llm.queries import classify_quality, export_tokens
from rentloom.llm.rows import select_rows
from rentloom.llm.simhash import drop_near_duplicates
from rentloom.sources.scratch import materialize, new_folder
from rentloom.sources.tables import read_as_stored

# Spark config key for a new token output directory. If unset, the shared directory is used.
TOKEN_FOLDER_SETTING = "spark.rentloom.tokenFolder"
# Upsampling would reintroduce duplicates, so balance sources by downsampling the large ones.
MIX = MixTarget(size=0.9, max_epochs=1.0)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the quality classifier, or all of them if none is labelled."""

    def filter_by_quality(df: DataFrame) -> DataFrame:
        return classify_quality(df, sf_dir).filter("predicted = 1")

    return select_rows(docs, ["doc_id", "text"], filter_by_quality)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return decontaminate(docs, read_as_stored(spark, sf_dir, "benchmark"))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance the source mix by sampling documents without replacement."""
    return select_rows(
        docs, ["doc_id", "text", "source"], lambda df: mix_sources(df, MIX)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location, length and checksum."""
    return export_tokens(docs, spark.conf.get(TOKEN_FOLDER_SETTING, None))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", even_out_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_as_stored(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_folder(spark, name))
    return docs
