"""Small synthetic corpora and helpers for tests."""

import os
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_digest

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba de fi go ku la me né po ru sa tö vi".split()

# Intermediate and output column names used by the operators, which input columns may collide with.
CONFLICTING_COLUMN_NAMES = (
    "row key draw label count block epoch weight position n_tokens fingerprint component_id score "
    "predicted secrets n_words kept contaminated n_items lines removed n_lines shard c0 a.b"
).split()


def prose(seed: int, word_count: int) -> str:
    """Generate seeded random sentences of synthetic words, a few of which occur frequently."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


LONG_TEXT = prose(0, 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉTÉ \N{NO-BREAK SPACE}été\N{LINE SEPARATOR}İß 漢字 🏠 e\N{COMBINING ACUTE ACCENT} \x00 \x1c",
    "a a a a a\n\na a a a a\r\n a a a a a\na a a a a",
    "x" * 5_000,
    "# * $ % & | < > it's <|endoftext|>42",
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1_000),
    (-5, prose(1, 60)),
    (None, prose(2, 60)),
    (None, None),
    (2_000, prose(3, 60)),
    (2_000, prose(3, 60)),
    (2_000, prose(4, 60)),
    (2**62, LONG_TEXT),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def text_hash(text: str | None) -> int:
    """Return the hash used to break ties between different texts with the same id."""
    return int.from_bytes(xxh64_digest((text or "").encode(), 42), signed=True)


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
