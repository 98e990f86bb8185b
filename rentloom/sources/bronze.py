"""The bronze layer: scraped records stored as raw JSON.

Crawlers and this package's scraping job land small files that each contain a JSON array. Each file
is represented as a row of ``file_path``, ``written_at`` and ``body``, whether it is stored in a
directory tree or packed in a Parquet table.

Records are parsed to maps, because the rules distinguish a missing key from a null value.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentloom.operators.frames import create_small_df, with_columns_evaluated_once
from rentloom.schemas import BRONZE_FIELDS
from rentloom.shipping import ship_package
from rentloom.sources import files
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import read_table, stream_table

log = logging.getLogger(__name__)

TREE = "bronze"
PACKED = "bronze_files"
WHOLE_FILE = "path string, modificationTime timestamp, length bigint, content binary"
TREE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
BODY_BYTES_PER_BATCH = 4 << 20
GLOB_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\*?[]{}"})

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Random sentinel generated per process, so it cannot appear in a file body.
END_MARK = files.unique_name("end")
# Matches numeric values that Spark would reformat: decimals, exponents and negative zero.
REWRITTEN_NUMBER = r'"\s*:\s*(?:-0|-?\d+[.eE])'
# Captures the text before the next number outside a string, and that number if it is a JSON value.
NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*[,}\]])"
)
WITHOUT_REPEATED_KEYS = """transform(get(_outer, 0), record -> if(
    size(array_distinct(map_keys(record))) = size(record),
    record,
    map_from_entries(filter(map_entries(record), (entry, place) ->
        NOT array_contains(slice(map_keys(record), place + 2, size(record)), entry.key)))))"""


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files from the dated ``bronze`` directory tree, falling back to the packed table."""
    if not has_bronze_tree(spark, data_dir):
        return read_table(spark, data_dir, PACKED, spread=True)
    return read_tree_files(spark, data_dir, [TREE])


def read_new_files(spark: SparkSession, data_dir: str, handled: DataFrame) -> DataFrame:
    """Read files whose ``file_path`` is not in ``handled``. In a tree, only these are opened."""
    new_paths = _landed_paths(spark, data_dir).join(handled, "file_path", "left_anti")
    if has_bronze_tree(spark, data_dir):
        return read_tree_files(
            spark, data_dir, new_paths.toArrow()["file_path"].to_pylist()
        )
    return read_landed_files(spark, data_dir).join(
        materialize(new_paths), "file_path", "left_semi"
    )


def stream_landed_files(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_landed_files`. Does not include :func:`empty_files`."""
    if not has_bronze_tree(spark, data_dir):
        return stream_table(spark, data_dir, PACKED, files_per_batch, spread=True)
    options = TREE_OPTIONS | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    binary_df = spark.readStream.load(
        f"{data_dir}/{TREE}", "binaryFile", WHOLE_FILE, **options
    )
    return _as_file_rows(binary_df, data_dir)


def has_bronze_tree(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains a ``bronze`` directory tree."""
    return files.exists(spark, f"{data_dir}/{TREE}")


def read_tree_files(
    spark: SparkSession, data_dir: str, paths: Sequence[str]
) -> DataFrame:
    """Recursively read ``paths`` under ``data_dir``. Empty files have a null ``written_at``."""
    binary_df = _scan_tree(spark, data_dir, paths)
    empty_files_df = _find_skipped_empty_files(binary_df, data_dir).withColumn(
        "body", F.lit("")
    )
    return _as_file_rows(binary_df, data_dir).unionByName(
        empty_files_df, allowMissingColumns=True
    )


def empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``file_path`` of each zero-byte file in the tree, e.g. from a crashed crawler."""
    return _find_skipped_empty_files(_scan_tree(spark, data_dir, [TREE]), data_dir)


def _scan_tree(spark: SparkSession, data_dir: str, paths: Sequence[str]) -> DataFrame:
    escaped_paths = [f"{data_dir}/{path.translate(GLOB_ESCAPES)}" for path in paths]
    return spark.read.load(escaped_paths, "binaryFile", WHOLE_FILE, **TREE_OPTIONS)


def _landed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_bronze_tree(spark, data_dir):
        return _listed(_scan_tree(spark, data_dir, [TREE]), data_dir)
    return read_table(spark, data_dir, PACKED).select("file_path")


def _listed(df: DataFrame, data_dir: str) -> DataFrame:
    """Return the scan's input file paths, relative to ``data_dir``."""
    root = files.qualify_path(df.sparkSession, data_dir)
    depth = root.count("/") - (2 if urlsplit(root).netloc else 0)
    paths = [
        unquote(urlsplit(uri).path).split("/", depth + 1)[-1] for uri in df.inputFiles()
    ]
    return create_small_df(df.sparkSession, zip(paths), "file_path string")


def _find_skipped_empty_files(binary_df: DataFrame, data_dir: str) -> DataFrame:
    """Find zero-byte files, which Spark lists but returns no rows for."""
    scanned_paths = _as_file_rows(binary_df, data_dir).select("file_path")
    return _listed(binary_df, data_dir).join(scanned_paths, "file_path", "left_anti")


def _as_file_rows(binary_df: DataFrame, data_dir: str) -> DataFrame:
    root = files.qualify_path(binary_df.sparkSession, data_dir)
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    return binary_df.select(
        F.substr("path", F.lit(len(root) + 2)).alias("file_path"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("written_at"),
        F.col("content").cast("string").alias("body"),
    )


def land_files(files_df: DataFrame, data_dir: str) -> DataFrame:
    """Lazily write each ``body`` to its ``file_path`` and return the remaining columns.

    Tasks write the files directly because Spark's writers cannot set file names. Each write is
    atomic and idempotent: a retried task overwrites the file with the same bytes.
    """
    ship_package(files_df.sparkSession)
    write = partial(_write_bodies, files.qualify_path(files_df.sparkSession, data_dir))
    return files_df.mapInArrow(write, files_df.drop("body").schema)


def _write_bodies(
    data_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = files.resolve_arrow_path(data_dir)
    for batch in batches:
        for file_path, body in zip(batch["file_path"].to_pylist(), batch["body"]):
            path = f"{root}/{file_path}"
            temp_path = files.unique_name(f"{path}.pending")
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(temp_path) as sink:
                sink.write(body.as_buffer())
            fs.move(temp_path, path)
        yield batch.drop_columns("body")


def with_file_contents(index: DataFrame, data_dir: str) -> DataFrame:
    """Add each file's ``written_at`` and ``body`` to the output of :func:`land_files`.

    Tasks open the files directly by path. Spark's reader would list them all on the driver first,
    and then launch a task for every few dozen files.
    """
    spark = index.sparkSession
    ship_package(spark)
    read = partial(_read_bodies, files.qualify_path(spark, data_dir))
    content_schema = StructType.fromDDL("written_at timestamp_ntz, body binary")
    # Paths are far smaller than the files, so the partition count must not depend on input size.
    paths_df = index.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path"
    )
    files_df = paths_df.mapInArrow(read, StructType([*index.schema, *content_schema]))
    return files_df.withColumn("body", F.col("body").cast("string"))


def _read_bodies(
    data_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = files.resolve_arrow_path(data_dir)
    for batch in batches:
        mtimes, bodies, buffered_bytes = [], [], 0
        for end, file_path in enumerate(batch["file_path"].to_pylist(), 1):
            path = f"{root}/{file_path}"
            with fs.open_input_stream(path) as source:
                bodies.append(source.read())
            # Truncate to milliseconds to match Spark's reader.
            mtimes.append(fs.get_file_info(path).mtime_ns // 1_000_000 * 1_000)
            buffered_bytes += len(bodies[-1])
            if buffered_bytes >= BODY_BYTES_PER_BATCH or end == len(batch):
                chunk = batch[end - len(bodies) : end]
                chunk = chunk.append_column(
                    "written_at", pa.array(mtimes, pa.timestamp("us"))
                )
                yield chunk.append_column("body", pa.array(bodies, pa.binary()))
                mtimes, bodies, buffered_bytes = [], [], 0


def parse_files(files_df: DataFrame, value_type: str = "string") -> DataFrame:
    """Replace ``body`` with parsed ``records``, or null unless it is exactly one array of objects.

    Spark's parser ignores trailing content and accepts a single object as an array. To detect both,
    the body is parsed as the first element of an outer array whose only other element must be the
    sentinel. When parsed as strings, numbers and booleans keep their original text. Duplicate keys
    keep their last value.
    """
    body = (
        _with_numbers_quoted(F.col("body")) if value_type == "string" else F.col("body")
    )
    wrapped = F.concat(F.lit("["), body, F.lit(f', [{{"{END_MARK}": null}}]]'))
    outer = F.from_json(
        wrapped, f"array<array<map<string, {value_type}>>>", STRICT_JSON
    )
    records = F.get("_outer", 0)
    sentinel = F.get("_outer", 1)
    is_valid = F.map_contains_key(F.get(sentinel, 0), END_MARK) & F.forall(
        records, F.isnotnull
    )
    parsed_df = with_columns_evaluated_once(files_df, {"_outer": outer}).drop("body")
    validated_columns = {"records": F.when(is_valid, F.expr(WITHOUT_REPEATED_KEYS))}
    return with_columns_evaluated_once(parsed_df, validated_columns).drop("_outer")


def _with_numbers_quoted(body: Column) -> Column:
    quoted = F.regexp_replace(body, NEXT_NUMBER, '$1"$2"')
    return F.when(body.rlike(REWRITTEN_NUMBER), quoted).otherwise(body)


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the paths and write times of files that failed to parse."""
    return parsed_df.filter(F.col("records").isNull()).select("file_path", "written_at")


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record: ``file_path``, 1-based position ``seq`` and the ``record`` map."""
    exploded_df = parsed_df.select(
        "file_path", F.posexplode("records").alias("seq", "record")
    )
    return exploded_df.withColumn("seq", F.col("seq") + 1)


def with_text_fields(records: DataFrame) -> DataFrame:
    """Extract ``BRONZE_FIELDS`` from each ``record`` into columns; missing keys become null."""
    return records.selectExpr(
        "*", *[f"record['{field}'] AS {field}" for field in BRONZE_FIELDS]
    )


def explode_text_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record: ``file_path``, ``seq`` and the ``BRONZE_FIELDS`` as strings."""
    return with_text_fields(explode_records(parsed_df)).drop("record")


def read_latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse only the JSON file whose path sorts last.

    Logs a missing or malformed file. Never falls back to an older file, as it was already loaded.
    """
    path = F.col("file_path")
    paths = _landed_paths(spark, data_dir).filter(path.endswith(".json"))
    latest_path = paths.select(F.max(path)).first()[0]
    if has_bronze_tree(spark, data_dir):
        latest_df = read_tree_files(
            spark, data_dir, [latest_path] if latest_path else []
        )
    else:
        latest_df = read_table(spark, data_dir, PACKED).filter(path == latest_path)
    parsed_df = materialize(parse_files(latest_df))
    if latest_path is None:
        log.warning("no bronze file has landed")
    elif not unreadable_files(parsed_df).isEmpty():
        log.warning("the newest bronze file is unreadable: %s", latest_path)
    return parsed_df
