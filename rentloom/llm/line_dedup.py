"""Line deduplication: keep only the first occurrence of each repeated run of lines in a corpus.

1. Hash lines to 63-bit ids. A unique line cannot be part of a duplicate run, so it only ends the
   preceding *segment* of repeated lines. Identical segments, as in copied documents, are merged.
2. Build a suffix array over the distinct segments, which makes identical runs adjacent.
3. Find intervals of suffixes with a long enough common prefix; each holds all occurrences of a run.
   Keep the first and mark the rest for deletion. Overlapping deletions combine into maximal runs.
4. Join the deletions back to the segment occurrences, and apply them to the texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.llm.rows import (
    pack_rows,
    document_key,
    salted_join,
    text_or_empty,
    unpack_rows,
)
from rentloom.llm.suffix_array import build_suffix_array
from rentloom.operators.ordering import with_running_total
from rentloom.sources.scratch import materialize

WHITE_SPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, long_line_chars: int = 100
) -> DataFrame:
    """Remove lines that duplicate an earlier run from each row's ``text``, keeping all rows.

    A run is at least ``min_lines`` consecutive lines, or one line of at least ``long_line_chars``
    characters. Runs are ordered by document id (nulls first), then by starting line. Lines are
    trimmed before comparison; blank lines are preserved and ignored when matching.
    Adds ``n_lines``, ``n_removed`` and ``longest_run``, the maximum number of consecutive lines in
    the text that also occur elsewhere.

    A null text stays null and has no lines, like an empty one. Rows with the same id and text are
    one document and get the same result; different texts sharing an id are ordered by hash.
    """
    occurrences = materialize(_build_segments(_hash_lines(docs, long_line_chars)))
    origin = F.struct("key", F.get("line_numbers", 0).alias("line"))
    segments = occurrences.groupBy("content").agg(
        F.first("symbols").alias("symbols"),
        F.min(origin).alias("origin"),
        F.count("*").alias("copies"),
    )
    segments = materialize(
        segments.withColumn("sequence", F.monotonically_increasing_id())
    )
    deletions = _mark_deletions(materialize(_build_suffix_array(segments, min_lines)))

    joined = salted_join(
        occurrences.drop("symbols"), deletions, "content", "copies", ["key"]
    )
    positions = F.when(origin == F.col("origin"), F.col("in_first")).otherwise(
        F.col("in_others")
    )
    removed_lines = F.transform(
        positions, lambda position: F.get("line_numbers", position)
    )
    edits = joined.groupBy("key").agg(
        F.flatten(F.collect_list(removed_lines)).alias("removed"),
        F.max("longest").alias("longest"),
    )
    return _apply_deletions(docs, edits)


def _split_lines(text: Column) -> Column:
    return F.split(F.nullif(text, F.lit("")), "\n")


def _hash_lines(docs: DataFrame, long_line_chars: int) -> DataFrame:
    """Hash each non-blank line to a ``symbol`` whose lowest bit flags a long line."""
    # The generator prevents Spark from rehashing the whole text for each of its lines.
    doc_struct = F.struct(
        document_key().alias("key"), _split_lines(text_or_empty()).alias("lines")
    )
    lines = docs.select(F.inline(F.array(doc_struct))).select(
        "key", F.posexplode("lines")
    )
    lines = lines.select("key", "pos", F.btrim("col", F.lit(WHITE_SPACE)).alias("line"))
    is_long = (F.length("line") >= long_line_chars).cast("long")
    symbol = F.shiftrightunsigned(F.xxhash64("line"), 2) * 2 + is_long
    non_blank = lines.filter(F.col("line") != "")
    return non_blank.select(
        "key", F.col("pos").alias("line_number"), symbol.alias("symbol")
    )


def _build_segments(lines: DataFrame) -> DataFrame:
    """Return ``symbols``, ``line_numbers`` and a ``content`` hash per segment of repeated lines."""
    lines = materialize(lines)
    repeated = lines.groupBy("symbol").count().filter("count > 1")
    with_counts = salted_join(
        lines, repeated, "symbol", "count", ["key", "line_number"], "left"
    )
    doc_window = Window.partitionBy("key").orderBy("line_number")
    segment_id = F.count_if(F.col("count").isNull()).over(doc_window)
    segment_lines = with_counts.withColumn("stretch", segment_id).dropna()
    sorted_lines = F.sort_array(F.collect_set(F.struct("line_number", "symbol"))).alias(
        "members"
    )
    segments = segment_lines.groupBy("key", "stretch").agg(sorted_lines)
    symbols = F.col("members.symbol")
    return segments.select(
        "key",
        symbols.alias("symbols"),
        F.col("members.line_number").alias("line_numbers"),
        F.unhex(F.md5(symbols.cast("string"))).alias("content"),
    )


def _build_suffix_array(segments: DataFrame, min_lines: int) -> DataFrame:
    """Build the suffix array with minimum run length (``needed``) and suffix length (``left``)."""
    position = F.col("position")
    min_length = F.when(F.get("symbols", position) % 2 == 1, 1).otherwise(min_lines)
    suffixes = build_suffix_array(segments).join(segments, "sequence")
    with_lengths = suffixes.withColumns(
        {"needed": min_length, "left": F.size("symbols") - position}
    )
    return with_lengths.drop("symbols", "sequence")


def _mark_deletions(suffixes: DataFrame) -> DataFrame:
    """Find the positions to delete in the first and later occurrences of each distinct segment."""
    lcp = F.col("lcp")
    min_length = F.col("needed")
    suffix_length = F.col("left")
    is_interval_start = (lcp < min_length).cast("long")
    ranked = suffixes.withColumn("array", F.lit(0))
    ranked = with_running_total(
        ranked, ["array"], ["rank"], is_interval_start, "interval"
    )

    start = F.struct("origin", "position")
    intervals = ranked.groupBy("interval").agg(
        F.min(start).alias("first"), F.count("*").alias("n")
    )
    ranked = salted_join(
        ranked, intervals.filter("n > 1"), "interval", "n", ["rank"], "left"
    )
    next_lcps = suffixes.select(
        (F.col("rank") - 1).alias("rank"), lcp.alias("next_lcp")
    )
    joined = ranked.join(next_lcps, "rank", "left")

    def collect_positions(is_duplicate: Column) -> Column:
        run = F.sequence("position", F.col("position") + min_length - 1)
        return F.array_distinct(F.flatten(F.collect_list(F.when(is_duplicate, run))))

    longest_run = F.when(F.col("copies") > 1, suffix_length).otherwise(
        F.greatest(lcp, "next_lcp")
    )
    return joined.groupBy("content", "origin", "copies").agg(
        collect_positions(start != F.col("first")).alias("in_first"),
        collect_positions(min_length <= suffix_length).alias("in_others"),
        F.max(longest_run).alias("longest"),
    )


def _apply_deletions(docs: DataFrame, edits: DataFrame) -> DataFrame:
    text = F.col("row.text").cast("string")
    rows = pack_rows(docs, key=document_key()).join(edits, "key", "left")
    rows = rows.withColumn("lines", _split_lines(text))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    output_columns = {
        "n_lines": F.zeroifnull(F.array_size("lines")).cast("long"),
        "n_removed": F.zeroifnull(F.array_size("removed")).cast("long"),
        "longest_run": F.zeroifnull("longest"),
    }
    row = F.col("row").withField("text", F.coalesce(deduped_text, text))
    return unpack_rows(
        rows.withColumns({"row": row, **output_columns}), *output_columns
    )
