"""Distributed suffix array and longest common prefix (LCP) construction over bigint sequences.

Suffixes are first ranked by a short prefix. Prefix doubling (Manber and Myers, 1993) then breaks
ties using the rank of the suffix one prefix length ahead, so each iteration doubles the sorted
depth. A sequence is excluded from further iterations once all its suffixes have their final rank.

Every sort is range-partitioned over distinct keys, and ranks are joined back to the suffixes with
a salted join. This avoids task skew even when a third of all suffixes share a prefix.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.llm.rows import salted_join_by_bucket_counts
from rentloom.operators.frames import union_all
from rentloom.operators.ordering import with_running_total
from rentloom.sources.scratch import materialize

FIRST_DEPTH = 8


def build_suffix_array(
    sequences: DataFrame, first_depth: int = FIRST_DEPTH
) -> DataFrame:
    """Build a suffix array from materialized rows of a unique bigint ``sequence`` and ``symbols``.

    Sequence ids and symbols must be non-negative. Returns one row per ``sequence`` and 0-based
    ``position``, with the suffix's 0-based ``rank`` and ``lcp``, the length of its common prefix
    with the suffix ranked just before it. Each sequence ends in a unique sentinel, so equal
    suffixes are ranked by descending sequence id.
    """
    terminated = F.array_append("symbols", _end_sentinel()).alias("symbols")
    sequences = sequences.select("sequence", terminated)
    return _with_lcp_lengths(_sort_suffixes(sequences, first_depth), sequences)


def _end_sentinel() -> Column:
    """Return a sentinel below all symbols and ranks, also used as the empty suffix's rank."""
    return -1 - F.col("sequence")


def _sort_suffixes(sequences: DataFrame, depth: int) -> DataFrame:
    """Rank suffixes by prefix doubling.

    ``before`` is the preceding symbol, and ``depth`` is the depth at which the rank became unique.
    Tied suffixes are ranked by the number of suffixes known to be smaller, so breaking a tie never
    changes ranks outside that group.
    """

    def build_suffix_struct(position: Column) -> Column:
        return F.struct(
            position.alias("position"),
            F.get("symbols", position - 1).alias("before"),
            F.slice("symbols", position + 1, depth).alias("following"),
        )

    suffix_structs = F.transform(
        F.sequence(F.lit(0), F.size("symbols") - 2), build_suffix_struct
    )
    suffixes = sequences.filter(F.size("symbols") > 1).select(
        "sequence", F.inline(suffix_structs)
    )
    suffixes = suffixes.withColumns(
        {"rank": F.lit(0), "depth": F.lit(None).cast("int")}
    )
    sequence_window = Window.partitionBy("sequence")
    finished = []
    while True:
        lead_rank = F.lead("rank", depth).over(sequence_window.orderBy("position"))
        refined = _refine_tied_ranks(suffixes, depth).withColumns(
            {
                "following": F.coalesce(lead_rank, _end_sentinel()),
                "unfinished": F.bool_or(F.col("depth").isNull()).over(sequence_window),
            }
        )
        refined = materialize(refined)
        finished.append(refined.filter(~F.col("unfinished")))
        suffixes, depth = refined.filter("unfinished"), 2 * depth
        if suffixes.isEmpty():
            return union_all(finished).drop("following", "unfinished")


def _refine_tied_ranks(suffixes: DataFrame, depth: int) -> DataFrame:
    """Break rank ties by ``following``, and set ``depth`` where the rank becomes unique."""
    size = F.col("size")
    is_tied = F.col("depth").isNull()
    tied = suffixes.filter(is_tied)
    groups = tied.groupBy("rank", "following").agg(F.count("*").alias("size"))
    groups = with_running_total(groups, ["rank"], ["following"], size, "through")
    refined = salted_join_by_bucket_counts(
        tied, groups, ["rank", "following"], ["sequence", "position"]
    )
    refined = refined.withColumns(
        {
            "rank": F.col("rank") + F.col("through") - size,
            "depth": F.when(size == 1, depth),
        }
    )
    columns = ["sequence", "position", "before", "rank", "depth"]
    return refined.select(columns).union(suffixes.filter(~is_tied).select(columns))


def _with_lcp_lengths(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add LCP lengths, comparing only rank-adjacent suffixes whose preceding symbols differ.

    Any other suffix's LCP is one less than that of the suffix starting one position earlier. The
    compared (irreducible) LCP values sum to O(n log n) (Karkkainen, Manzini and Puglisi, 2009).
    """
    suffix_struct = F.struct("sequence", "position", "before", "depth")
    predecessors = suffixes.select(
        (F.col("rank") + 1).alias("rank"), suffix_struct.alias("lower")
    )
    pairs = suffixes.select("rank", suffix_struct.alias("upper")).join(
        predecessors, "rank", "left"
    )
    pairs = pairs.filter(
        ~F.coalesce(F.col("upper.before") == F.col("lower.before"), F.lit(False))
    )

    lcp_bound = F.least("upper.depth", "lower.depth").alias("reach")
    exploded = pairs.select(
        "rank", lcp_bound, F.inline(F.array_compact(F.array("upper", "lower")))
    )
    # Slice the prefix first; otherwise the aggregation would sort a whole sequence per row.
    prefix = F.slice("symbols", F.col("position") + 1, F.col("reach")).alias("prefix")
    prefixes = exploded.join(sequences, "sequence").select("rank", prefix)
    grouped = prefixes.groupBy("rank").agg(F.collect_list("prefix").alias("of"))
    matches = F.zip_with(F.get("of", 0), F.get("of", 1), lambda a, b: a.eqNullSafe(b))
    lcps = grouped.select(
        "rank", F.zeroifnull(F.array_position(matches, False) - 1).alias("lcp")
    )

    # position + lcp is non-decreasing within a sequence, so a running max fills the gaps.
    position_window = Window.partitionBy("sequence").orderBy("position")
    lcp_end = F.max(F.col("position") + F.col("lcp")).over(position_window)
    joined = suffixes.join(lcps, "rank", "left")
    return joined.select(
        "sequence", "position", "rank", (lcp_end - F.col("position")).alias("lcp")
    )
