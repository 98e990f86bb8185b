"""Row numbering and running totals that avoid sorting an entire group in a single task.

The sort order must break all ties, and grouping columns must not be null.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.sources.scratch import checkpoint

BLOCK = "_block"
BLOCK_OFFSET = "_carried"

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``.

    Each range partition is sorted and numbered locally, then offset by the row count of the
    preceding partitions. Range boundaries are sampled, so a checkpoint keeps them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_row_number = (
        F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1) + 1
    )
    numbered_df = checkpoint(
        sorted_df.withColumns(
            {BLOCK: F.spark_partition_id(), output_col: local_row_number}
        )
    )
    # Collects only one count per partition, regardless of the number of rows.
    partition_sizes = dict(numbered_df.groupBy(BLOCK).count().collect())
    prefix_sums = accumulate(
        (
            partition_sizes.get(block, 0)
            for block in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offsets = F.lit(np.fromiter(prefix_sums, np.int64))
    return numbered_df.withColumn(
        output_col, F.col(output_col) + F.get(offsets, BLOCK)
    ).drop(BLOCK)


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add an inclusive running total of ``amount`` within each group, ordered by ``order_by``.

    Range partitioning splits a large group across as many partitions as needed.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        BLOCK, F.spark_partition_id()
    )
    window = Window.partitionBy(*group_by, BLOCK).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_totals = checkpoint(
        partitioned_df.withColumn(output_col, F.sum(amount).over(window))
    )
    # At most one broadcast row per partition: only its first group can start in an earlier one.
    return _add_block_offsets(
        local_totals,
        F.broadcast(_carried(local_totals, group_by, amount)),
        group_by,
        output_col,
    )


def rank_positions(
    df: DataFrame,
    group_by: Sequence[str],
    position_col: str,
    output_col: str,
    block_bits: int = 16,
) -> DataFrame:
    """Add a 1-based rank per group by the integer ``position_col``, unique within each group.

    The high bits split each group into blocks, limiting windows to 65,536 rows by default.
    """
    bucketed_df = df.withColumn(BLOCK, F.shiftright(position_col, block_bits))
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_by, BLOCK).orderBy(position_col)
    )
    return _add_block_offsets(
        bucketed_df.withColumn(output_col, local_row_number),
        _carried(bucketed_df, group_by, F.lit(1)),
        group_by,
        output_col,
    )


def get_top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1 in a leading ``place`` column."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def _carried(df: DataFrame, group_by: Sequence[str], amount: Column) -> DataFrame:
    """Compute block offsets as the sum of preceding blocks, omitting each group's first block."""
    block_totals = df.groupBy(*group_by, BLOCK).agg(F.sum(amount).alias(BLOCK_OFFSET))
    window = (
        Window.partitionBy(*group_by)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return block_totals.withColumn(
        BLOCK_OFFSET, F.sum(BLOCK_OFFSET).over(window)
    ).dropna(subset=BLOCK_OFFSET)


def _add_block_offsets(
    df: DataFrame, offsets: DataFrame, group_by: Sequence[str], output_col: str
) -> DataFrame:
    joined_df = df.join(offsets, [*group_by, BLOCK], "left")
    return joined_df.withColumn(
        output_col, F.col(output_col) + F.zeroifnull(BLOCK_OFFSET)
    ).drop(BLOCK, BLOCK_OFFSET)
