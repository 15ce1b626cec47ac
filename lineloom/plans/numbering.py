"""Compute row numbers and running totals without moving an entire group into one task.

Spark processes each window partition in a single task. These helpers split a group into ordered blocks,
aggregate each block independently, and apply the group-wide window only to the block totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on
from lineloom.plans.staging import stage, stage_compactly


def exclusive_running_sum(
    value: Column | str, within: Sequence[str], order_by: str
) -> Column:
    """Sum ``value`` over the preceding rows in each group. Uses a window, so group size must be bounded."""
    window = (
        Window.partitionBy(*within)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _stage_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into range partitions and stage them so that every consumer sees the same partition boundaries."""
    return stage_compactly(
        df.orderBy(*order_by).withColumns(
            {
                "_block": F.spark_partition_id(),
                "_sequence": F.monotonically_increasing_id(),
            }
        )
    )


def number_rows_across_blocks(
    df: DataFrame, output_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1, given an ordered ``_block`` and a contiguous ``_sequence`` within each block.

    Nonzero block offsets are staged so that Spark knows the table is small and avoids shuffling ``df`` to join it.
    """
    keys = [*within, "_block"]
    block_stats = df.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.min("_sequence").alias("first")
    )
    offset = exclusive_running_sum("rows", within, "_block") - F.col("first")
    offsets = stage(
        block_stats.select(*keys, offset.alias("_shift")).where("_shift != 0")
    )
    return (
        join_on(df, offsets, keys, "left")
        .withColumn(output_column, F.expr("_sequence + nvl(_shift, 0) + 1"))
        .drop("_block", "_sequence", "_shift")
    )


def number_rows(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a row number partitioned by ``within`` and ordered by ``order_by``, for groups of any size."""
    return number_rows_across_blocks(
        _stage_range_partitions(df, [*within, *order_by]), output_column, within
    )


def with_exclusive_running_sum(
    df: DataFrame,
    output_column: str,
    value_column: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the sum of ``value_column`` over all preceding rows of the table."""
    blocks = _stage_range_partitions(df, order_by)
    block_totals = blocks.groupBy("_block").agg(F.sum(value_column).alias("total"))
    offsets = block_totals.select(
        "_block", exclusive_running_sum("total", [], "_block").alias("_shift")
    )
    local_sums = blocks.withColumn(
        output_column, exclusive_running_sum(value_column, ["_block"], "_sequence")
    )
    return (
        join_on(local_sums, offsets, ["_block"])
        .withColumn(output_column, F.col(output_column) + F.col("_shift"))
        .drop("_block", "_sequence", "_shift")
    )


def top_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``rank``.

    Spark also applies the limit map-side, so a skewed group is reduced before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)
