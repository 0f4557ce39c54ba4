"""Assign row numbers within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.storage import materialize


def with_row_index(
    df: DataFrame, name: str, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based row index within each group, in the given order.

    A window function would sort each group in one task. Range partitioning instead splits a large
    group across partitions, and each partition's indices are offset by the group's row count in
    preceding partitions. The partitions are materialized first, because range bounds are resampled
    on every evaluation.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_size").over(Window.partitionBy(group_col).orderBy("_slice"))
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .agg(F.count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(
            group_col,
            "_slice",
            (running_count - 1 - F.col("_last_row")).alias("_offset"),
        )
    )
    with_offsets = partitioned.join(offsets, [group_col, "_slice"])
    return with_offsets.select(*df.columns, F.expr("_row + _offset").alias(name))
