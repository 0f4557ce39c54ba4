"""Merge each subject's overlapping or adjacent intervals (gaps and islands)."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortflow.functions.moments import DAY
from cohortflow.operators.relational import shared


def collapse_intervals(intervals: DataFrame, bucket_width: int = DAY) -> DataFrame:
    """Transitively merge overlapping or adjacent intervals.

    The input has `subject_key` and inclusive `start` and `end` bounds in epoch milliseconds. The
    output has the same columns for each merged interval, plus `interval_count` and `whole_days`,
    the number of complete 24-hour periods in it.

    Intervals are first merged within the bucket in which they start. The subject-level window then
    scans only one summary row per bucket, so no task has to sort a subject's entire history.
    """
    bucket_keys = ["subject_key", "bucket"]
    distinct_starts = (
        intervals.groupBy("subject_key", "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("interval_count"))
        .withColumn("bucket", F.expr(f"floor(start / {bucket_width})"))
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("start")
    local_intervals = shared(
        distinct_starts.withColumn(
            "reach", F.max("end").over(_preceding_rows(bucket_window))
        )
        .withColumn("opening", F.expr("IF(start <= reach + 1, NULL, start)"))
        .withColumn("local_start", F.max("opening").over(bucket_window))
        .groupBy(*bucket_keys, "local_start")
        .agg(F.max("end").alias("end"), F.sum("interval_count").alias("interval_count"))
    )

    preceding_buckets = _preceding_rows(
        Window.partitionBy("subject_key").orderBy("bucket")
    )
    carryover = (
        local_intervals.groupBy(*bucket_keys)
        .agg(F.max("end").alias("last_end"), F.max("local_start").alias("last_start"))
        .withColumn("reach", F.max("last_end").over(preceding_buckets))
        .withColumn("opening", F.expr("IF(last_start <= reach + 1, NULL, last_start)"))
        .select(
            *bucket_keys,
            "reach",
            F.max("opening").over(preceding_buckets).alias("open_since"),
        )
    )
    merged_start = F.expr("IF(local_start <= reach + 1, open_since, local_start)")
    return (
        local_intervals.join(carryover, bucket_keys)
        .groupBy("subject_key", merged_start.alias("start"))
        .agg(F.max("end").alias("end"), F.sum("interval_count").alias("interval_count"))
        .withColumn("whole_days", F.expr(f"int((end - start) div {DAY})"))
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
