"""Sort-based as-of and proximity joins.

Query rows and event rows are sorted together within each subject and time bucket, and a running
maximum finds the match for each query row. This avoids a pairwise join and spreads a skewed
subject across its buckets. Only distinct timestamps are sorted and the matches are joined back,
so this scales even if all of a subject's rows share one placeholder timestamp.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.moments import HOUR, Moment
from cohortflow.operators.relational import join_aggregate, shared, union_all

# An event near the end of a bucket is replicated into the next one. Buckets this many tolerances
# wide limit replication to a small fraction of the events.
_TOLERANCES_PER_BUCKET = 4


def look_back(
    rows: DataFrame,
    name: str,
    *,
    keep: Column,
    anchor: Column,
    event_time: Column,
    event: Column,
    tolerance: int,
    known_from: Column | None = None,
) -> DataFrame:
    """Perform an as-of self-join. If the input's plan ends in a shuffle, it is read only once.

    Every row with an `event_time` provides a candidate `event`. Rows matching `keep` are returned
    with two extra columns. `name` is the subject's latest event from `anchor - tolerance` to
    `anchor` inclusive, or null; ties go to the greatest event. `{name}_count` is the number of
    events in that range. Times are epoch milliseconds.

    If `known_from` is given, an event is not visible to anchors before that later time, and is
    counted as if it occurred then.
    """
    rows = shared(rows)
    return asof_join(
        rows.where(keep),
        rows,
        name,
        anchor=anchor,
        event_time=event_time,
        event=event,
        tolerance=tolerance,
        known_from=known_from,
    )


def sweep_back(
    rows: DataFrame,
    name: str,
    *,
    keep: Column,
    anchor: Column,
    event_time: Column,
    event: Column,
    tolerance: int,
    known_from: Column | None = None,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute `look_back` with one sort and no join, for rows pre-aggregated by timestamp.

    Rows with the same subject and timestamp go to the same task. `weight` is the number of events
    that a row represents.
    """
    bucket_width = _TOLERANCES_PER_BUCKET * max(tolerance, HOUR)
    staged = rows.select(
        "subject_key",
        F.when(keep, F.struct(*rows.columns)).alias("row"),
        anchor.alias("anchor"),
        F.struct(
            event_time.alias("time"),
            event.alias("event"),
            F.lit(weight).alias("weight"),
        ).alias("offer"),
        (event_time if known_from is None else known_from).alias("known_from"),
    )

    def build_entry(
        condition: str, bucket: str, timestamp: str, row: str, candidate: str
    ) -> str:
        fields = (
            f"'bucket', {bucket}, 'at', {timestamp}, 'row', {row}, 'offer', {candidate}"
        )
        return f"IF({condition}, named_struct({fields}), NULL)"

    # Query rows with a null anchor only pass through, so bucket them by hash to avoid skew.
    query_bucket = f"coalesce(floor(anchor / {bucket_width}), xxhash64(row))"
    first_bucket = f"floor(known_from / {bucket_width})"
    last_bucket = f"floor((offer.time + {tolerance}) / {bucket_width})"
    entries = [
        build_entry("row IS NOT NULL", query_bucket, "anchor", "row", "NULL"),
        build_entry(
            "offer.time IS NOT NULL", first_bucket, "known_from", "NULL", "offer"
        ),
        build_entry(
            f"{last_bucket} > {first_bucket}",
            last_bucket,
            "known_from",
            "NULL",
            "offer",
        ),
    ]
    timeline = staged.selectExpr("subject_key", f"inline(array({', '.join(entries)}))")

    bucket_window = Window.partitionBy("subject_key", "bucket").orderBy("at")
    running_window = bucket_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, -tolerance - 1
    )
    event_weight = F.expr("coalesce(offer.weight, 0)")
    windowed = timeline.where("bucket IS NOT NULL").select(
        "row",
        "at",
        F.max("offer").over(running_window).alias("latest"),
        F.sum(event_weight).over(running_window).alias("so_far"),
        F.sum(event_weight).over(expired_window).alias("too_old"),
    )
    return windowed.where("row IS NOT NULL").selectExpr(
        "row.*",
        f"IF(latest.time >= at - {tolerance}, latest.event, NULL) AS {name}",
        f"so_far - coalesce(too_old, 0) AS {name}_count",
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    name: str,
    *,
    anchor: Column,
    event_time: Column,
    event: Column,
    tolerance: int,
    known_from: Column | None = None,
) -> DataFrame:
    """Join each left row to the latest event in `right`, with the same semantics as `look_back`."""
    queries = left.withColumn("_at", anchor)
    events = right.select(
        "subject_key",
        event_time.alias("time"),
        (event_time if known_from is None else known_from).alias("known"),
        event.alias("event"),
    )
    distinct_times = (
        union_all([queries.select("subject_key", "_at"), events])
        .where("_at IS NOT NULL OR time IS NOT NULL")
        .groupBy("subject_key", "_at", "time", "known")
        .agg(F.max("event").alias("event"), F.count("*").alias("events"))
    )
    results = sweep_back(
        distinct_times,
        name,
        keep=F.isnotnull("_at"),
        anchor=F.col("_at"),
        event_time=F.col("time"),
        event=F.col("event"),
        tolerance=tolerance,
        known_from=F.col("known"),
        weight=F.col("events"),
    )
    count_col = f"{name}_count"
    matches = results.where(f"{count_col} > 0").select(
        "subject_key", "_at", name, count_col
    )
    joined = join_aggregate(queries, matches, ["subject_key", "_at"], "left")
    return joined.select(
        *left.columns, name, F.coalesce(count_col, F.lit(0)).alias(count_col)
    )


def asof_join_imprecise(
    left: DataFrame,
    right: DataFrame,
    name: str,
    *,
    anchor: Moment,
    time: Moment,
    event: Column,
    tolerance: int,
) -> DataFrame:
    """Perform `asof_join` on timestamps of any precision, omitting the count column.

    An event matches only if it lies within `tolerance` before the anchor for every possible value
    of both timestamps. The match with the latest start is selected.
    """
    joined = asof_join(
        left,
        right,
        "_last",
        anchor=anchor.least,
        event_time=time.least,
        event=F.struct(time.least.alias("time"), event.alias("event")),
        tolerance=tolerance,
        known_from=time.greatest,
    )
    definite_match = F.expr(
        f"IF(_last.time >= {anchor.hi} - {tolerance}, _last.event, NULL)"
    )
    return joined.withColumn(name, definite_match).drop("_last", "_last_count")


def flag_within_tolerance(
    rows: DataFrame,
    name: str,
    *,
    keep: Column,
    partner: Column,
    time: Moment,
    tolerance: int,
    records_fit_a_task: bool = False,
) -> DataFrame:
    """Return rows matching `keep`, flagged if a `partner` row is within +/- `tolerance`.

    Imprecise timestamps match only if all their possible values are within tolerance. That holds
    when the partner ends by `time.lo + tolerance` and starts at or after `time.hi - tolerance`, so
    it is enough to check the latest-starting partner among those that have ended.

    Set `records_fit_a_task` if every subject's rows are known to fit in one task; the same flags
    are then computed with a single sort.
    """
    joined = (sweep_back if records_fit_a_task else look_back)(
        rows,
        "_partner",
        keep=keep,
        anchor=F.expr(f"{time.lo} + {tolerance}"),
        event_time=F.when(partner & time.earliest.isNotNull(), time.least),
        event=time.least,
        known_from=time.greatest,
        tolerance=2 * tolerance,
    )
    within_tolerance = F.expr(f"coalesce(_partner >= {time.hi} - {tolerance}, false)")
    return joined.withColumn(name, within_tolerance).drop("_partner", "_partner_count")
