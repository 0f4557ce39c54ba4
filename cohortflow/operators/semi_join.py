"""Semi-join rows of the same subject on an arbitrary condition."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.moments import Moment, Span
from cohortflow.operators.range_join import RangeLookup, aggregate_within
from cohortflow.operators.relational import join_aggregate
from cohortflow.session import enable_skew_join_optimization

Condition = Callable[[Column, Column], Column]

_WINDOW = Span(Moment.at("opens"), Moment.at("closes"))
_EVENT_TIME = Moment("earliest", "latest")


@dataclass(frozen=True)
class TimeBand:
    """Bounds, in milliseconds, on the right row's `time` relative to the left row's `anchor`.

    Every possible offset must be between `low` and `high`, inclusive. Negative offsets are before
    the anchor. Null or unbounded times never match.
    """

    anchor: Moment
    time: Moment
    low: int
    high: int


def semi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    condition: Condition,
    same: Sequence[str] = (),
    band: TimeBand | None = None,
    decided_by: Column | str | None = None,
) -> DataFrame:
    """Return the rows of `left_df` that have a match for the same subject in `right_df`.

    `left_df` must have no duplicates. `condition(own, other)` receives the left and right rows as
    structs. Row pairs are never materialized, and each lookup stops at the first match. Adaptive
    query execution splits skewed subjects across tasks. The optional arguments describe parts of
    the condition so that most comparisons can be skipped:

    - `same` lists additional join keys, which must be equal and non-null in both rows.
    - `band` bounds the time difference, so only rows in adjacent time buckets are compared.
    - `decided_by` is a right-side value such that, if any row satisfies the condition, the row with
      the minimum or maximum value does. Only those two rows are checked, so the cost is that of a
      sort regardless of how many rows a subject has.
    """
    enable_skew_join_optimization(left_df.sparkSession)
    window_columns = []
    time_columns = []
    rank_columns = []
    if band:
        left_df = left_df.where(band.anchor.earliest.isNotNull())
        right_df = right_df.where(band.time.earliest.isNotNull())
        window_columns = [
            (band.anchor.greatest + band.low).alias("opens"),
            (band.anchor.least + band.high).alias("closes"),
        ]
        time_columns = [
            band.time.least.alias("earliest"),
            band.time.greatest.alias("latest"),
        ]
    if decided_by is not None:
        right_df = right_df.where(F.isnotnull(decided_by))
        rank_columns = [F.coalesce(decided_by).alias("rank")]
    own = _pack_with_join_key(left_df, same, "own", *window_columns)
    other = _pack_with_join_key(right_df, same, "other", *time_columns, *rank_columns)
    join_strategy = _semi_join_min_max if rank_columns else _semi_join_all_rows
    return join_strategy(own, other, condition, band).select("own.*")


def _pack_with_join_key(
    df: DataFrame, same: Sequence[str], struct_name: str, *columns: Column
) -> DataFrame:
    join_keys = ["subject_key", *same]
    return df.dropna(subset=join_keys).select(
        F.struct(*join_keys).alias("subject_key"),
        F.struct("*").alias(struct_name),
        *columns,
    )


def _semi_join_all_rows(
    own: DataFrame, other: DataFrame, condition: Condition, band: TimeBand | None
) -> DataFrame:
    other = other.withColumnRenamed("subject_key", "other_key")
    join_condition = F.expr("subject_key = other_key") & condition(
        F.col("own"), F.col("other")
    )
    if band:
        # A matching time falls in the same bucket as the window start, or in the next one.
        bucket_width = max(band.high - band.low, 0) + 1
        bucket = f"floor(earliest / {bucket_width})"
        other = other.selectExpr(
            "*", f"explode(array({bucket} - 1, {bucket})) AS bucket"
        )
        join_condition &= F.expr(
            f"floor(opens / {bucket_width}) = bucket"
        ) & _WINDOW.contains(_EVENT_TIME)
    return own.join(other, join_condition, "semi")


def _semi_join_min_max(
    own: DataFrame, other: DataFrame, condition: Condition, band: TimeBand | None
) -> DataFrame:
    ranked_row = F.struct("rank", "other")
    agg_specs = {"least": (F.min, ranked_row), "greatest": (F.max, ranked_row)}
    if band:
        joined_df = aggregate_within(
            own, RangeLookup(other, _EVENT_TIME, _WINDOW, agg_specs)
        )
    else:
        aggregates = (
            agg_func(value).alias(name) for name, (agg_func, value) in agg_specs.items()
        )
        joined_df = join_aggregate(
            own, other.groupBy("subject_key").agg(*aggregates), ["subject_key"]
        )
    min_matches, max_matches = (
        condition(F.col("own"), F.col(f"{name}.other")) for name in agg_specs
    )
    return joined_df.where(F.isnotnull("least") & (min_matches | max_matches))
