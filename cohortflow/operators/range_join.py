"""Aggregate the events within each row's time window without a per-subject cross join.

Events are salted by their start week, and each window is replicated to the salts it covers, so a
subject is spread across multiple join keys. A subject almost always has few windows per salt, in
which case the events are joined to those windows directly.

Where windows are dense, a direct join would be quadratic, so the events are pre-aggregated into
time cells of several sizes instead, as in a segment tree. A window then combines its maximal cells:
those it contains without containing their parent. Such a parent includes one of the window's two
boundaries, which makes the lookup an equi-join. Both strategies are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.moments import DAY, Moment, Span, Uncertain
from cohortflow.operators.relational import union_all
from cohortflow.storage import materialize

DIRECT_WINDOW_LIMIT = 32

_NUM_SALTS = 256
_SALT_DAYS = 7
_JOIN_KEYS = ["subject_key", "lookup", "salt"]

# Cell sizes are powers of 32, from 1 up to the length of the range from `start` to `end`.
_FAN_OUT_BITS = 5
_MAX_CELL_BITS_SQL = "IF(crowded AND start <= end, length(bin(end - start + 1)) - 1, 0)"
_EXPLODE_CELL_BITS_SQL = (
    f"explode(sequence(0, {_MAX_CELL_BITS_SQL}, {_FAN_OUT_BITS})) AS bits"
)

MergeFunction = Callable[[str], Column]


@dataclass(frozen=True)
class RangeLookup:
    """The events to match against a time window and the aggregates to compute over the matches.

    `time` is evaluated on the events and `window` on the rows they are joined to; both must use the
    same unit (instants or days). Each aggregate pairs a per-event value with a function that can
    merge partial results: `F.sum`, `F.min`, `F.max` or `F.bool_or`. It is null if no events match.
    """

    events: DataFrame
    time: Span | Uncertain
    window: Span
    aggregates: Mapping[str, tuple[MergeFunction, Column]]

    def week_of(self, time: str) -> str:
        units_per_day = DAY if isinstance(self.window.start, Moment) else 1
        return f"floor({time} / {_SALT_DAYS * units_per_day})"


def aggregate_within(
    df: DataFrame,
    *lookups: RangeLookup,
    identity: Sequence[str] = (),
    direct_limit: int = DIRECT_WINDOW_LIMIT,
) -> DataFrame:
    """Add each lookup's aggregates over the subject's events definitely within the row's window.

    `df` must have distinct rows. It is read three times, so materialize it if it is expensive. All
    lookups share the same joins, and each reads its events once. If events may contain duplicates,
    pass their key columns as `identity`; only the candidate matches are then deduplicated.
    """
    agg_exprs = {
        name: merge_fn(name).alias(name)
        for lookup in lookups
        for name, (merge_fn, _) in lookup.aggregates.items()
    }
    windows = _build_salted_windows(df, lookups, direct_limit)
    events = union_all(
        _prepare_events(lookup, lookup_id, identity)
        for lookup_id, lookup in enumerate(lookups)
    )
    candidates = _join_candidate_windows(events, windows)
    cells = _assign_cells(candidates.distinct() if identity else candidates)
    cell_aggs = cells.groupBy(*_JOIN_KEYS, "crowded", "bits", "lo", "hi").agg(
        *agg_exprs.values()
    )
    matched = _join_cells(windows.selectExpr("*", _EXPLODE_CELL_BITS_SQL), cell_aggs)
    return matched.groupBy("row").agg(*agg_exprs.values()).select("row.*", *agg_exprs)


def interval_join(
    df: DataFrame, events: DataFrame, time: Span | Uncertain, window: Span
) -> DataFrame:
    """Return the rows whose window contains at least one of the subject's events."""
    lookup = RangeLookup(events, time, window, {"_found": (F.bool_or, F.lit(True))})
    return aggregate_within(df, lookup).where("_found").drop("_found")


def _build_salted_windows(
    df: DataFrame, lookups: Sequence[RangeLookup], direct_limit: int
) -> DataFrame:
    """Return one row per input row, lookup and covered salt, flagging hot keys as `crowded`."""

    def build_window_sql(lookup_id: int, lookup: RangeLookup) -> str:
        start = lookup.window.start.hi
        end = lookup.window.end.lo
        return f"""named_struct('lookup', {lookup_id}, 'start', {start}, 'end', {end},
            'first_week', {lookup.week_of(start)}, 'last_week', {lookup.week_of(end)})"""

    bounds = ", ".join(
        build_window_sql(lookup_id, lookup) for lookup_id, lookup in enumerate(lookups)
    )
    # Empty windows only pass through, so salt them by hash to avoid skew.
    weeks = f"""IF(start <= end,
        sequence(first_week, least(last_week, first_week + {_NUM_SALTS - 1})), array(xxhash64(row)))"""
    windows = (
        df.selectExpr("subject_key", "struct(*) AS row", f"inline(array({bounds}))")
        .selectExpr("*", f"explode({weeks}) AS week")
        .selectExpr(
            "subject_key",
            "lookup",
            f"pmod(week, {_NUM_SALTS}) AS salt",
            "start",
            "end",
            "row",
        )
    )
    # Map-side counting avoids shuffling all windows that share a placeholder time to one task.
    hot_keys = windows.groupBy(*_JOIN_KEYS).count().where(f"count > {direct_limit}")
    with_counts = windows.join(materialize(hot_keys), _JOIN_KEYS, "left")
    return with_counts.selectExpr("* EXCEPT (count)", "count IS NOT NULL AS crowded")


def _prepare_events(
    lookup: RangeLookup, lookup_id: int, identity: Sequence[str]
) -> DataFrame:
    event_span = Span.of(lookup.time)
    events = lookup.events.select(
        "subject_key",
        *identity,
        F.expr(f"{lookup_id} AS lookup"),
        F.expr(f"pmod({lookup.week_of(event_span.start.lo)}, {_NUM_SALTS}) AS salt"),
        event_span.start.least.alias("lo"),
        event_span.end.greatest.alias("hi"),
        *(value.alias(name) for name, (_, value) in lookup.aggregates.items()),
    )
    return events.where("lo <= hi")


def _join_candidate_windows(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Join events to the distinct windows containing them, or to a hot key's bounding range."""
    window_key = F.expr("IF(crowded, NULL, struct(start, end)) AS own_window")
    ranges = windows.groupBy(*_JOIN_KEYS, "crowded", window_key).agg(
        F.expr("min(start) AS start"), F.expr("max(end) AS end")
    )
    return events.join(ranges.drop("own_window"), _JOIN_KEYS).where(
        "start <= lo AND hi <= end"
    )


def _assign_cells(candidates: DataFrame) -> DataFrame:
    """Expand each event's bounds to its cells at each level. Direct matches use the window."""
    return candidates.selectExpr("*", _EXPLODE_CELL_BITS_SQL).withColumns(
        {
            "lo": F.expr(f"IF(crowded, {_floor_to_cell('lo', 'bits')}, start)"),
            "hi": F.expr(f"IF(crowded, {_ceil_to_cell('hi', 'bits')}, end)"),
        }
    )


def _join_cells(windows: DataFrame, cells: DataFrame) -> DataFrame:
    """Left-join each window to the cells that together contain exactly its events."""
    parent_bits = f"cell.bits + {_FAN_OUT_BITS}"
    # A parent cell may extend past both window boundaries. It is then matched at the start only.
    boundary_anchor = f"""CASE
        WHEN {_floor_to_cell("lo", parent_bits)} < start THEN {_floor_to_cell("lo", parent_bits)}
        WHEN {_ceil_to_cell("hi", parent_bits)} > end THEN {_floor_to_cell("hi", parent_bits)}
    END"""
    is_maximal_cell = f"start <= lo AND hi <= end AND cell.anchor = {boundary_anchor}"
    conditions = [
        f"probe.{key} = cell.{key}" for key in (*_JOIN_KEYS, "bits", "anchor")
    ]
    conditions.append(f"IF(cell.crowded, {is_maximal_cell}, hi = end)")
    probes = _explode_boundary_cells(windows, "start", "end").alias("probe")
    targets = _explode_boundary_cells(cells, "lo", "hi").alias("cell")
    return probes.join(targets, F.expr(" AND ".join(conditions)), "left")


def _explode_boundary_cells(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode to one row per parent cell containing the `start_col` or `end_col` boundary."""
    parents = ", ".join(
        _floor_to_cell(bound, f"bits + {_FAN_OUT_BITS}")
        for bound in (start_col, end_col)
    )
    anchors = f"IF(crowded, array_distinct(array({parents})), array({start_col}))"
    return df.selectExpr("*", f"explode({anchors}) AS anchor")


def _floor_to_cell(time: str, bits: str) -> str:
    return f"shiftleft(shiftright({time}, {bits}), {bits})"


def _ceil_to_cell(time: str, bits: str) -> str:
    return f"(shiftleft(shiftright({time}, {bits}) + 1, {bits}) - 1)"
