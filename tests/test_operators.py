"""Tests of generic operators against brute-force results, on random data with one hot key."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortflow import Moment, Span
from cohortflow.functions.lists import single_element
from cohortflow.functions.moments import DAY, HOUR, UNBOUNDED
from cohortflow.operators.asof import asof_join, flag_within_tolerance
from cohortflow.operators.graphs import find_connected_components, find_roots
from cohortflow.operators.intervals import collapse_intervals
from cohortflow.operators.range_join import RangeLookup, aggregate_within
from cohortflow.operators.ranking import with_row_index
from cohortflow.operators.relational import get_single_row_per_key
from cohortflow.operators.suffix_join import suffix_join
from cohortflow.operators.times import with_moment
from tests.support import assert_same_rows, settings

INTERVAL_SCHEMA = "subject_key int, id int, start bigint, end bigint"
SPAN = Span(Moment.at("start"), Moment.at("end"))


def generate_intervals(seed, count, max_offset, max_length, step=1):
    """Generate random intervals on both sides of zero with roughly log-uniform lengths."""
    rng = random.Random(seed)
    starts = [rng.randint(-max_offset, max_offset) * step for _ in range(count)]
    return [
        (
            rng.choice([0, rng.randrange(20)]),
            interval_id,
            start,
            start + (int(max_length ** rng.random()) - 1) * step,
        )
        for interval_id, start in enumerate(starts)
    ]


@pytest.mark.parametrize("direct_limit", [0, 32, 10_000])
@pytest.mark.parametrize(("reach", "step"), [(1100, 1), (70, 2**30), (10**12, 1)])
def test_range_aggregates_are_exact_for_every_join_strategy(
    spark, direct_limit, reach, step
):
    edge_cases = [
        (-UNBOUNDED, 5),
        (-5, UNBOUNDED),
        (-UNBOUNDED, UNBOUNDED),
        (None, 5),
        (9, 3),
        (0, 31),
        (0, 31),
    ]
    windows = generate_intervals(1, 200, reach, 2 * reach, step) + [
        (0, -i, *bounds) for i, bounds in enumerate(edge_cases, 1)
    ]
    events = generate_intervals(2, 1500, reach, reach, step) + [
        (0, -1, None, None),
        (99, -2, 0, 0),
    ]
    aggregations = {"found": (F.sum, F.lit(1)), "last": (F.max, F.col("id"))}
    lookup = RangeLookup(
        spark.createDataFrame(events, INTERVAL_SCHEMA), SPAN, SPAN, aggregations
    )

    def compute_expected(subject, _, start, end):
        candidates = [
            e for e in events if e[0] == subject and None not in (start, e[2])
        ]
        matched_ids = [
            event_id for _, event_id, lo, hi in candidates if start <= lo and hi <= end
        ]
        return len(matched_ids) or None, max(matched_ids, default=None)

    result_df = aggregate_within(
        spark.createDataFrame(windows, INTERVAL_SCHEMA),
        lookup,
        direct_limit=direct_limit,
    )
    assert_same_rows(
        result_df, [(*window, *compute_expected(*window)) for window in windows]
    )


@pytest.mark.parametrize("tolerance", [0, HOUR, 7 * HOUR])
def test_asof_join_finds_latest_event_across_bucket_boundaries(spark, tolerance):
    left = generate_intervals(3, 300, 60, 1, HOUR // 2) + [(0, -1, None, None)]
    right = generate_intervals(4, 300, 60, 1, HOUR // 2) + [
        (0, -1, None, None),
        (0, -2, 1, 1),
        (0, -3, -1, -1),
    ]
    joined_df = asof_join(
        spark.createDataFrame(left, INTERVAL_SCHEMA),
        spark.createDataFrame(right, INTERVAL_SCHEMA),
        "found",
        anchor=F.col("start"),
        event_time=F.col("end"),
        event=F.col("id"),
        tolerance=tolerance,
    )

    def compute_expected(subject, _, anchor, __):
        candidates = [
            (time, event_id)
            for key, event_id, _, time in right
            if key == subject and None not in (time, anchor)
        ]
        matches = [
            (time, event_id)
            for time, event_id in candidates
            if 0 <= anchor - time <= tolerance
        ]
        return max(matches)[1] if matches else None, len(matches)

    assert_same_rows(joined_df, [(*row, *compute_expected(*row)) for row in left])


@pytest.mark.parametrize("bucket_width", [1, 17, 10**6])
def test_collapse_merges_overlapping_and_adjacent_intervals(spark, bucket_width):
    rows = generate_intervals(5, 400, 1500, 120)
    covered = {
        (subject, t) for subject, _, start, end in rows for t in range(start, end + 1)
    }
    starts = sorted(
        (subject, t) for subject, t in covered if (subject, t - 1) not in covered
    )
    ends = sorted(
        (subject, t) for subject, t in covered if (subject, t + 1) not in covered
    )
    merged_spans = [
        (subject, start, end) for (subject, start), (_, end) in zip(starts, ends)
    ]
    counts = [
        sum(r[0] == subject and start <= r[2] <= end for r in rows)
        for subject, start, end in merged_spans
    ]

    collapsed_df = collapse_intervals(
        spark.createDataFrame(rows, INTERVAL_SCHEMA), bucket_width
    )
    assert_same_rows(
        collapsed_df, [(*span, count, 0) for span, count in zip(merged_spans, counts)]
    )
    assert_same_rows(
        collapse_intervals(collapsed_df), [(*span, 1, 0) for span in merged_spans]
    )


def test_find_roots_handles_any_depth_and_omits_cycles(spark):
    path = [(n, n - 1) for n in range(1, 300)]
    star = [(n, 0) for n in range(1000, 1050)]
    cycles = [
        (500, 500),
        (501, 502),
        (502, 503),
        (503, 501),
        *((n, n - 1) for n in range(504, 540)),
    ]
    edges_df = spark.createDataFrame(path + star + cycles, "node int, up int")
    roots_df = find_roots(edges_df.selectExpr("node", "struct(up AS node) AS parent"))
    expected = [(n, 0, n) for n, _ in path] + [(n, 0, 1) for n, _ in star]
    assert_same_rows(roots_df.selectExpr("node", "root.node AS root", "hops"), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_brute_force(spark, seed):
    rng = random.Random(seed)
    nodes = rng.sample(range(10_000), 700)
    edges = {
        nodes[i]: rng.choice(nodes[:300]) for i in range(300) if rng.random() < 0.8
    }
    edges |= {nodes[i]: nodes[i + 1] for i in range(300, 699)}
    # Split the long path into cycles of length 64, 3 and 1, and a long chain ending in a 5-cycle.
    edges |= {nodes[363]: nodes[300], nodes[366]: nodes[364], nodes[367]: nodes[367]}
    edges[nodes[699]] = nodes[695]
    components = {node: {node} for edge in edges.items() for node in edge}
    for node, target in edges.items():
        merged = components[node] | components[target]
        components |= dict.fromkeys(merged, merged)

    result_df = find_connected_components(
        spark.createDataFrame(list(edges.items()), "node int, target int")
    )
    assert_same_rows(
        result_df, [(node, min(component)) for node, component in components.items()]
    )


def test_graph_operators_handle_empty_input(spark):
    empty_df = spark.range(0).selectExpr(
        "id AS node", "id AS target", "struct(id AS node) AS parent"
    )
    assert (
        find_roots(empty_df).count()
        == find_connected_components(empty_df.drop("parent")).count()
        == 0
    )


def test_row_index_is_consecutive_when_group_spans_partitions(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 2000, 0, id div 100) AS team", "3000 - id AS rank"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        indexed_df = with_row_index(df, "place", "team", ["rank"])
    expected = [(0, 3000 - n, 1999 - n) for n in range(2000)]
    expected += [(n // 100, 3000 - n, 99 - n % 100) for n in range(2000, 3000)]
    assert_same_rows(indexed_df, expected)


def test_suffix_join_matches_literal_suffix_within_subject(spark):
    texts = [
        (1, "Condition/112"),
        (1, "2"),
        (1, None),
        (1, "né/é"),
        (2, "Condition/12"),
    ]
    ids = [
        (1, "12"),
        (1, "12"),
        (1, "112"),
        (1, "2"),
        (1, ""),
        (1, "é"),
        (1, None),
        (3, "12"),
    ]
    joined_df = suffix_join(
        spark.createDataFrame(texts, "subject_key int, text string"),
        "text",
        spark.createDataFrame(ids, "subject_key int, id string"),
        "id",
    )
    pairs = [
        (left_key, t, i)
        for left_key, t in texts
        for right_key, i in set(ids)
        if left_key == right_key and None not in (t, i)
    ]
    expected = [
        (subject, text, suffix)
        for subject, text, suffix in pairs
        if text.endswith(suffix)
    ]
    assert_same_rows(joined_df.select("subject_key", "text", "id"), expected)


def test_duplicate_keys_return_null_or_raise_in_strict_mode(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "key int, value string")
    assert_same_rows(
        get_single_row_per_key(df, ["key"], "n"), [(1, 1, "a"), (2, 2, None)]
    )
    with pytest.raises(PySparkException, match="at most one row"):
        get_single_row_per_key(df, ["key"], "n", strict=True).collect()


def test_multiple_elements_return_null_or_raise_in_strict_mode(spark):
    df = spark.createDataFrame([(None,), ([],), ([1],), ([1, 1],)], "items array<int>")
    assert_same_rows(
        df.select(single_element("items")), [(None,), (None,), (1,), (None,)]
    )
    with pytest.raises(PySparkException, match="at most one element"):
        df.select(single_element("items", strict=True)).collect()


@pytest.mark.parametrize("records_fit_a_task", [False, True])
def test_matches_within_tolerance_are_flagged_with_or_without_join(
    spark, records_fit_a_task
):
    cases = [
        ("2019-03-01T10:00:00Z", "2019-03-02T09:00:00Z", True),
        ("2019-03-01T10:00:00Z", "2019-02-28T11:00:00Z", True),
        ("2019-03-01T10:00:00Z", "2019-03-02T11:00:00Z", False),
        ("2019-03-01", "2019-03-01", True),
        ("2019-03-01", "2019-03", False),
        ("2019-03-01", None, False),
        (None, "2019-03-01", False),
    ]
    rows = [
        (subject, is_anchor, anchor_time if is_anchor else candidate_time)
        for subject, (anchor_time, candidate_time, _) in enumerate(cases)
        for is_anchor in (True, True, False, False)
    ]
    df = spark.createDataFrame(rows, "subject_key long, asks boolean, written string")
    flagged_df = flag_within_tolerance(
        with_moment(df, "taken", "written"),
        "paired",
        keep=F.col("asks"),
        partner=~F.col("asks"),
        time=Moment.column("taken"),
        tolerance=DAY,
        records_fit_a_task=records_fit_a_task,
    )
    expected = [(subject, has_match) for subject, (*_, has_match) in enumerate(cases)]
    assert_same_rows(flagged_df.select("subject_key", "paired"), expected * 2)
