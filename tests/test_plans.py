"""Tests for query plan properties that maintain performance on large, heavily skewed data."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cohortflow import (
    Exists,
    Items,
    MeasurementPeriod,
    Moment,
    Span,
    Value,
    evaluate,
    open_store,
)
from cohortflow.criteria.encounters import qualifying_visits
from cohortflow.measures import screening
from cohortflow.operators.asof import asof_join
from cohortflow.operators.range_join import RangeLookup, aggregate_within
from cohortflow.operators.relational import join_aggregate
from cohortflow.operators.semi_join import TimeBand, semi_join
from cohortflow.plans.evaluation import evaluate_periods
from cohortflow.queries.catalog import QUERIES
from cohortflow.reports.quality import check_reference_integrity
from cohortflow.sources.charts import build_landing_rows
from cohortflow.sources.documents import read_documents
from tests.brute_force import EXPECTED
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    before_each_write,
    measure_max_shuffle_read_rows,
    get_formatted_plan,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
# With AQE disabled, exchange reuse is visible in the plan before execution.
NO_AQE_CONF = {"spark.sql.adaptive.enabled": False}
LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


def get_table_scans(df, table):
    """Return the pushed filters and read schema for each scan of a table."""
    return re.findall(
        rf"/{table}\.parquet\]\n((?:PushedFilters.*\n)?ReadSchema.*)",
        get_formatted_plan(df),
    )


def capture_query_dataframes(spark, name, data_dir):
    """Return every intermediate DataFrame a query writes, followed by its result."""
    dfs = []
    with before_each_write(dfs.append):
        dfs.append(QUERIES[name](spark, data_dir))
    return dfs


def test_definitions_and_periods_share_one_pruned_observations_scan(spark, tiny_dir):
    periods = [MeasurementPeriod.of_year(year) for year in (2018, 2019, 2020)]
    results_df = evaluate_periods(
        open_store(spark, tiny_dir), screening.MEASURE.definitions, periods
    )
    with settings(spark, NO_AQE_CONF):
        assert_scalable_plan(results_df)
        [scan] = get_table_scans(results_df, "observations")
    assert "In(status" in scan
    assert "code:struct<coding:array<struct<system:string,code:string>>>" in scan
    assert "issued" not in scan


def test_period_filter_is_pushed_down_to_all_encounter_scans(spark, tiny_dir):
    scans = get_table_scans(
        evaluate(open_store(spark, tiny_dir), screening.OUTCOME), "encounters"
    )
    assert scans
    assert all(
        "GreaterThanOrEqual(visit_period.end,2018-12-31)" in scan for scan in scans
    )


def test_stay_extension_uses_single_scan_without_lower_bound(spark, tiny_dir):
    with settings(spark, NO_AQE_CONF):
        [scan] = get_table_scans(
            QUERIES["hospitalizations_with_observation"](spark, tiny_dir), "encounters"
        )
    assert "locations" not in scan
    assert "LessThan(visit_period.end,2020-01-02)" in scan and "GreaterThan" not in scan


@pytest.mark.parametrize(
    ("name", "table", "bound"),
    [
        ("hospitalizations", "encounters", "visit_period.end,2018-08-30"),
        ("observations_during_stays", "observations", "effective_date_time,2018-08-30"),
        ("frailty_flags", "observations", "effective_date_time,2018-12-31"),
        ("advanced_illness_encounters", "encounters", "visit_period.start,2016-12-29"),
    ],
)
def test_lower_bound_is_pushed_down_to_all_scans(spark, tiny_dir, name, table, bound):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        scans = [
            scan
            for df in capture_query_dataframes(spark, name, tiny_dir)
            for scan in get_table_scans(df, table)
        ]
    assert scans and all(f"GreaterThanOrEqual({bound})" in scan for scan in scans)


def test_statin_evidence_is_filtered_by_cohort_and_date_range(spark, tiny_dir):
    _, extended_df, *_, assessed_df = [
        df
        for df in capture_query_dataframes(spark, "statin_measure", tiny_dir)
        if get_table_scans(df, "encounters") or get_table_scans(df, "observations")
    ]
    assert "LeftSemi" in get_formatted_plan(extended_df)
    assert get_formatted_plan(assessed_df).count("Join type: LeftSemi") >= 4
    assert (
        "GreaterThanOrEqual(issued,2018-07-31)"
        in get_table_scans(assessed_df, "observations")[0]
    )
    assert all(
        "(authored_on,2020-01-02)" in scan
        for scan in get_table_scans(assessed_df, "care_requests")
    )


def test_patient_files_are_parsed_once_and_never_shuffled(spark, tiny_dir):
    plan = get_formatted_plan(
        build_landing_rows(read_documents(spark, f"{tiny_dir}/bundle_files.parquet"))
    )
    assert "Exchange" not in plan
    assert plan.count("parseJson(concat([, ") == 1


def test_sample_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"row_number\(\), 30, Partial",
        get_formatted_plan(QUERIES["chart_review_sample"](spark, tiny_dir)),
    )


def test_join_aggregate_splits_skewed_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_formatted_plan(joined_df)


def test_patient_join_splits_skewed_subject_key(spark, odd_dir):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        ages_df = QUERIES["age_at_encounter"](spark, odd_dir)
        ages_df.collect()
        assert "skew=true" in get_formatted_plan(ages_df)


def latest_tick(ticks):
    time = F.col("time")
    return asof_join(
        ticks, ticks, "last", anchor=time, event_time=time, event=time, tolerance=9
    )


def ticks_within(ticks):
    time = Moment.at("time")
    return aggregate_within(
        ticks, RangeLookup(ticks, time, Span(time, time), {"n": (F.sum, F.lit(1))})
    )


def ticks_with_a_greater(ticks):
    band = TimeBand(Moment.at("time"), Moment.at("time"), 0, 0)
    return semi_join(
        ticks, ticks, lambda a, b: b["id"] > a["id"], band=band, decided_by="id"
    )


HOT_KEY_CONF = LOW_SKEW_THRESHOLD_CONF | {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
}


@pytest.mark.parametrize("join", [latest_tick, ticks_within, ticks_with_a_greater])
def test_skewed_subject_with_placeholder_time_is_split_across_tasks(
    spark, tmp_path, join
):
    events_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS subject_key", "IF(id % 3 = 0, 0, id) AS time", "id"
    )
    with settings(spark, HOT_KEY_CONF):
        assert (
            0
            < measure_max_shuffle_read_rows(
                spark, lambda: join(events_df).toArrow(), tmp_path
            )
            < 10_000
        )


def test_skewed_reference_id_is_split_across_tasks(spark, tiny_dir, tmp_path):
    def build_references_expr(resource_type):
        return f"array(named_struct('reference', concat('{resource_type}/', IF(id % 3 = 0, 1, id))))"

    encounters_df = spark.range(30_000, numPartitions=8).selectExpr(
        *("id AS subject_key", "'e' AS resource_id", "'e' AS resource_key"),
        f"{build_references_expr('Condition')} AS diagnoses",
        f"{build_references_expr('Location')} AS locations",
    )
    store = open_store(spark, tiny_dir).with_resources(
        lambda df: encounters_df if "diagnoses" in df.columns else df
    )
    with settings(spark, HOT_KEY_CONF):
        audit_df = check_reference_integrity(store)
        assert (
            0
            < measure_max_shuffle_read_rows(spark, audit_df.collect, tmp_path)
            < 10_000
        )


@pytest.mark.parametrize("decided_by", [None, "value"])
@pytest.mark.parametrize("reach", [None, (-40, -1), (0, 0), (5, 2000)])
def test_semi_join_returns_same_rows_for_all_strategies(spark, reach, decided_by):
    rng = random.Random(0)
    rows = [
        (
            i,
            rng.choice([1, 1, 2]),
            rng.choice(["a", "b", None]),
            lo,
            lo and lo + rng.choice([0, 9]),
        )
        + (rng.choice([None, *range(20)]),)
        for i, lo in enumerate(rng.choices([None, *range(1, 300)], k=300))
    ]

    def is_match(a, b):
        if None in (a[2], a[5], b[5]) or a[1:3] != b[1:3] or abs(a[5] - b[5]) <= 12:
            return False
        return (
            not reach
            or a[3]
            and b[3]
            and a[4] + reach[0] <= b[3]
            and b[4] <= a[3] + reach[1]
        )

    schema = "id int, subject_key int, kind string, lo long, hi long, value int"
    df = spark.createDataFrame(rows, schema).coalesce(1)
    band = reach and TimeBand(Moment("lo", "hi"), Moment("lo", "hi"), *reach)
    matched_df = semi_join(
        df, df, lambda a, b: F.abs(a.value - b.value) > 12, ["kind"], band, decided_by
    )
    assert_same_rows(matched_df, [a for a in rows if any(is_match(a, b) for b in rows)])


def test_temporal_joins_scale_to_tens_of_billions_of_matching_pairs(spark):
    num_rows, window_size = 200_000, 100_000
    events_df = spark.range(num_rows).selectExpr("1 AS subject_key", "id")
    expected = sum(min(n, window_size) + 1 for n in range(num_rows))

    window = Span(Moment.at(f"id - {window_size}"), Moment.at("id"))
    aggregated_df = aggregate_within(
        events_df,
        RangeLookup(events_df, Moment.at("id"), window, {"n": (F.sum, F.lit(1))}),
    )
    assert aggregated_df.select(F.sum("n")).first()[0] == expected

    time = F.col("id")
    latest_df = asof_join(
        events_df,
        events_df,
        "last",
        anchor=time,
        event_time=time,
        event=time,
        tolerance=window_size,
    )
    assert latest_df.select(F.sum("last_count")).first()[0] == expected


@pytest.mark.parametrize(
    "name",
    [
        "screening_measure",
        "statin_rate_by_facility",
        "land_resource_tables",
        "age_at_encounter",
    ],
)
def test_results_are_independent_of_session_config(spark, odd_dir, brute_force, name):
    conf_overrides = NO_BROADCAST_CONF | {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.ansi.enabled": False,
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with settings(spark, conf_overrides):
        assert_same_rows(
            QUERIES[name](spark, odd_dir), EXPECTED[name](brute_force(odd_dir))
        )


def test_rejects_duplicate_definition_names(spark, tiny_dir):
    definitions = [Exists("seen", qualifying_visits), Value("seen", "true")]
    with pytest.raises(ValueError, match="seen"):
        evaluate(open_store(spark, tiny_dir), definitions)


def test_rejects_collecting_unbounded_lists_from_tables(spark, tiny_dir):
    with pytest.raises(ValueError, match="patient files only"):
        evaluate(
            open_store(spark, tiny_dir),
            [Items("visit", qualifying_visits)],
            with_items=True,
        )
