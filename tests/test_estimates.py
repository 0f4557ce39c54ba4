"""Tests of approximate aggregates against exact results and models against held-out labels."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortflow import CALENDAR_2019, MeasurementPeriod, open_store
from cohortflow.models.length_of_stay import run_length_of_stay_model
from cohortflow.models.screening_gap import run_gap_model
from cohortflow.queries.catalog import QUERIES
from tests.brute_force import EXPECTED
from tests.brute_force.from_tables import get_matching_valuesets
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_approx_cohort_sizes_are_close_to_exact_counts(
    spark, brute_force, request, folder
):
    data = brute_force(request.getfixturevalue(folder))
    subjects = defaultdict(set)
    for record in data.subjects:
        for resource in record.resources:
            for url in get_matching_valuesets(resource, data.valuesets):
                for year in (0, resource["last_updated"].year):
                    subjects[url, year].add(record.key)

    rows = QUERIES["approx_patients_per_valueset"](spark, data.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(subjects)
    for url, year, estimate in rows:
        assert estimate == pytest.approx(len(subjects[url, year]), rel=0.03)


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_approx_percentile_rank_error_is_within_one_percent(
    spark, brute_force, request, folder
):
    data = brute_force(request.getfixturevalue(folder))
    groups = defaultdict(list)
    for record in data.subjects:
        for observation in record.find("Observation", status="final amended"):
            value, unit = map(
                (observation["value_quantity"] or {}).get, ("value", "unit")
            )
            for url in (
                get_matching_valuesets(observation, data.valuesets)
                if None not in (value, unit)
                else []
            ):
                groups[url, unit].append(value)

    rows = QUERIES["approx_result_percentiles"](spark, data.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for url, unit, count, min_value, max_value, *estimates in rows:
        values = sorted(groups[url, unit])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            lower_bound = values[max(math.floor((quantile - 0.01) * count) - 1, 0)]
            upper_bound = values[min(math.ceil((quantile + 0.01) * count), count - 1)]
            assert float(lower_bound) <= estimate <= float(upper_bound)


def test_gap_model_meets_auc_threshold_on_held_out_year(
    spark, large_dir, brute_force, tmp_path
):
    run = run_gap_model(open_store(spark, large_dir), 2019, str(tmp_path))
    outcomes = {r.key: r.screening().outcome for r in brute_force(large_dir).patients}
    cohort = [
        (key, outcome == "gap")
        for key, outcome in outcomes.items()
        if outcome in ("gap", "screened")
    ]
    assert_same_rows(run.scores.select("subject_key", "is_gap"), cohort)

    scores = run.scores.collect()
    positives = [row.gap_probability for row in scores if row.is_gap]
    negatives = [row.gap_probability for row in scores if not row.is_gap]
    auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert auc >= 0.8
    assert run.metrics.first().area_under_roc == pytest.approx(auc, abs=0.002)


def test_gap_model_has_no_data_leakage_from_prediction_year(
    spark, sample_dir, tmp_path
):
    def drop_prediction_year_observations(df):
        is_recent_observation = (F.col("resource_type") == "Observation") & (
            F.year("last_updated") >= 2019
        )
        effective_time = F.coalesce(
            "effective_date_time", "effective_instant", F.lit("")
        )
        in_prediction_year = is_recent_observation & effective_time.between(
            "2019-02", "2020"
        )
        return df.where(~in_prediction_year) if "issued" in df.columns else df

    store = open_store(spark, sample_dir)
    full_scores, filtered_scores = (
        sorted(run_gap_model(input_store, 2019, str(tmp_path)).scores.collect())
        for input_store in (
            store,
            store.with_resources(drop_prediction_year_observations),
        )
    )
    assert [row.is_gap for row in filtered_scores] != [
        row.is_gap for row in full_scores
    ]
    assert [row.gap_probability for row in filtered_scores] == pytest.approx(
        [row.gap_probability for row in full_scores]
    )


def test_length_of_stay_model_beats_median_baseline(spark, large_dir, tmp_path):
    run = run_length_of_stay_model(
        open_store(spark, large_dir), CALENDAR_2019, str(tmp_path)
    )
    mae = statistics.mean(
        abs(row.length_days - row.expected_days) for row in run.scores.collect()
    )
    metrics = run.metrics.first()
    assert metrics.mean_absolute_error == pytest.approx(mae)
    assert mae < metrics.baseline_error


def test_every_stay_is_scored_despite_missing_features(spark, odd_dir, brute_force):
    scores_df = QUERIES["length_of_stay_model"](spark, odd_dir)
    stays = EXPECTED["inpatient_encounters"](brute_force(odd_dir))
    range_check_df = scores_df.withColumn(
        "expected_days", F.col("expected_days").between(0, 120)
    )
    assert_same_rows(
        range_check_df, [(key, stay, days, True) for key, stay, _, _, days in stays]
    )


def test_length_of_stay_model_handles_empty_training_set(spark, tiny_dir, tmp_path):
    period = MeasurementPeriod.of_year(1900)
    run = run_length_of_stay_model(open_store(spark, tiny_dir), period, str(tmp_path))
    assert run.scores.isEmpty()
