"""Measure scores for the population, by stratum, period, sender and facility."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria import demographics
from cohortflow.criteria.encounters import VISIT
from cohortflow.criteria.locations import get_encounter_facilities
from cohortflow.functions.moments import MeasurementPeriod, Moment
from cohortflow.measures import screening, statin
from cohortflow.operators.relational import get_last_row_per_key, union_all
from cohortflow.plans.definitions import Aggregate
from cohortflow.plans.evaluation import evaluate, evaluate_periods
from cohortflow.sources.bundles import REJECTED_CONDITION
from cohortflow.sources.store import ClinicalStore

NO_STRATUM = "(none)"

_SCREENING_COUNTS = {
    "denominator_count": "denominator",
    "excluded_count": "screening_outcome = 'excluded'",
    "screened_count": "screening_outcome = 'screened'",
}
_SCREENING_RATE = "try_divide(screened_count, denominator_count - excluded_count)"


def screening_by_stratum(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Compute the screening rate overall and by sex, race, ethnicity and payer.

    A patient is counted once in each of their strata, or under "(none)" if a dimension is missing.
    """
    # The collected set is bounded by the payer value set, however many coverages a patient has.
    payer_codes = Aggregate(
        "payer_codes", demographics.payer_evidence, F.collect_set, "payer_code"
    )
    attributes = (
        demographics.SEX,
        demographics.RACE,
        demographics.ETHNICITY,
        payer_codes,
    )
    dimensions_sql = f"""map(
        'all', array('all'),
        'sex', array(sex),
        'race', {demographics.distinct_codes_sql("race")},
        'ethnicity', {demographics.distinct_codes_sql("ethnicity")},
        'payer', payer_codes)"""
    return (
        evaluate(store, (*screening.OUTCOME, *attributes), period)
        .selectExpr("*", f"explode({dimensions_sql}) AS (dimension, strata)")
        .withColumn("stratum", F.explode_outer("strata"))
        .fillna(NO_STRATUM, ["stratum"])
        .groupBy("dimension", "stratum")
        .agg(
            *_build_conditional_counts(
                patient_count="true",
                unknown_count="denominator IS NULL",
                **_SCREENING_COUNTS,
            )
        )
        .withColumn("rate", F.expr(_SCREENING_RATE))
    )


def screening_by_year(store: ClinicalStore, years: Sequence[int]) -> DataFrame:
    """Compute the screening rate for each calendar year in a single pass over the evidence."""
    periods = [MeasurementPeriod.of_year(year) for year in years]
    results = evaluate_periods(store, screening.OUTCOME, periods)
    # A placeholder row keeps each year in the report even if there are no patients.
    years_df = results.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(years))).alias("measure_year")
    )
    is_cotest_only = "screening_outcome = 'screened' AND pap_3y_count = 0"
    return (
        union_all(
            [results.withColumn("measure_year", F.year("period_start")), years_df]
        )
        .groupBy("measure_year")
        .agg(
            *_build_conditional_counts(
                **_SCREENING_COUNTS, cotest_only_count=is_cotest_only
            )
        )
        .withColumn("rate", F.expr(_SCREENING_RATE))
    )


def screening_by_sender(files: DataFrame, results: DataFrame) -> DataFrame:
    """Build a scorecard per sender from all file outcomes and the results of readable files.

    Patients are deduplicated per sender, keeping the result from the latest file.
    """
    latest_results_df = get_last_row_per_key(
        results.where("patient_id IS NOT NULL").select(
            "sender", "patient_id", "modified_at", "file_path", "screening_outcome"
        ),
        keys=["sender", "patient_id"],
        order=["modified_at", "file_path"],
    )
    counts = _build_conditional_counts(
        file_count="outcome IS NOT NULL",
        rejected_count=REJECTED_CONDITION,
        patient_count="screening_outcome IS NOT NULL",
        eligible_count="screening_outcome IN ('screened', 'gap')",
        screened_count="screening_outcome = 'screened'",
    )
    return (
        union_all([files.select("sender", "outcome"), latest_results_df])
        .groupBy("sender")
        .agg(*counts)
        .withColumn("rate", F.try_divide("screened_count", "eligible_count"))
    )


def statin_by_facility(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Compute the statin rate by facility and UTC discharge quarter (0 is the whole period)."""
    join_keys = ["subject_key", "resource_key"]
    facilities = get_encounter_facilities(store, "non-elective-inpatient").select(
        *join_keys, "facility_id"
    )
    stays = statin.evaluate_stays(store, period).join(facilities, join_keys, "left")
    quarter = F.quarter(Moment.at(VISIT.end.hi).date)
    outcome_sql = """CASE WHEN denominator_exclusion THEN 'excluded' WHEN numerator THEN 'met'
        WHEN denominator_exception THEN 'excepted' ELSE 'missed' END AS verdict"""
    outcome_conditions = {
        f"{v}_count": f"verdict = '{v}'"
        for v in ("excluded", "met", "excepted", "missed")
    }
    return (
        stays.fillna(NO_STRATUM, ["facility_id"])
        .select(
            "facility_id",
            F.explode(F.array(quarter, F.lit(0))).alias("quarter"),
            F.expr(outcome_sql),
        )
        .groupBy("facility_id", "quarter")
        .agg(*_build_conditional_counts(stay_count="true", **outcome_conditions))
        .withColumn("rate", F.expr("try_divide(met_count, met_count + missed_count)"))
    )


def _build_conditional_counts(**conditions: str) -> list[Column]:
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
