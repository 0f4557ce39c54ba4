"""Cervical cancer screening.

Women aged 23 to 64 with an outpatient visit should have had a Pap test in the last three years or,
from age 30, a Pap/HPV co-test in the last five. Patients in hospice care or without a cervix are
excluded. The numerator and exclusion are reported for every patient regardless of eligibility; the
denominator is applied when computing rates.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria import demographics, hospice
from cohortflow.criteria.encounters import HAS_VISIT, OUTPATIENT_SETS
from cohortflow.criteria.history import ONSET, PERFORMED, get_completed_procedures
from cohortflow.criteria.results import EFFECTIVE
from cohortflow.functions.ages import age_in_years
from cohortflow.functions.choices import Choice
from cohortflow.functions.moments import DAY, MeasurementPeriod
from cohortflow.operators.asof import flag_within_tolerance
from cohortflow.operators.relational import with_computed_columns
from cohortflow.operators.times import with_interval, with_moment
from cohortflow.plans.definitions import (
    BIRTH,
    Evidence,
    Items,
    Measure,
    Value,
    age_at_start,
)
from cohortflow.sources.charts import ChartSelection
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore

TEST_FLAGS = {"is_pap": "pap-test", "is_hpv": "hpv-test"}
TEST_VALUESETS = tuple(TEST_FLAGS.values())
COTEST_TOLERANCE = DAY
COTEST_MIN_AGE = 30


def filter_tests_with_results(tests_df: DataFrame) -> DataFrame:
    """Return the observations that have a result, with their `effective` interval.

    The input must already have the `TEST_FLAGS` columns.
    """
    reported_df = tests_df.where(
        "status IN ('final', 'amended', 'corrected', 'preliminary')"
    )
    results_df = reported_df.where(Choice.of(tests_df, "value").is_present)
    return with_interval(results_df, "effective").select(
        *IDENTITY_COLUMNS, "effective", *TEST_FLAGS
    )


def flag_hpv_cotests(
    tests_df: DataFrame, records_fit_a_task: bool = False
) -> DataFrame:
    """Return the Pap tests, flagged `cotested` if an HPV test starts within a day of their start."""
    return flag_within_tolerance(
        tests_df,
        "cotested",
        keep=F.col("is_pap"),
        partner=F.col("is_hpv"),
        time=EFFECTIVE.start,
        tolerance=COTEST_TOLERANCE,
        records_fit_a_task=records_fit_a_task,
    )


def pap_tests(store: ClinicalStore) -> DataFrame:
    """Return deduplicated Pap tests that have a result, with `effective` and `of_cotest_age`."""
    return _with_cotest_age_flag(store, get_reported_tests(store).where("is_pap"))


def paired_pap_tests(store: ClinicalStore) -> DataFrame:
    """Return the same rows as `pap_tests`, with an added `cotested` flag."""
    return _with_cotest_age_flag(
        store, flag_hpv_cotests(get_reported_tests(store), store.records_fit_a_task)
    )


def get_reported_tests(store: ClinicalStore) -> DataFrame:
    """Return deduplicated Pap and HPV tests that have a result."""
    return store.distinct(
        filter_tests_with_results(store.retrieve("Observation", **TEST_FLAGS))
    )


def _with_cotest_age_flag(store: ClinicalStore, tests_df: DataFrame) -> DataFrame:
    with_birth_df = with_moment(store.with_birth_date(tests_df), "birth", "birth_date")
    age_lower_bound = age_in_years(BIRTH, EFFECTIVE.start).lo
    return with_computed_columns(
        with_birth_df, of_cotest_age=f"{age_lower_bound} >= {COTEST_MIN_AGE}"
    )


def within_3_years(period: MeasurementPeriod) -> Column:
    return EFFECTIVE.end.in_years_before(3, period.end)


def within_5_years(period: MeasurementPeriod) -> Column:
    return EFFECTIVE.end.in_years_before(5, period.end) & F.col("of_cotest_age")


def congenital_absences(store: ClinicalStore) -> DataFrame:
    """Return active conditions for congenital absence of the cervix, with their `onset`."""
    conditions_df = store.with_code(
        store.retrieve("Condition"), "code", "absent-cervix"
    )
    active_df = store.with_code(conditions_df, "clinical_status", "condition-active")
    return with_interval(store.with_birth_date(active_df), "onset")


def hysterectomies(store: ClinicalStore) -> DataFrame:
    return get_completed_procedures(store, "hysterectomy")


absent_cervix = Evidence(congenital_absences, lambda period: ONSET.start < period.end)
hysterectomy_before_end = Evidence(
    hysterectomies, lambda period: PERFORMED.end < period.end
)
any_pap_test = Evidence(paired_pap_tests, distinct=True)
pap_before_end = any_pap_test.where(lambda period: EFFECTIVE.end < period.end)
pap_in_3_years = any_pap_test.where(within_3_years)
pap_in_5_years = any_pap_test.where(within_5_years)

POPULATION = (
    Value("is_female", "gender = 'female'"),
    Value("age_in_range", lambda _, period: age_at_start(period).between(23, 64)),
    HAS_VISIT,
    Value(
        "initial_population",
        "is_female AND age_in_range AND has_visit",
        title="Initial Population",
    ),
)
EXCLUSION = (
    Items("absent_cervix", absent_cervix, title="Absence of Cervix"),
    Items("hysterectomy", hysterectomy_before_end, title="Surgical Absence of Cervix"),
    *hospice.DEFINITIONS,
    Value(
        "denominator_exclusion",
        "has_hospice OR absent_cervix_count > 0 OR hysterectomy_count > 0",
        title="Denominator Exclusion",
    ),
)
NUMERATOR = (
    Items("pap", any_pap_test, title="Pap Test with Results"),
    Items("pap_3y", pap_in_3_years, title="Pap Test Within 3 Years"),
    Items("pap_5y", pap_in_5_years, title="PapTest Within 5 Years"),
    Items(
        "cotest",
        pap_in_5_years,
        where="cotested",
        title="Pap Test With HPV Within 5 Years",
    ),
    Value("numerator", "pap_3y_count > 0 OR cotest_count > 0", title="Numerator"),
)
OUTCOME = (
    *POPULATION,
    Value("denominator", "initial_population", title="Denominator"),
    *EXCLUSION,
    *NUMERATOR,
    Value(
        "screening_outcome",
        """CASE WHEN denominator IS NULL THEN 'unknown' WHEN NOT denominator THEN 'not_eligible'
            WHEN denominator_exclusion THEN 'excluded' WHEN numerator THEN 'screened'
            ELSE 'gap' END""",
    ),
)

# For jobs that only need flags and counts: omits supplemental data and resource JSON for lists.
OUTCOME_ONLY = Measure(
    "cervical-screening-outcome",
    "1.0.0",
    definitions=OUTCOME,
    valuesets=(*OUTPATIENT_SETS, *hospice.VALUESETS, "hysterectomy", *TEST_VALUESETS),
    selection=ChartSelection(
        (
            "Patient",
            "Encounter",
            "Observation",
            "Condition",
            "Procedure",
            "ServiceRequest",
        ),
        observation_sets=TEST_VALUESETS,
        unread=(
            "abatement",
            "category",
            "diagnoses",
            "locations",
            "reason_code",
            "recorded_date",
        ),
    ),
)

MEASURE = Measure(
    "cervical-screening",
    OUTCOME_ONLY.version,
    definitions=(*OUTCOME, *demographics.DEFINITIONS),
    valuesets=(*OUTCOME_ONLY.valuesets, *demographics.VALUESETS),
    selection=replace(
        OUTCOME_ONLY.selection,
        resource_types=(*OUTCOME_ONLY.selection.resource_types, "Coverage"),
        json_types=("Observation", "Condition", "Procedure", "Coverage"),
    ),
)
