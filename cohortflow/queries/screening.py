"""Cervical cancer screening criteria, measure results and reports over the typed tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortflow.criteria import hospice
from cohortflow.criteria.encounters import VISIT, qualifying_visits
from cohortflow.criteria.history import ONSET, PERFORMED
from cohortflow.criteria.results import EFFECTIVE
from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.jobs.linkage import link_records
from cohortflow.jobs.restatement import restate_screening
from cohortflow.measures import screening
from cohortflow.plans.evaluation import evaluate, list_items
from cohortflow.queries.layout import (
    RESOURCE_ID_COLUMNS,
    select_distinct_resources,
    resolve_output_dir,
)
from cohortflow.reports import coding, outreach, rates
from cohortflow.sources.store import open_store
from cohortflow.storage import publish

SUPPLEMENTAL_COLUMNS = ("sex", "race_codes", "ethnicity_codes", "payer_count")
SCREENING_COLUMNS = (
    "initial_population",
    "denominator",
    "denominator_exclusion",
    "numerator",
    "pap_count",
    "pap_3y_count",
    "pap_5y_count",
    "cotest_count",
    "absent_cervix_count",
    "hysterectomy_count",
    *SUPPLEMENTAL_COLUMNS,
)
CLINICAL_ALIASES = {
    "http://terms.example/cs/clinical-ext": "http://terms.example/cs/clinical"
}


def qualifying_encounters(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the finished outpatient visits whose start and end dates fall within the period."""
    return select_distinct_resources(
        qualifying_visits(open_store(spark, data_dir), period), *VISIT.timestamps()
    )


def hospice_flags(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return each patient's hospice care flags, one per evidence type."""
    return evaluate(open_store(spark, data_dir), hospice.DEFINITIONS, period)


def screening_population(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Evaluate each patient's screening eligibility. Null means the record is inconclusive."""
    return evaluate(open_store(spark, data_dir), screening.POPULATION, period)


def pap_test_evidence(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return Pap tests that have a result, flagging those definitely in each lookback window."""
    lookbacks = {
        "within_3_years": screening.within_3_years(period),
        "within_5_years": screening.within_5_years(period),
    }
    tests = screening.pap_tests(open_store(spark, data_dir)).withColumns(lookbacks)
    return tests.select(
        *RESOURCE_ID_COLUMNS, *EFFECTIVE.timestamps(), *lookbacks
    ).fillna(False)


def pap_hpv_cotests(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return Pap tests in the five-year lookback window that have an HPV test within one day."""
    tests = screening.pap_in_5_years(open_store(spark, data_dir), period).where(
        "cotested"
    )
    return tests.select(
        *RESOURCE_ID_COLUMNS, EFFECTIVE.start.earliest.alias("start_at")
    )


def absence_of_cervix(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return active congenital absence of cervix conditions with onset before the period end."""
    conditions = screening.absent_cervix(open_store(spark, data_dir), period)
    return select_distinct_resources(
        conditions, ONSET.start.earliest.alias("onset_start")
    )


def surgical_absence_of_cervix(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the hysterectomies completed before the period end."""
    procedures = screening.hysterectomy_before_end(open_store(spark, data_dir), period)
    return select_distinct_resources(procedures, PERFORMED.end.latest.alias("end_at"))


def screening_exclusions(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return each patient's screening exclusion flag and exclusion reasons."""
    return evaluate(
        open_store(spark, data_dir), screening.EXCLUSION, period
    ).selectExpr(
        "subject_key",
        "absent_cervix_count",
        "hysterectomy_count",
        "has_hospice",
        "denominator_exclusion AS excluded",
    )


def screening_measure(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Evaluate all screening measure definitions for each patient and write the results table."""
    results = evaluate(
        open_store(spark, data_dir), screening.MEASURE.definitions, period
    )
    return publish(results.select("subject_key", *SCREENING_COLUMNS), output)


def screening_evidence(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the source resources for the screening measure's counts, for lineage tracing."""
    return list_items(open_store(spark, data_dir), screening.MEASURE.published, period)


def screening_rate_summary(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Compute the screening rate overall and stratified by sex, race, ethnicity and payer."""
    return rates.screening_by_stratum(open_store(spark, data_dir), period)


def screening_rate_by_year(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2017, 2018, 2019, 2020)
) -> DataFrame:
    """Compute the screening rate for each given calendar year, for trend analysis."""
    return rates.screening_by_year(open_store(spark, data_dir), years)


def screening_care_gaps(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Write an outreach table of eligible patients who have not been screened."""
    return publish(outreach.find_care_gaps(open_store(spark, data_dir), period), output)


def chart_review_sample(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Draw a reproducible, weighted sample of 30 eligible patients per screening outcome."""
    return outreach.chart_review_sample(open_store(spark, data_dir), period)


def linked_patient_screening(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Evaluate screening for each person using the evidence from all of their linked records."""
    linked = link_records(
        open_store(spark, data_dir), resolve_output_dir(spark, output)
    )
    results = evaluate(
        linked, screening.OUTCOME, period, keep=["subject_key", "record_count"]
    )
    return results.selectExpr(
        "subject_key AS person_key",
        "record_count",
        "initial_population",
        "denominator_exclusion",
        "numerator",
        "pap_count",
    )


def system_alias_impact(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    system_aliases: Mapping[str, str] = CLINICAL_ALIASES,
) -> DataFrame:
    """Compare the screening exclusions with and without code system aliases applied."""
    return coding.compute_alias_impact(
        open_store(spark, data_dir), system_aliases, period
    )


def late_data_restatement(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Return each patient's screening result at period end and restated with late-arriving data."""
    return restate_screening(
        open_store(spark, data_dir), resolve_output_dir(spark, output), period
    )
