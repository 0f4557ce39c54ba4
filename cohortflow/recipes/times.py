"""Recipes for parsing times and intervals and comparing them with a measurement period."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.criteria.coverage import COVERAGE_PERIOD, coverages
from cohortflow.criteria.encounters import VISIT, encounters
from cohortflow.criteria.history import (
    ABATEMENT,
    ONSET,
    PERFORMED,
    PREVALENCE,
    get_completed_procedures,
    get_prevalence_periods,
)
from cohortflow.criteria.requests import AUTHORED, get_orders
from cohortflow.criteria.results import EFFECTIVE, ISSUED, ldl_results
from cohortflow.criteria.stays import inpatient_stays
from cohortflow.functions.choices import Choice
from cohortflow.functions.moments import (
    CALENDAR_2019,
    MeasurementPeriod,
    Moment,
    Span,
    day_of_or_day_after,
)
from cohortflow.operators.times import with_interval, with_moment
from cohortflow.plans.definitions import age_at_start
from cohortflow.queries.layout import RESOURCE_ID_COLUMNS, select_distinct_resources
from cohortflow.sources.store import open_store


def cover_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer coverage's start and end timestamps, with null for an unbounded side."""
    valid_coverages = coverages(open_store(spark, data_dir)).where("cover IS NOT NULL")
    return select_distinct_resources(valid_coverages, *COVERAGE_PERIOD.timestamps())


def observation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's effective interval and the choice type it was recorded as."""
    observations = open_store(spark, data_dir).retrieve("Observation")
    choice_type = Choice.of(observations, "effective").form.alias("form")
    return select_distinct_resources(
        with_interval(observations, "effective"), choice_type, *EFFECTIVE.timestamps()
    )


def allergy_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allergy's onset interval, including onsets recorded as an age."""
    allergies = _load_with_interval(spark, data_dir, "AllergyIntolerance", "onset")
    return select_distinct_resources(allergies, *ONSET.timestamps())


def abated_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abatement interval of each condition that has one."""
    conditions = _load_with_interval(spark, data_dir, "Condition", "abatement")
    return select_distinct_resources(
        conditions.where("abatement IS NOT NULL"), *ABATEMENT.timestamps()
    )


def prevalent_conditions(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Flag whether each condition overlaps the period; null if a required bound is unknown.

    An open-ended side is treated as unbounded. A condition that ends before it starts yields null.
    """
    conditions = get_prevalence_periods(open_store(spark, data_dir))
    return conditions.select(
        *RESOURCE_ID_COLUMNS, PREVALENCE.overlaps(period).alias("prevalent")
    )


def preexisting_conditions(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return conditions whose onset definitely starts before the period."""
    conditions = _load_with_interval(spark, data_dir, "Condition", "onset")
    return select_distinct_resources(conditions.where(ONSET.start < period.start))


def ldl_results_in_period(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return LDL results whose issued timestamp falls within the period."""
    results = ldl_results(open_store(spark, data_dir)).where(period.contains(ISSUED))
    return select_distinct_resources(results, ISSUED.earliest.alias("issued_at"))


def prescriptions_in_period(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return prescriptions authored within the period, using the prescriber's local date."""
    prescriptions = get_orders(open_store(spark, data_dir), "MedicationRequest")
    return select_distinct_resources(
        prescriptions.where(period.days.contains(AUTHORED.day)), "authored_on"
    )


def emergency_visits_ending_in_period(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return emergency visits that end in the period, regardless of start time."""
    visits = encounters(open_store(spark, data_dir), "ed-visit")
    return select_distinct_resources(
        visits.where(period.contains(VISIT.end)), *VISIT.timestamps()
    )


def coverages_in_force(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return payer coverages that overlap the period."""
    return select_distinct_resources(
        coverages(open_store(spark, data_dir)).where(COVERAGE_PERIOD.overlaps(period))
    )


def recent_procedures(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return completed procedures that ended in the two years before period end."""
    procedures = get_completed_procedures(open_store(spark, data_dir))
    recent = procedures.where(
        PERFORMED.end.in_years_before(2, period.end, inclusive=True)
    )
    return select_distinct_resources(recent, PERFORMED.end.latest.alias("end_at"))


def bed_time_in_period(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the intersection of each inpatient stay with the period."""
    stays = encounters(open_store(spark, data_dir), "inpatient")
    clipped_stays = stays.withColumn("part", VISIT.clipped_to(period)).where(
        "part IS NOT NULL"
    )
    return select_distinct_resources(
        clipped_stays,
        *Span(Moment.at("part.start"), Moment.at("part.end")).timestamps()
    )


def follow_up_windows(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return each inpatient stay's follow-up visit window: one calendar month from discharge."""
    follow_up_window = Span(VISIT.end, VISIT.end.plus_months(1))
    stays = inpatient_stays(open_store(spark, data_dir), period)
    return stays.select(
        *RESOURCE_ID_COLUMNS, *follow_up_window.timestamps("opens_at", "closes_at")
    )


def encounter_midnights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each encounter's start time to local midnight."""
    midnight = VISIT.start.midnight.earliest.alias("midnight_at")
    return select_distinct_resources(encounters(open_store(spark, data_dir)), midnight)


def encounter_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's length in days, counted as midnights crossed."""
    return select_distinct_resources(
        encounters(open_store(spark, data_dir)), VISIT.length_days.alias("length_days")
    )


def ages_at_period_start(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return each patient's min and max age in years at period start, given their birth date."""
    patients = with_moment(open_store(spark, data_dir).patients, "birth", "birth_date")
    age = age_at_start(period)
    return patients.select(
        "subject_key", age.least.alias("min_age"), age.greatest.alias("max_age")
    )


def order_response_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service order's fulfillment window: the day it was authored and the next day."""
    service_orders = get_orders(open_store(spark, data_dir), "ServiceRequest")
    return select_distinct_resources(
        service_orders,
        *day_of_or_day_after(AUTHORED).timestamps("opens_at", "closes_at")
    )


def _load_with_interval(
    spark: SparkSession, data_dir: str, resource_type: str, choice: str
) -> DataFrame:
    store = open_store(spark, data_dir)
    return with_interval(store.with_birth_date(store.retrieve(resource_type)), choice)
