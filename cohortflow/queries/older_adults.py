"""Advanced illness, frailty and long-term care queries, and a measure that reuses such criteria."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortflow.criteria import frailty, long_term_care
from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.measures import cholesterol
from cohortflow.plans.definitions import Measure
from cohortflow.plans.evaluation import evaluate
from cohortflow.queries.layout import RESOURCE_ID_COLUMNS, select_distinct_resources
from cohortflow.sources.store import open_store

FISCAL_2019 = MeasurementPeriod.of_days(date(2018, 7, 1), date(2019, 6, 30))


def advanced_illness_encounters(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return outpatient and acute inpatient advanced illness encounters from the last two years."""
    encounters = frailty.recent_illness_encounters(open_store(spark, data_dir), period)
    return encounters.select(
        *RESOURCE_ID_COLUMNS, "outpatient", "inpatient", "exact_match"
    )


def dementia_dispenses(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the dementia medications dispensed during the period or the preceding year."""
    dispenses = frailty.recent_dementia_dispenses(open_store(spark, data_dir), period)
    return select_distinct_resources(
        dispenses, frailty.DISPENSE_TIME.earliest.alias("handed_over_at")
    )


def frailty_flags(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Evaluate the five frailty indicators for each patient during the period."""
    return evaluate(open_store(spark, data_dir), frailty.FRAILTY, period)


def frailty_exclusions(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Evaluate both variants of the advanced illness and frailty exclusion for each patient."""
    results = evaluate(open_store(spark, data_dir), frailty.DEFINITIONS, period)
    return results.drop(*(indicator.name for indicator in frailty.FRAILTY_INDICATORS))


def long_term_care_periods(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the continuous intervals of residential or nursing care within the period."""
    return long_term_care.care_spells(open_store(spark, data_dir), period).selectExpr(
        "subject_key",
        "timestamp_millis(start) AS start_at",
        "timestamp_millis(end) AS end_at",
        "interval_count AS stay_count",
        "whole_days",
    )


def long_term_care_days(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return long-term care days per patient, counting overlaps once, or null if no stay exists."""
    return evaluate(open_store(spark, data_dir), long_term_care.DEFINITIONS, period)


def custom_measure(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = FISCAL_2019,
    measure: Measure = cholesterol.MEASURE,
) -> DataFrame:
    """Evaluate a measure's three populations. Defaults to cholesterol testing, July to June."""
    store = open_store(spark, data_dir)
    store.terminology.require(*measure.valuesets)
    results = evaluate(store, measure.definitions, period)
    return results.select(
        "subject_key", "denominator", "denominator_exclusion", "numerator"
    )
