"""Statin-after-stroke queries over the typed tables: cohorts, measure results and rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.criteria import stroke
from cohortflow.criteria.encounters import VISIT
from cohortflow.criteria.history import ONSET
from cohortflow.criteria.requests import AUTHORED
from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.measures import statin
from cohortflow.plans.evaluation import evaluate, list_items
from cohortflow.queries.layout import RESOURCE_ID_COLUMNS, select_distinct_resources
from cohortflow.reports import rates
from cohortflow.sources.store import open_store
from cohortflow.storage import publish


def non_elective_encounters(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return non-elective stays of at most 120 days ending in the period, regardless of status."""
    stays = stroke.get_non_elective_stays(open_store(spark, data_dir), period)
    return select_distinct_resources(
        stays, "status", VISIT.length_days.alias("length_days")
    )


def statin_population(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Flag whether each patient is an adult at period start or had a stroke stay as an adult."""
    return evaluate(open_store(spark, data_dir), statin.POPULATION, period)


def stroke_encounters(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return non-elective stroke stays with their cohort membership flags."""
    return stroke.stroke_stays(open_store(spark, data_dir), period).select(
        *RESOURCE_ID_COLUMNS,
        "condition_id",
        VISIT.length_days.alias("length_days"),
        "ischemic",
        "hemorrhagic",
        "adult",
        "in_denominator",
    )


def comfort_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of ordered and performed comfort care across resource types."""
    occurred_at = stroke.OCCURRED.earliest.alias("occurred_at")
    measures = stroke.comfort_measures(open_store(spark, data_dir))
    return measures.select(
        "subject_key", "resource_type", "resource_id", occurred_at
    ).distinct()


def statin_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discharge statin orders, flagging those with a reason for not giving the drug."""
    orders = statin.discharge_orders(open_store(spark, data_dir))
    return select_distinct_resources(
        orders, AUTHORED.earliest.alias("authored_at"), "not_given"
    )


def statin_allergies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statin allergies that are current and not refuted."""
    return select_distinct_resources(
        statin.statin_allergies(open_store(spark, data_dir)),
        "confirmed",
        F.expr("onset IS NOT NULL AS has_onset"),
        ONSET.start.earliest.alias("onset_start"),
    )


def stroke_max_ldl(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the max LDL per ischemic stroke stay, from 30 days before admission to discharge."""
    stays = statin.compute_max_ldl(open_store(spark, data_dir), period)
    return stays.select(*RESOURCE_ID_COLUMNS, "ldl_count", "max_ldl", "low_ldl")


def statin_exclusions(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return ischemic stroke stays excluded by discharge disposition or comfort care."""
    stays = statin.compute_exclusions(open_store(spark, data_dir), period).where(
        "denominator_exclusion"
    )
    return stays.select(*RESOURCE_ID_COLUMNS, "by_disposition", "by_comfort")


def statin_exceptions(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return ischemic stroke stays with an accepted reason for not prescribing a statin."""
    stays = statin.compute_exceptions(open_store(spark, data_dir), period).where(
        "denominator_exception"
    )
    return stays.select(
        *RESOURCE_ID_COLUMNS, "by_not_given", "by_allergy", "by_low_ldl"
    )


def statin_measure(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Evaluate the statin measure for each adult ischemic stroke stay and write it to a table."""
    stays = statin.evaluate_stays(open_store(spark, data_dir), period).select(
        *RESOURCE_ID_COLUMNS,
        *VISIT.timestamps(),
        "denominator_exclusion",
        "denominator_exception",
        "numerator",
    )
    return publish(stays, output)


def statin_evidence(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the resources in each statin measure list, for tracing results to their source."""
    return list_items(open_store(spark, data_dir), statin.MEASURE.published, period)


def statin_rate_by_facility(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Compute the statin rate per facility and discharge quarter, with totals as quarter 0."""
    return rates.statin_by_facility(open_store(spark, data_dir), period)
