"""Stroke cohorts and their measure exclusions: comfort care and discharge dispositions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria.diagnoses import (
    has_multiple_principal_diagnoses,
    principal_reference,
)
from cohortflow.criteria.encounters import VISIT, encounters
from cohortflow.criteria.requests import get_orders
from cohortflow.criteria.stays import is_short_stay_ending_in
from cohortflow.functions.ages import age_in_years
from cohortflow.functions.moments import MeasurementPeriod, Moment
from cohortflow.operators.relational import union_all
from cohortflow.operators.times import with_moment
from cohortflow.plans.definitions import BIRTH
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore

ADULT_AGE = 18
EXCLUDING_DISPOSITIONS = (
    "acute-transfer",
    "left-against-advice",
    "expired",
    "home-hospice",
    "facility-hospice",
)
VALUESETS = (
    "non-elective-inpatient",
    "ischemic-stroke",
    "hemorrhagic-stroke",
    "comfort-measures",
    "observation-services",
    "ed-visit",
    *EXCLUDING_DISPOSITIONS,
)

OCCURRED = Moment.column("occurred")


def get_non_elective_stays(
    store: ClinicalStore, period: MeasurementPeriod
) -> DataFrame:
    """Return non-elective stays of any status and at most 120 days that end in the period."""
    return encounters(store, "non-elective-inpatient").where(
        is_short_stay_ending_in(period)
    )


def undecidable_stays(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Return non-elective stays left out of all cohorts due to multiple principal diagnoses."""
    stays = get_non_elective_stays(store, period).where(
        has_multiple_principal_diagnoses()
    )
    return store.once(stays, "diagnoses")


def stroke_stays(
    store: ClinicalStore, period: MeasurementPeriod, *columns: str
) -> DataFrame:
    """Return non-elective stays with a principal diagnosis of stroke, flagged by cohort."""
    stays = store.once(
        get_non_elective_stays(store, period), "visit", principal_reference(), *columns
    )
    stroke_valuesets = {
        "ischemic": "ischemic-stroke",
        "hemorrhagic": "hemorrhagic-stroke",
    }
    conditions = store.targets("Condition", **stroke_valuesets)
    with_diagnosis = store.resolve(
        stays, "principal_reference", conditions, "stroke", *stroke_valuesets
    )
    strokes = store.with_birth_date(
        with_diagnosis.where("stroke.ischemic OR stroke.hemorrhagic")
    )
    is_adult = F.coalesce(age_in_years(BIRTH, VISIT.start) >= ADULT_AGE, F.lit(False))
    return (
        with_moment(strokes, "birth", "birth_date")
        .withColumn("adult", is_adult)
        .selectExpr(
            *IDENTITY_COLUMNS,
            "visit",
            *columns,
            "stroke.resource_id AS condition_id",
            "stroke.ischemic",
            "stroke.hemorrhagic",
            "adult",
            "adult AND stroke.ischemic AS in_denominator",
        )
    )


def comfort_measures(
    store: ClinicalStore, scan_period: MeasurementPeriod | None = None
) -> DataFrame:
    """Return comfort care orders and completed comfort care procedures.

    A procedure's `occurred` is set only if it has a `performed_date_time`. If `scan_period` is
    given, the scans skip rows that cannot fall within it.
    """
    orders = get_orders(store, "ServiceRequest", "comfort-measures")
    procedures = store.retrieve("Procedure", "comfort-measures").where(
        "status = 'completed'"
    )
    if scan_period:
        orders = orders.where(scan_period.may_hold("authored_on"))
        procedures = procedures.where(scan_period.may_hold("performed_date_time"))
    common_columns = [*IDENTITY_COLUMNS, "resource_type"]
    return union_all(
        [
            orders.selectExpr(*common_columns, "authored AS occurred"),
            with_moment(procedures, "occurred", "performed_date_time").select(
                *common_columns, "occurred"
            ),
        ]
    )
