"""Hospice care during the measurement period, which excludes a patient from most measures."""

from pyspark.sql import Column, DataFrame

from cohortflow.criteria.encounters import VISIT, encounters
from cohortflow.criteria.history import PERFORMED, get_completed_procedures
from cohortflow.criteria.requests import AUTHORED, get_orders
from cohortflow.functions.concepts import first_coding
from cohortflow.functions.moments import MeasurementPeriod
from cohortflow.plans.definitions import Evidence, Exists, Value
from cohortflow.sources.store import ClinicalStore

VALUESETS = ("inpatient", "hospice-care")


def hospice_discharges(store: ClinicalStore) -> DataFrame:
    """Return finished inpatient stays whose first discharge disposition coding is hospice."""
    is_hospice_discharge = store.terminology.has_code(
        first_coding("discharge_disposition"),
        "discharge-to-home-hospice",
        "discharge-to-facility-hospice",
    )
    return (
        encounters(store, "inpatient")
        .where("status = 'finished'")
        .where(is_hospice_discharge)
    )


def hospice_orders(store: ClinicalStore) -> DataFrame:
    return get_orders(store, "ServiceRequest", "hospice-care")


def hospice_procedures(store: ClinicalStore) -> DataFrame:
    return get_completed_procedures(store, "hospice-care")


def _ends_in_period(period: MeasurementPeriod) -> Column:
    return period.may_hold("visit_period.end") & period.days.contains(VISIT.end.day)


def _is_authored_in_period(period: MeasurementPeriod) -> Column:
    return period.may_hold("authored_on") & period.days.contains(AUTHORED.day)


DEFINITIONS = (
    Exists("by_discharge", Evidence(hospice_discharges, _ends_in_period)),
    Exists("by_order", Evidence(hospice_orders, _is_authored_in_period)),
    Exists("by_procedure", Evidence(hospice_procedures, PERFORMED.overlaps)),
    Value("has_hospice", "by_discharge OR by_order OR by_procedure"),
)
