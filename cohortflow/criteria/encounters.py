"""Encounters with parsed periods, and the qualifying visits for adult measure eligibility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.ages import age_in_days, age_in_months, age_in_years
from cohortflow.functions.concepts import ConceptList
from cohortflow.functions.moments import MeasurementPeriod, Span
from cohortflow.operators.terminology import ValueSetNames
from cohortflow.operators.times import with_moment, with_period
from cohortflow.plans.definitions import BIRTH, Evidence, Exists
from cohortflow.sources.store import ClinicalStore

ENCOUNTER_TYPE = ConceptList("encounter_type")
VISIT = Span.column("visit")

OUTPATIENT_SETS = (
    "office-visit",
    "wellness-visit",
    "preventive-established",
    "preventive-initial",
    "home-care",
)


def encounters(
    store: ClinicalStore, *valuesets: str, **flags: ValueSetNames
) -> DataFrame:
    """Return encounters in any given value set (all if none), with the period parsed into `visit`."""
    return with_period(
        store.retrieve("Encounter", *valuesets, **flags), "visit", "visit_period"
    )


def finished_outpatient_visits(store: ClinicalStore) -> DataFrame:
    return encounters(store, *OUTPATIENT_SETS).where("status = 'finished'")


def _starts_and_ends_in_period(period: MeasurementPeriod) -> Column:
    # Check each bound separately: with different UTC offsets, the start date can follow the end date.
    dates_in_period = period.days.contains(VISIT.start.day) & period.days.contains(
        VISIT.end.day
    )
    return period.may_hold("visit_period.end") & dates_in_period


qualifying_visits = Evidence(finished_outpatient_visits, _starts_and_ends_in_period)

HAS_VISIT = Exists("has_visit", qualifying_visits)


def compute_encounter_ages(store: ClinicalStore) -> DataFrame:
    """Compute each encounter's `start_day` and the patient's calendar age in years, months and days.

    Ages are as of the encounter start. They are null unless the birth date and the start both
    have at least day precision and the birth date is on or before the start date.
    """
    encounter_periods = store.once(store.retrieve("Encounter"), "visit_period")
    parsed_encounters = with_period(
        store.with_birth_date(encounter_periods), "visit", "visit_period"
    )
    is_born_by_start = BIRTH.date <= VISIT.start.date
    age_functions = {
        "age_years": age_in_years,
        "age_months": age_in_months,
        "age_days": age_in_days,
    }
    return with_moment(parsed_encounters, "birth", "birth_date").withColumns(
        {"start_day": VISIT.start.date}
        | {
            name: F.when(is_born_by_start, age_fn(BIRTH, VISIT.start).least.cast("int"))
            for name, age_fn in age_functions.items()
        }
    )
