"""Exclusion criteria for older patients with frailty or advanced illness."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria.encounters import VISIT, encounters
from cohortflow.criteria.requests import AUTHORED, get_requests
from cohortflow.functions.moments import MeasurementPeriod, Moment, Span
from cohortflow.functions.references import extract_reference_id
from cohortflow.operators.suffix_join import suffix_join
from cohortflow.operators.times import with_moment, with_period
from cohortflow.plans.definitions import Evidence, Exists, Items, Value, age_at_start
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore

_OUTPATIENT_SETS = ("outpatient", "observation-care", "ed-care", "nonacute-inpatient")
VALUESETS = (
    *_OUTPATIENT_SETS,
    "acute-inpatient",
    "advanced-illness",
    "dementia-medication",
    "frailty-device",
    "frailty-diagnosis",
    "frailty-encounter",
    "frailty-symptom",
)

DISPENSE_TIME = Moment.column("handed_over")


def advanced_illnesses(store: ClinicalStore) -> DataFrame:
    """Return advanced illness diagnoses, regardless of status or dates."""
    return store.retrieve("Condition", "advanced-illness")


def illness_encounters(store: ClinicalStore) -> DataFrame:
    """Return encounters that reference an advanced illness, flagged `outpatient` and `inpatient`.

    Diagnosis references are joined to condition ids by suffix, so Condition/112 also matches
    id 12. `exact_match` is true if at least one of the encounter's references matches an id exactly.
    """
    candidates = encounters(
        store, outpatient=_OUTPATIENT_SETS, inpatient="acute-inpatient"
    )
    encounter_columns = [
        *IDENTITY_COLUMNS,
        "visit_period",
        "visit",
        "outpatient",
        "inpatient",
    ]
    diagnoses = candidates.select(
        *encounter_columns, F.explode("diagnoses.reference").alias("reference")
    )
    illnesses = advanced_illnesses(store).selectExpr(
        "subject_key", "resource_id AS illness_id"
    )
    exact_match = F.bool_or(
        extract_reference_id("reference") == F.col("illness_id")
    ).alias("exact_match")
    matches = suffix_join(diagnoses, "reference", illnesses, "illness_id")
    return matches.groupBy(*encounter_columns).agg(exact_match)


def dementia_dispenses(store: ClinicalStore) -> DataFrame:
    dispenses = store.retrieve("MedicationDispense", "dementia-medication")
    return with_moment(dispenses, "handed_over", "performed_date_time")


def _starts_in_last_two_years(period: MeasurementPeriod) -> Column:
    prefilter = period.starting_earlier(2 * 366).may_hold("visit_period.start")
    return prefilter & VISIT.start.in_years_before(2, period.end)


def _is_dispensed_since_prior_year(period: MeasurementPeriod) -> Column:
    prefilter = period.starting_earlier(366).may_hold("performed_date_time")
    return prefilter & Span(period.start.plus_years(-1), period.end).days.contains(
        DISPENSE_TIME.day
    )


recent_illness_encounters = Evidence(illness_encounters, _starts_in_last_two_years)
recent_dementia_dispenses = Evidence(dementia_dispenses, _is_dispensed_since_prior_year)


def _get_frailty_device_orders(store: ClinicalStore) -> DataFrame:
    return get_requests(store, "DeviceRequest", "frailty-device")


def _get_frailty_device_uses(store: ClinicalStore) -> DataFrame:
    devices = store.targets("Device", for_frailty="frailty-device")
    device_uses = store.retrieve("DeviceUseStatement")
    resolved = store.resolve(
        device_uses, "device_reference", devices, "device", "for_frailty"
    )
    return _with_indicator_times(resolved.where("device.for_frailty"), "performed")


def _get_frailty_diagnoses(store: ClinicalStore) -> DataFrame:
    return _with_indicator_times(
        store.retrieve("Condition", "frailty-diagnosis"), "onset"
    )


def _get_frailty_encounters(store: ClinicalStore) -> DataFrame:
    return encounters(store, "frailty-encounter")


def _get_frailty_symptoms(store: ClinicalStore) -> DataFrame:
    return _with_indicator_times(
        store.retrieve("Observation", "frailty-symptom"), "effective"
    )


def _with_indicator_times(resources: DataFrame, choice: str) -> DataFrame:
    parsed_resources = with_moment(resources, "sign_time", f"{choice}_date_time")
    return with_period(parsed_resources, "sign_period", f"{choice}_period")


def _is_ordered_in_period(period: MeasurementPeriod) -> Column:
    return period.may_hold("authored_on") & period.days.contains(AUTHORED.day)


def _overlaps_period(choice: str, period: MeasurementPeriod) -> Column:
    # An unparseable bound is treated as open, so periods can't be prefiltered on their raw strings.
    has_period = F.isnotnull(f"{choice}_period.start") | F.isnotnull(
        f"{choice}_period.end"
    )
    prefilter = period.may_hold(f"{choice}_date_time") | has_period
    date_in_period = period.days.contains(Moment.column("sign_time").day)
    return prefilter & (date_in_period | period.overlaps(Span.column("sign_period")))


def _is_excluded_including_over_80(
    _: ClinicalStore, period: MeasurementPeriod
) -> Column:
    age = age_at_start(period)
    return (age.between(66, 80) & F.expr("frail AND ill")) | (
        (age >= 81) & F.col("frail")
    )


def _is_excluded_under_80(_: ClinicalStore, period: MeasurementPeriod) -> Column:
    """Build the exclusion for measures with an age limit below 80; no upper limit is applied here."""
    return (age_at_start(period) >= 65) & F.expr("frail AND ill")


FRAILTY_INDICATORS = (
    Exists(
        "by_device_order", Evidence(_get_frailty_device_orders, _is_ordered_in_period)
    ),
    Exists(
        "by_device_use",
        Evidence(_get_frailty_device_uses, partial(_overlaps_period, "performed")),
    ),
    Exists(
        "by_diagnosis",
        Evidence(_get_frailty_diagnoses, partial(_overlaps_period, "onset")),
    ),
    Exists("by_encounter", Evidence(_get_frailty_encounters, VISIT.overlaps)),
    Exists(
        "by_symptom",
        Evidence(_get_frailty_symptoms, partial(_overlaps_period, "effective")),
    ),
)
FRAILTY = (
    *FRAILTY_INDICATORS,
    Value(
        "frail",
        " OR ".join(indicator.name for indicator in FRAILTY_INDICATORS),
        title="Frailty",
    ),
)

DEFINITIONS = (
    Items(
        "outpatient",
        recent_illness_encounters,
        where="outpatient",
        title="Outpatient Illness",
    ),
    Items(
        "inpatient",
        recent_illness_encounters,
        where="inpatient",
        title="Inpatient Illness",
    ),
    Items("dispense", recent_dementia_dispenses, title="Dementia Medication"),
    *FRAILTY,
    Value("ill", "outpatient_count >= 2 OR inpatient_count > 0 OR dispense_count > 0"),
    Value(
        "excluded_over_80",
        _is_excluded_including_over_80,
        title="Exclusion Including Over 80",
    ),
    Value("excluded_under_80", _is_excluded_under_80, title="Exclusion Under 80"),
)
