"""Recipes for filtering resources by type, code, status and value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.criteria import hospice
from cohortflow.criteria.results import get_final_results
from cohortflow.criteria.stroke import EXCLUDING_DISPOSITIONS
from cohortflow.functions.choices import Choice
from cohortflow.functions.concepts import ConceptList, first_coding
from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.functions.quantities import value_in_unit
from cohortflow.measures.statin import LDL_THRESHOLD, LDL_UNIT
from cohortflow.operators.times import with_moment
from cohortflow.plans.definitions import age_at_start
from cohortflow.queries.layout import select_distinct_resources
from cohortflow.sources.store import open_store


def procedures_of_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procedures whose subject has a patient record."""
    store = open_store(spark, data_dir)
    return select_distinct_resources(
        store.retrieve("Procedure").join(store.patients, "subject_key", "semi"),
        "status",
    )


def hpv_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations in the HPV value set, regardless of status."""
    return select_distinct_resources(
        open_store(spark, data_dir).retrieve("Observation", "hpv-test"), "status"
    )


def refused_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescriptions with a patient refusal reason code."""
    store = open_store(spark, data_dir)
    prescriptions = store.retrieve("MedicationRequest")
    reasons = ConceptList("reason_code")
    return select_distinct_resources(
        store.in_sets(prescriptions, reasons, "patient-refusal")
    )


def absent_cervix_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conditions coded as congenital absence of the cervix, regardless of status."""
    store = open_store(spark, data_dir)
    return select_distinct_resources(
        store.with_code(store.retrieve("Condition"), "code", "absent-cervix")
    )


def problem_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conditions with an active clinical status, ignoring display text and version."""
    store = open_store(spark, data_dir)
    is_active = store.terminology.has_code("clinical_status", "condition-active")
    return select_distinct_resources(
        store.retrieve("Condition").where(is_active), *first_coding("code").fields()
    )


def discharge_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recorded discharges with a flag for each disposition the stroke measures exclude."""
    store = open_store(spark, data_dir)
    flags = {name.replace("-", "_"): name for name in EXCLUDING_DISPOSITIONS}
    discharges = store.retrieve("Encounter").where("discharge_disposition IS NOT NULL")
    return select_distinct_resources(
        store.terminology.flag(discharges, "discharge_disposition", **flags), *flags
    )


def hospice_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished inpatient stays whose first disposition coding is a discharge to hospice."""
    discharges = hospice.hospice_discharges(open_store(spark, data_dir))
    return select_distinct_resources(
        discharges, *first_coding("discharge_disposition").fields()
    )


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active or on-hold orders of any resource type."""
    requests = open_store(spark, data_dir).table("care_requests")
    pending_orders = requests.where(
        "intent = 'order' AND status IN ('active', 'on-hold')"
    )
    return select_distinct_resources(pending_orders, "resource_type", "status")


def prescriptions_to_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescriptions with a null status, or with `do_not_perform` set but no reason code."""
    missing_reason = (
        "do_not_perform IS TRUE AND (array_size(reason_code) > 0) IS NOT TRUE"
    )
    prescriptions = open_store(spark, data_dir).retrieve("MedicationRequest")
    return select_distinct_resources(
        prescriptions.where(f"status IS NULL OR {missing_reason}"),
        "status",
        "do_not_perform",
    )


def encounters_with_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters with a secondary diagnosis (rank greater than 1)."""
    encounters = open_store(spark, data_dir).retrieve("Encounter")
    return select_distinct_resources(
        encounters.where(F.exists("diagnoses.rank", lambda rank: rank > 1))
    )


def patients_of_screening_age(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return patients who are definitely 23 to 64 years old at period start."""
    patients = with_moment(open_store(spark, data_dir).patients, "birth", "birth_date")
    age_eligible = patients.where(age_at_start(period).between(23, 64))
    return age_eligible.select("subject_key", "gender", "birth_date")


def low_ldl_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final or amended LDL results below 70 mg/dL. Results in other units are excluded."""
    results = get_final_results(open_store(spark, data_dir), "ldl")
    ldl_value = value_in_unit("value_quantity", LDL_UNIT)
    return select_distinct_resources(
        results.where(ldl_value < LDL_THRESHOLD), ldl_value.alias("amount")
    )


def units_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct units per subject and test, for detecting inconsistent units."""
    measurements = (
        open_store(spark, data_dir)
        .retrieve("Observation")
        .where("value_quantity IS NOT NULL")
    )
    code_columns = first_coding("code").fields()
    return measurements.select(
        "subject_key", *code_columns, "value_quantity.unit"
    ).distinct()


def coded_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations whose value is a concept, with that concept's first coding."""
    observations = open_store(spark, data_dir).retrieve("Observation")
    coded = observations.where(Choice.of(observations, "value").form == "concept")
    return select_distinct_resources(coded, *first_coding("value_concept").fields())


def encounter_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each encounter's status to a stage: "ahead", "under way", "over", "void" or "unknown"."""
    stage_sql = """CASE WHEN status = 'planned' THEN 'ahead' WHEN status = 'finished' THEN 'over'
        WHEN status IN ('arrived', 'triaged', 'in-progress', 'onleave') THEN 'under way'
        WHEN status IN ('cancelled', 'entered-in-error') THEN 'void' ELSE 'unknown' END AS stage"""
    return select_distinct_resources(
        open_store(spark, data_dir).retrieve("Encounter"), F.expr(stage_sql)
    )
