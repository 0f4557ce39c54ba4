"""Recipes for joining a subject's resources by time and by reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.criteria.diagnoses import principal_reference
from cohortflow.criteria.encounters import VISIT
from cohortflow.criteria.frailty import DISPENSE_TIME, dementia_dispenses
from cohortflow.criteria.history import ONSET, PERFORMED, get_completed_procedures
from cohortflow.criteria.provenance import with_provenance
from cohortflow.criteria.requests import AUTHORED, resolve_prescribed_drugs
from cohortflow.criteria.results import EFFECTIVE, ISSUED, ldl_results
from cohortflow.criteria.stays import inpatient_stays
from cohortflow.functions.ages import age_in_years
from cohortflow.functions.concepts import first_coding
from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.measures import screening, statin
from cohortflow.operators.asof import flag_within_tolerance, asof_join_imprecise
from cohortflow.operators.range_join import interval_join
from cohortflow.operators.semi_join import semi_join
from cohortflow.operators.suffix_join import suffix_join
from cohortflow.operators.times import with_moment
from cohortflow.plans.definitions import BIRTH, Evidence, Exists
from cohortflow.plans.evaluation import evaluate
from cohortflow.queries.layout import RESOURCE_ID_COLUMNS, select_distinct_resources
from cohortflow.sources.store import open_store
from cohortflow.storage import materialize


def ever_tested_for_ldl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each patient has any LDL result."""
    return evaluate(
        open_store(spark, data_dir), [Exists("tested", Evidence(ldl_results))]
    )


def ages_at_dementia_dispenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's age at each dementia medication dispense, or null if uncertain."""
    store = open_store(spark, data_dir)
    dispenses = with_moment(
        store.with_birth_date(dementia_dispenses(store)), "birth", "birth_date"
    )
    return select_distinct_resources(
        dispenses, age_in_years(BIRTH, DISPENSE_TIME).value.alias("age_years")
    )


def statin_orders_despite_allergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statin orders authored at or after a statin allergy onset for the same subject."""
    store = open_store(spark, data_dir)
    matched_orders = semi_join(
        store.once(
            statin.discharge_orders(store), "not_given", AUTHORED.least.alias("written")
        ),
        statin.statin_allergies(store).select(
            "subject_key", ONSET.start.greatest.alias("begun")
        ),
        lambda order, allergy: allergy["begun"] <= order["written"],
        decided_by="begun",
    )
    return matched_orders.select(*RESOURCE_ID_COLUMNS, "not_given")


def hpv_tests_with_pap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HPV tests that have a result, flagging whether a Pap test starts within one day."""
    flagged = flag_within_tolerance(
        screening.get_reported_tests(open_store(spark, data_dir)),
        "with_pap",
        keep=F.col("is_hpv"),
        partner=F.col("is_pap"),
        time=EFFECTIVE.start,
        tolerance=screening.COTEST_TOLERANCE,
    )
    return flagged.select(*RESOURCE_ID_COLUMNS, "with_pap")


def stays_with_procedure(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return inpatient stays with a procedure completed on any day of the stay."""
    store = open_store(spark, data_dir)
    stays = materialize(inpatient_stays(store, period))
    matched_stays = interval_join(
        stays, get_completed_procedures(store), PERFORMED.end.day, VISIT.days
    )
    return matched_stays.select(*RESOURCE_ID_COLUMNS)


def ldl_before_statin_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each statin order to the latest LDL result issued in the preceding 30 days, if any.

    If either time has only date precision, the result must be in the window for any time of day.
    """
    store = open_store(spark, data_dir)
    joined = asof_join_imprecise(
        store.once(statin.discharge_orders(store), "authored"),
        ldl_results(store),
        "ldl",
        anchor=AUTHORED,
        time=ISSUED,
        event=F.struct("resource_id", "value_quantity.*"),
        tolerance=statin.LDL_LOOKBACK,
    )
    return joined.selectExpr(
        *RESOURCE_ID_COLUMNS,
        "ldl.resource_id AS ldl_id",
        "ldl.value AS amount",
        "ldl.unit"
    )


def devices_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each DeviceUseStatement to the Device it references, if any."""
    store = open_store(spark, data_dir)
    statements = store.retrieve("DeviceUseStatement")
    devices = store.retrieve("Device")
    resolved = store.resolve(statements, "device_reference", devices, "device", "code")
    device_id = F.expr("device.resource_id AS device_id")
    return select_distinct_resources(
        resolved, device_id, *first_coding("device.code").fields()
    )


def accidental_diagnosis_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false-positive suffix matches between diagnosis references and condition ids."""
    store = open_store(spark, data_dir)
    diagnoses = store.retrieve("Encounter").withColumn(
        "reference", F.explode("diagnoses.reference")
    )
    conditions = store.retrieve("Condition").selectExpr(
        "subject_key", "resource_id AS condition_id"
    )
    matches = suffix_join(diagnoses, "reference", conditions, "condition_id")
    false_positives = matches.where(
        "substring_index(reference, '/', -1) != condition_id"
    )
    return select_distinct_resources(false_positives, "reference", "condition_id")


def admissions_by_diagnosis(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Count inpatient stays and total days, grouped by the principal diagnosis's first coding."""
    store = open_store(spark, data_dir)
    stays = inpatient_stays(store, period, principal_reference())
    stays_with_diagnosis = store.resolve(
        stays, "principal_reference", store.retrieve("Condition"), "cause", "code"
    )
    return stays_with_diagnosis.groupBy(*first_coding("cause.code").fields()).agg(
        F.count("*").alias("stay_count"), F.sum(VISIT.length_days).alias("total_days")
    )


def referenced_statins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statin orders the measure misses because the drug is specified only by reference."""
    store = open_store(spark, data_dir)
    prescriptions = statin.filter_discharge_orders(
        store, store.retrieve("MedicationRequest")
    )
    referenced = resolve_prescribed_drugs(store, prescriptions).where(
        "origin = 'referenced'"
    )
    return store.terminology.filter(referenced, "drug", "statin").select(
        *RESOURCE_ID_COLUMNS
    )


def condition_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each condition with the single provenance record that targets it."""
    store = open_store(spark, data_dir)
    conditions = with_provenance(store, store.once(store.retrieve("Condition")))
    return conditions.select(*RESOURCE_ID_COLUMNS, "provenance_count", "provenance_id")
