"""Queries that normalize times, resolve references and explode arrays in the typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.criteria import demographics, diagnoses, history, results
from cohortflow.criteria.encounters import compute_encounter_ages
from cohortflow.criteria.provenance import with_provenance
from cohortflow.criteria.requests import resolve_prescribed_drugs
from cohortflow.functions.choices import Choice
from cohortflow.functions.concepts import first_coding
from cohortflow.functions.extensions import Extensions
from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod, Moment
from cohortflow.functions.references import extract_reference_id
from cohortflow.jobs.export import export_bundles
from cohortflow.operators.times import with_moment
from cohortflow.queries.layout import RESOURCE_ID_COLUMNS, resolve_output_dir
from cohortflow.sources.store import open_store
from cohortflow.storage import publish

TRACKED_RESULTS = ("ldl", "glucose", "systolic-pressure", "body-weight")


def race_ethnicity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's distinct race and ethnicity codings."""
    store = open_store(spark, data_dir)
    coding_columns = {
        "race": demographics.race_codings(store),
        "ethnicity": demographics.ethnicity_codings(store),
    }
    return (
        store.patients.withColumns(coding_columns)
        .unpivot("subject_key", list(coding_columns), "kind", "codings")
        .selectExpr("subject_key", "kind", "inline(codings)")
        .withColumnRenamed("system", "code_system")
    )


def patient_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each patient's care program, birth place and race text extensions.

    Each extension has a match count and, if there is exactly one match, a value.
    """
    store = open_store(spark, data_dir)
    urls = store.vocabulary
    extensions_by_name = {
        "program": Extensions().named(
            "care-program", prefix=urls.quality_extension_prefix
        ),
        "birth_place": Extensions().named(
            "birth-place", prefix=urls.base_extension_prefix
        ),
        "race_text": Extensions().named(urls.race_extension).nested.named("text"),
    }
    columns = []
    for name, ext in extensions_by_name.items():
        columns += [
            ext.count.alias(f"{name}_count"),
            ext.single()["value_string"].alias(name),
        ]
    return store.patients.select("subject_key", *columns)


def payer_coverages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's distinct payers with their raw coverage periods."""
    return demographics.payers(open_store(spark, data_dir)).selectExpr(
        *RESOURCE_ID_COLUMNS,
        "payer_code",
        "cover_period.start AS period_start",
        "cover_period.end AS period_end",
    )


def age_at_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient's calendar age at each encounter's start, in years, months and days."""
    ages = compute_encounter_ages(open_store(spark, data_dir))
    return ages.select(
        *RESOURCE_ID_COLUMNS, "start_day", "age_years", "age_months", "age_days"
    )


def procedure_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each procedure's time to a closed interval, regardless of its source format."""
    store = open_store(spark, data_dir)
    procedures = history.with_normalized_intervals(
        store, store.retrieve("Procedure"), "performed"
    )
    return procedures.select(
        *RESOURCE_ID_COLUMNS,
        Choice.of(procedures, "performed").form.alias("form"),
        F.expr("performed IS NOT NULL AS has_interval"),
        *history.PERFORMED.timestamps(),
    )


def condition_prevalence_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each condition's onset, abatement and prevalence period."""
    conditions = history.get_prevalence_periods(open_store(spark, data_dir))
    return conditions.drop("resource_key", "prevalence")


def encounter_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each encounter's diagnosis entries and resolve their condition references."""
    return diagnoses.explode_diagnoses(open_store(spark, data_dir)).select(
        *RESOURCE_ID_COLUMNS,
        "position",
        F.expr("rank AS diagnosis_rank"),
        extract_reference_id("reference").alias("condition_id"),
        F.expr("condition IS NOT NULL AS resolved"),
        "condition.code_system",
        "condition.code",
    )


def principal_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's principal diagnosis, or the reason it has none."""
    return diagnoses.get_principal_diagnoses(open_store(spark, data_dir)).selectExpr(
        *RESOURCE_ID_COLUMNS,
        "outcome",
        "condition.resource_id AS condition_id",
        "condition.code_system",
        "condition.code",
    )


def medication_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each prescription's drug code from its inline concept or referenced Medication."""
    store = open_store(spark, data_dir)
    prescriptions = resolve_prescribed_drugs(store, store.retrieve("MedicationRequest"))
    drugs = store.terminology.flag(prescriptions, "drug", is_statin="statin")
    return drugs.select(
        *RESOURCE_ID_COLUMNS, "origin", *first_coding("drug").fields(), "is_statin"
    )


def encounter_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each encounter to the single provenance record that targets it."""
    store = open_store(spark, data_dir)
    encounters = with_provenance(store, store.once(store.retrieve("Encounter")))
    return with_moment(encounters, "recording", "recorded").select(
        *RESOURCE_ID_COLUMNS,
        "provenance_count",
        "provenance_id",
        Moment.column("recording").earliest.alias("recorded_at"),
    )


def normalize_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the observations as a flat analysis table with typed times, values and codes."""
    observations = results.normalized_observations(open_store(spark, data_dir))
    return publish(observations.drop("resource_key"), output)


def latest_results(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return each subject's latest LDL, glucose, blood pressure and weight as of the period end."""
    latest = results.get_latest_results(
        open_store(spark, data_dir), TRACKED_RESULTS, period.end
    )
    return latest.select(
        "subject_key",
        "set_name",
        "result_count",
        "resource_id",
        "end_at",
        "amount",
        "unit",
    )


def export_patient_bundles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each patient's record to JSON as collection Bundles of up to 1,000 resources."""
    return export_bundles(
        open_store(spark, data_dir), resolve_output_dir(spark, output)
    )


def results_with_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results differing by over 25% from a result of the same test in the prior 72 hours."""
    return results.detect_sudden_changes(open_store(spark, data_dir)).drop(
        "resource_key"
    )
