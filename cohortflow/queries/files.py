"""Queries that validate, flatten and ingest raw JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.moments import Moment
from cohortflow.jobs import ingest, valuesets
from cohortflow.jobs.incremental import ResourceStore
from cohortflow.operators.relational import union_all
from cohortflow.operators.times import with_interval, with_moment, with_period
from cohortflow.queries.layout import (
    all_valueset_paths,
    resolve_output_dir,
    partner_files_path,
    patient_files_path,
    valuesets_path,
)
from cohortflow.sources import extensions
from cohortflow.sources.bundles import (
    explode_resources,
    parse_patient_files,
    resource_text,
)
from cohortflow.sources.documents import read_documents, read_patient_documents
from cohortflow.sources.resources import get_resource_types


def load_valuesets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the distinct codes of each value set, with a display name and source file count."""
    return valuesets.load_valuesets(
        spark, valuesets_path(data_dir), resolve_output_dir(spark, output)
    )


def resolve_valuesets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve every kind of value set definition to codes, keeping one row for each empty set."""
    output_dir = resolve_output_dir(spark, output)
    codes = valuesets.resolve_valuesets(spark, all_valueset_paths(data_dir), output_dir)
    return codes.select("valueset_url", "outcome", "code_system", "code")


def validate_bundles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether each patient file can be evaluated and report its content counts."""
    files = ingest.validate_files(
        spark, patient_files_path(data_dir), resolve_output_dir(spark, output)
    )
    return files.drop("sender", "modified_at", "json_text")


def validate_resource_schemas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the fields and values in the patient files that violate the FHIR R4 schema."""
    return ingest.validate_schemas(
        spark, patient_files_path(data_dir), resolve_output_dir(spark, output)
    )


def validate_partner_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate partner files against the agreed StructureDefinitions and return the violations."""
    output_dir = resolve_output_dir(spark, output)
    schema_path = f"{data_dir}/structure_files.parquet"
    return ingest.validate_schemas(
        spark, partner_files_path(data_dir), output_dir, schema_path
    )


def element_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the extensions and their values from all elements in patient and partner files."""
    paths = {
        "bundle_files": patient_files_path(data_dir),
        "partner_files": partner_files_path(data_dir),
    }
    documents = union_all(
        read_patient_documents(spark, path).withColumn("source_table", F.lit(table))
        for table, path in paths.items()
    )
    return extensions.extract_extensions(documents, "source_table", "file_path").drop(
        "element"
    )


def flatten_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode parseable files to one row per resource, with its position and the file's patient."""
    parsed = parse_patient_files(
        read_patient_documents(spark, patient_files_path(data_dir))
    )
    return explode_resources(parsed, "file_path", "patient_id").selectExpr(
        "file_path",
        "position",
        "depth",
        "resource_type",
        "resource_id",
        "full_url",
        "patient_id",
        "in_chart",
        f"{resource_text()} AS resource_json",
    )


def normalize_bundles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize each parseable file (nested Bundle or bare resource) to a flat document Bundle."""
    return ingest.normalize_files(
        spark, patient_files_path(data_dir), resolve_output_dir(spark, output)
    )


def land_resource_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load patient charts into typed tables and list each resource's first code and start time."""
    tables = ingest.land_files(
        spark, patient_files_path(data_dir), resolve_output_dir(spark, output)
    )
    patients = tables.resources("Patient").select("file_path", "birth_date")

    def load_with_interval(choice: str, *resource_types: str) -> DataFrame:
        return with_interval(
            tables.resources(*resource_types).join(patients, "file_path"), choice
        )

    def project(df: DataFrame, concept_expr: str, start_expr: str) -> DataFrame:
        return df.select(
            *(
                "file_path",
                "position",
                "patient_id",
                "resource_type",
                "resource_id",
                "status",
            ),
            F.expr(f"get({concept_expr}.coding, 0).code AS code"),
            Moment.at(start_expr).earliest.alias("start_at"),
        )

    encounters = with_period(tables.resources("Encounter"), "visit", "visit_period")
    coverages = with_period(tables.resources("Coverage"), "cover", "cover_period")
    observations = with_interval(tables.resources("Observation"), "effective")
    requests = with_moment(
        tables.resources(*get_resource_types("care_requests")),
        "authored",
        "authored_on",
    )
    undated = tables.resources(
        "Patient", "Provenance", *get_resource_types("catalog_resources")
    )
    return union_all(
        [
            project(encounters, "get(encounter_type, 0)", "visit.start.lo"),
            project(coverages, "payer_type", "cover.start.lo"),
            project(observations, "code", "effective.start.lo"),
            project(requests, "code", "authored.lo"),
            project(
                load_with_interval("onset", "Condition", "AllergyIntolerance"),
                "code",
                "onset.start.lo",
            ),
            project(
                load_with_interval("performed", *get_resource_types("care_events")),
                "code",
                "performed.start.lo",
            ),
            project(undated, "code", "NULL"),
        ]
    )


def upsert_resource_store(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert resources in incremental loads and return the latest version of each."""
    store = ResourceStore(spark, resolve_output_dir(spark, output))
    return store.backfill(read_documents(spark, patient_files_path(data_dir)), loads)
