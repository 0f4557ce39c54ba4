"""Jobs that validate, flatten and land JSON files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import run_concurrently
from cohortflow.sources.bundles import (
    REJECTED_CONDITION,
    build_bundle_json,
    entry_json_sql,
    parse_documents,
    parse_patient_files,
    resource_text,
)
from cohortflow.sources.charts import LandedCharts, land_charts
from cohortflow.sources.documents import read_patient_documents
from cohortflow.storage import OutputTable, publish
from cohortflow.validation.elements import load_builtin_elements, read_elements
from cohortflow.validation.resources import schema_problems

log = logging.getLogger(__name__)


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return quarantine rows, with the reason and raw text, for files that can't be evaluated."""
    return files.where(REJECTED_CONDITION).selectExpr(
        "file_path", "sender", "modified_at", "outcome AS reason", "json_text"
    )


def report_files(files: DataFrame, output: str) -> None:
    """Write rejected files to `quarantine` and files with multiple Patients to `warnings`."""

    def write_warnings() -> None:
        multi_patient_files = files.where("outcome = 'many_patients'").drop("json_text")
        if count := publish(multi_patient_files, f"{output}/warnings").count():
            log.warning(
                "%d files hold several Patients, of which the first is used", count
            )

    def write_quarantine() -> None:
        OutputTable(files.sparkSession, f"{output}/quarantine").commit(
            get_rejected_files(files)
        )

    run_concurrently(files.sparkSession, [write_quarantine, write_warnings])


def validate_files(spark: SparkSession, patient_files: str, output: str) -> DataFrame:
    """Write each file's outcome and counts to `files`, and quarantine or flag problem files."""
    parsed = parse_patient_files(
        read_patient_documents(spark, patient_files), verbatim=False
    )
    rejected_text = F.expr(f"IF({REJECTED_CONDITION}, json_text, NULL)")
    files = publish(
        parsed.drop("resources").withColumn("json_text", rejected_text),
        f"{output}/files",
    )
    report_files(files, output)
    return files


def validate_schemas(
    spark: SparkSession, patient_files: str, output: str, definitions: str | None = None
) -> DataFrame:
    """Write the fields and values that violate the R4 schema to `schema_problems`.

    `definitions` points to StructureDefinition files to use instead of the built-in ones.
    """
    elements = (
        read_elements(spark, definitions)
        if definitions
        else load_builtin_elements(spark)
    )
    problems = schema_problems(read_patient_documents(spark, patient_files), elements)
    return publish(problems, f"{output}/schema_problems")


def normalize_files(spark: SparkSession, patient_files: str, output: str) -> DataFrame:
    """Write each readable file to `bundles` as one flat document Bundle, along with its path.

    The table is partitioned by `outcome`, so that unreadable files are found in the same pass.
    """
    entry_sql = entry_json_sql(resource_text("r."), "r.full_url")
    keys_sql = "transform(resources, r -> concat(r.resource_type, '/', coalesce(r.resource_id, '')))"
    flattened = parse_documents(read_patient_documents(spark, patient_files)).select(
        "file_path",
        "sender",
        "modified_at",
        F.expr("IF(root_type IS NULL, json_text, NULL) AS json_text"),
        F.expr("bigint(array_size(resources)) AS entry_count"),
        F.expr(f"array_join({keys_sql}, ',') AS entry_keys"),
        build_bundle_json(
            "document", F.expr(f"transform(resources, r -> {entry_sql})")
        ).alias("bundle_json"),
        F.expr("IF(root_type IS NULL, 'unreadable', 'ok') AS outcome"),
    )
    written = OutputTable(spark, f"{output}/bundles").publish(
        flattened, partition_by=["outcome"]
    )
    OutputTable(spark, f"{output}/quarantine").commit(get_rejected_files(written))
    readable = written.where("outcome = 'ok'")
    return readable.select("file_path", "entry_count", "entry_keys", "bundle_json")


def land_files(spark: SparkSession, patient_files: str, output: str) -> LandedCharts:
    """Write the charts to `resources`, as one typed table per resource type.

    Resources that don't belong to a chart are written to a separate section.
    """
    landed = land_charts(read_patient_documents(spark, patient_files)).save(
        f"{output}/resources"
    )
    report_files(landed.files, output)
    return landed
