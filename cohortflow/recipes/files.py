"""Recipes for reading JSON files and writing bundles and results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.concepts import first_coding
from cohortflow.functions.lists import length
from cohortflow.jobs.measure_run import MeasureRun
from cohortflow.measures import screening, statin
from cohortflow.plans.evaluation import evaluate
from cohortflow.plans.rendering import render_report_entries
from cohortflow.queries.layout import patient_files_path, valuesets_path
from cohortflow.sources import bundles
from cohortflow.sources.charts import LandedCharts, ChartSelection, build_landing_rows
from cohortflow.sources.documents import read_documents, read_patient_documents
from cohortflow.sources.store import open_store
from cohortflow.storage import publish, create_scratch_dir


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient file's size and checksum, for reconciling a delivery with its sender."""
    return read_documents(spark, patient_files_path(data_dir)).selectExpr(
        "* EXCEPT (json_text)",
        "octet_length(json_text) AS bytes",
        "sha2(json_text, 256) AS sha256",
    )


def document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's root resource type (null if unparseable) and maximum nesting depth."""
    parsed = bundles.parse_documents(_documents(spark, data_dir))
    return parsed.selectExpr(
        "file_path", "root_type", "array_max(resources.depth) AS deepest"
    )


def files_without_one_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parseable files that do not contain exactly one Patient."""
    parsed = bundles.parse_patient_files(_documents(spark, data_dir))
    return parsed.where("patient_count != 1").select(
        "file_path", "sender", "patient_count"
    )


def chart_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file path and position of every resource in each patient's chart."""
    parsed = bundles.parse_patient_files(_documents(spark, data_dir))
    chart_columns = ("sender", "patient_id", "file_path")
    chart_resources = bundles.explode_resources(parsed, *chart_columns).where(
        "in_chart"
    )
    return chart_resources.select(
        *chart_columns, "position", "resource_type", "resource_id"
    )


def encounters_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chart encounters directly from JSON into a typed table."""
    return _read_typed_resources(spark, data_dir, "Encounter").select(
        "file_path",
        "position",
        "status",
        F.expr("visit_period.start AS period_start"),
        F.expr("visit_period.end AS period_end"),
        length("diagnoses").alias("diagnosis_count"),
        length("locations").alias("location_count"),
    )


def observation_values_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each chart observation's first coding and its decimal, integer or Boolean value."""
    return _read_typed_resources(spark, data_dir, "Observation").select(
        "file_path",
        "position",
        *first_coding("code").fields(),
        F.expr("value_quantity.value AS amount"),
        "value_quantity.unit",
        "value_integer",
        "value_boolean",
    )


def cleaned_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a collection Bundle per chart, excluding duplicates and other patients' resources."""
    entry_sql = bundles.entry_json_sql(bundles.resource_text("r."), "r.full_url")
    entries = F.expr(f"transform(filter(resources, r -> r.in_chart), r -> {entry_sql})")
    charts = bundles.parse_patient_files(_documents(spark, data_dir)).where(
        "patient_count > 0"
    )
    return charts.select(
        "file_path",
        bundles.build_bundle_json("collection", entries).alias("bundle_json"),
    )


def statin_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the statin measure's definitions per patient, reporting lists as counts."""
    results = evaluate(open_store(spark, data_dir), statin.MEASURE.definitions)
    return results.drop("has_adult_stroke", "race", "ethnicity")


def statin_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render statin measure results as one "name: value" entry per patient file and definition."""
    input_paths = patient_files_path(data_dir), valuesets_path(data_dir)
    run = MeasureRun(spark, *input_paths, create_scratch_dir(spark), text_report=True)
    return render_report_entries(
        run.evaluate(statin.MEASURE), statin.MEASURE, "file_path"
    )


def population_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the screening population through JSON Lines. Unknown flags stay null."""
    return publish(
        evaluate(open_store(spark, data_dir), screening.POPULATION), file_format="json"
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_patient_documents(spark, patient_files_path(data_dir))


def _read_typed_resources(
    spark: SparkSession, data_dir: str, resource_type: str
) -> DataFrame:
    landing_rows = build_landing_rows(
        _documents(spark, data_dir), ChartSelection((resource_type,))
    )
    return LandedCharts(landing_rows).resources(resource_type)
