"""Measure queries over raw patient files, treating each file as an independent chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.jobs.incremental import CurrentScreeningResults
from cohortflow.jobs.measure_run import MeasureRun, evaluate_files
from cohortflow.jobs.version_impact import compare_versions
from cohortflow.measures import frailty, screening, statin
from cohortflow.measures.libraries import LibraryRepository
from cohortflow.measures.registry import MeasureRegistry
from cohortflow.plans.rendering import render_report_entries
from cohortflow.queries.layout import (
    all_valueset_paths,
    libraries_path,
    resolve_output_dir,
    patient_files_path,
    load_terminology,
    valuesets_path,
)
from cohortflow.queries.screening import SCREENING_COLUMNS, SUPPLEMENTAL_COLUMNS
from cohortflow.reports import rates
from cohortflow.sources.documents import read_documents, read_patient_documents
from cohortflow.sources.valuesets import read_terminology


def screening_measure_job(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Evaluate cervical cancer screening per patient file. The written output includes lists."""
    results = _create_measure_run(spark, data_dir, period, output).evaluate(
        screening.MEASURE
    )
    return results.select("file_path", "patient_id", *SCREENING_COLUMNS)


def screening_text_report(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Return the screening results as "name: value" entries and write them as a text report."""
    results = _create_measure_run(
        spark, data_dir, period, output, text_report=True
    ).evaluate(screening.MEASURE)
    return render_report_entries(results, screening.MEASURE, "file_path")


def statin_measure_job(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Evaluate statin therapy after stroke per patient file, with stay counts by population."""
    list_names = "denominator numerator exclusion exception low_ldl order not_given allergy".split()
    results = _create_measure_run(spark, data_dir, period, output).evaluate(
        statin.MEASURE
    )
    count_columns = (f"{name}_count" for name in list_names)
    return results.select(
        "file_path",
        "patient_id",
        "initial_population",
        *count_columns,
        *SUPPLEMENTAL_COLUMNS,
    )


def frailty_measure_job(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Evaluate advanced illness, frailty and long-term care per file, including list results."""
    results = _create_measure_run(spark, data_dir, period, output).evaluate(
        frailty.MEASURE
    )
    return results.selectExpr(
        *("file_path", "patient_id", "diagnosis_count"),
        "array_join(cast(diagnosis_positions AS array<string>), ',') AS diagnosis_positions",
        "concat_ws(',', care_periods) AS care_periods",
        *("outpatient_count", "inpatient_count", "dispense_count", "frail"),
        *("excluded_over_80", "excluded_under_80", "care_days", "over_90_days"),
    )


def file_evaluation_errors(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return patient file resources that can't be evaluated. If `strict`, fail if any exist."""
    return _create_measure_run(
        spark, data_dir, period, output, strict=strict
    ).find_errors()


def measure_version_impact(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
    name: str = "lipid-care",
    old_version: str = "1.0.0",
    new_version: str = "2.0.0",
) -> DataFrame:
    """Return the definitions whose values differ between two library versions, per patient file."""
    libraries = LibraryRepository(spark, libraries_path(data_dir))
    old = libraries.measure(name, old_version)
    new = libraries.measure(name, new_version)
    required_valuesets = old.valuesets + new.valuesets
    terminology = read_terminology(
        spark, all_valueset_paths(data_dir), only=required_valuesets
    )
    documents = read_patient_documents(spark, patient_files_path(data_dir))
    return compare_versions(
        documents, terminology, old, new, resolve_output_dir(spark, output), period
    )


def multi_measure_job(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Evaluate screening, statin therapy and frailty in one pass, returning one row per file."""
    run = _create_measure_run(spark, data_dir, period, output, resume=True)
    results = run.evaluate_all([screening.MEASURE, statin.MEASURE, frailty.MEASURE])
    statin_results = results[statin.MEASURE.name].selectExpr(
        "file_path",
        "denominator_count AS stroke_stays",
        "numerator_count AS statin_stays",
    )
    frailty_results = results[frailty.MEASURE.name].selectExpr(
        "file_path", "excluded_over_80 AS frailty_excluded", "care_days"
    )
    screening_results = results[screening.MEASURE.name].select(
        "file_path", "patient_id", "screening_outcome"
    )
    return screening_results.join(statin_results, "file_path").join(
        frailty_results, "file_path"
    )


def user_supplied_measures(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
    library: str = "cohortflow.measures.cholesterol",
    name: str = "cholesterol-testing",
    version: str | None = "1.0.0",
) -> DataFrame:
    """Evaluate all published definitions of a user-supplied measure for each patient file."""
    measure = MeasureRegistry().load(library).get(name, version)
    results = _create_measure_run(spark, data_dir, period, output).evaluate(measure)
    metadata_columns = F.lit(measure.name).alias("measure"), F.lit(
        measure.version
    ).alias("version")
    return render_report_entries(
        results, measure, "file_path", "patient_id", *metadata_columns
    )


def screening_rate_by_sender(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Report the received file count, rejected file count and screening rate per sender."""
    documents = read_patient_documents(spark, patient_files_path(data_dir))
    terminology = load_terminology(spark, data_dir)
    return rates.screening_by_sender(
        *evaluate_files(documents, screening.OUTCOME_ONLY, terminology, period)
    )


def upsert_screening_results(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Upsert screening results in incremental loads and return each patient's current result."""
    terminology = load_terminology(spark, data_dir)
    store = CurrentScreeningResults(
        spark, resolve_output_dir(spark, output), terminology, period
    )
    return store.backfill(read_documents(spark, patient_files_path(data_dir)), loads)


def _create_measure_run(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod,
    output: str | None,
    **options: bool,
) -> MeasureRun:
    input_paths = patient_files_path(data_dir), valuesets_path(data_dir)
    return MeasureRun(
        spark, *input_paths, resolve_output_dir(spark, output), period, **options
    )
