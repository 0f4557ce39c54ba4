"""Data quality checks for measure inputs: references, time fields and unsupported values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria.diagnoses import has_multiple_principal_diagnoses
from cohortflow.criteria.stays import hospitalizations
from cohortflow.functions import time_text
from cohortflow.functions.choices import Choice
from cohortflow.functions.moments import MeasurementPeriod
from cohortflow.functions.references import (
    extract_reference_id,
    classify_reference_format,
)
from cohortflow.operators.relational import join_aggregate, union_all
from cohortflow.operators.times import with_moment
from cohortflow.sources.charts import ChartStore, ChartSelection
from cohortflow.sources.resources import get_resource_types
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore

_TIME_FIELDS = {
    "patients": ("birth_date",),
    "encounters": ("visit_period.start", "visit_period.end"),
    "observations": ("effective_date_time", "issued"),
    "conditions": ("onset_date_time",),
    "care_events": ("performed_date_time",),
    "care_requests": ("authored_on",),
}
_TIME_CHOICES = {
    "observations": ("effective",),
    "conditions": ("onset", "abatement"),
    "allergies": ("onset",),
    "care_events": ("performed",),
}

# The value sets and chart selection required by `find_file_errors`.
VALIDATION_VALUESETS = ("inpatient", "ed-visit")
VALIDATION_SELECTION = ChartSelection(
    (
        "Patient",
        "Encounter",
        *(name for table in _TIME_CHOICES for name in get_resource_types(table)),
    ),
    unread=("code", "extensions", "locations", "value"),
)


def check_reference_integrity(store: ClinicalStore) -> DataFrame:
    """Count total and resolved references, and subjects with unresolved ones, by kind and style."""

    def get_references(table: str, **sql_by_kind: str) -> DataFrame:
        arrays_df = store.table(table).withColumns(
            {kind: F.expr(sql) for kind, sql in sql_by_kind.items()}
        )
        has_reference = " OR ".join(
            f"array_max({kind}) IS NOT NULL" for kind in sql_by_kind
        )
        map_args = ", ".join(f"'{kind}', {kind}" for kind in sql_by_kind)
        return store.once(arrays_df.where(has_reference), *sql_by_kind).selectExpr(
            "subject_key", f"explode(map({map_args})) AS (kind, listed)"
        )

    def get_targets(resource_type: str, *kinds: str) -> DataFrame:
        resources = store.retrieve(resource_type)
        subject_columns = ["subject_key"] if "subject_key" in resources.columns else []
        return resources.select(
            *subject_columns, "resource_id", F.explode(F.lit(list(kinds))).alias("kind")
        )

    reference_arrays_df = union_all(
        [
            get_references(
                "encounters",
                diagnosis="diagnoses.reference",
                location="locations.reference",
            ),
            get_references("care_requests", medication="array(medication_reference)"),
            get_references("care_events", device="array(device_reference)"),
            get_references("provenances", target="targets"),
        ]
    )
    references_df = (
        reference_arrays_df.withColumn("reference", F.explode("listed"))
        .where("reference IS NOT NULL")
        .withColumns(
            {
                "style": classify_reference_format("reference"),
                "resource_id": extract_reference_id("reference"),
            }
        )
    )
    subject_targets_df = union_all(
        [
            get_targets("Condition", "diagnosis", "target"),
            get_targets("Encounter", "target"),
        ]
    )
    shared_targets_df = union_all(
        get_targets(name, name.lower()) for name in ("Location", "Medication", "Device")
    )
    # Join each reference kind only to its own targets. Joining to the catalog would cause skew,
    # as short condition ids would group the references of all subjects under a few join keys.
    is_subject_scoped = F.col("kind").isin("diagnosis", "target")
    joined_df = union_all(
        join_aggregate(
            refs_df,
            targets_df.distinct().withColumn("found", F.lit(True)),
            targets_df.columns,
            "left",
        )
        for refs_df, targets_df in (
            (references_df.where(is_subject_scoped), subject_targets_df),
            (references_df.where(~is_subject_scoped), shared_targets_df),
        )
    )
    return (
        joined_df.groupBy("kind", "style", "subject_key")
        .agg(F.expr("count(*) AS written"), F.expr("count(found) AS resolved"))
        .groupBy("kind", "style")
        .agg(
            F.expr("sum(written) AS reference_count"),
            F.expr("sum(resolved) AS resolved_count"),
            F.expr("count_if(resolved < written) AS subjects_affected"),
        )
    )


def profile_time_fields(store: ClinicalStore) -> DataFrame:
    """Return the value count and time range for each time field and string format."""

    def unpivot_time_fields(table: str, fields: tuple[str, ...]) -> DataFrame:
        aliases = {f"text_{index}": field for index, field in enumerate(fields)}
        df = store.once(
            store.table(table), *(F.expr(f"{f} AS {a}") for a, f in aliases.items())
        )
        stack_args = ", ".join(
            f"'{table}.{field}', {alias}" for alias, field in aliases.items()
        )
        return df.selectExpr(f"stack({len(fields)}, {stack_args}) AS (field, text)")

    time_values_df = union_all(
        unpivot_time_fields(table, fields) for table, fields in _TIME_FIELDS.items()
    )
    return (
        with_moment(time_values_df, "time", "text")
        .groupBy(
            "field",
            F.expr(time_text.classify_time_format("text", "time.lo")).alias("form"),
        )
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("timestamp_millis(min(time.lo)) AS earliest_at"),
            F.expr("timestamp_millis(max(time.hi)) AS latest_at"),
        )
    )


def evaluation_errors(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Return one row per resource and `problem` that measures treat as null instead of failing."""

    def apply_checks(table: str, checks: list[tuple[Column, Column]]) -> DataFrame:
        """Return a row per resource and check, with any detected error and a period to validate."""
        structs = (
            F.struct(error.alias("plain"), raw_period.alias("period"))
            for error, raw_period in checks
        )
        return store.table(table).select(
            *IDENTITY_COLUMNS,
            F.lit(table).alias("source_table"),
            "resource_type",
            F.inline(F.array(*structs)),
        )

    def build_choice_check(table: str, name: str) -> tuple[Column, Column]:
        choice = Choice.of(store.table(table), name)
        error_sql = choice.when(timing="'timing_value'", string="'string_value'")
        return F.expr(error_sql), F.expr(choice.when(period=f"{name}_period"))

    diagnosis_error = F.when(
        has_multiple_principal_diagnoses(), "several_principal_diagnoses"
    )
    checks_df = union_all(
        [apply_checks("encounters", [(diagnosis_error, F.col("visit_period"))])]
        + [
            apply_checks(
                table, [build_choice_check(table, choice) for choice in choices]
            )
            for table, choices in _TIME_CHOICES.items()
        ]
    )
    parsed_periods_df = with_moment(
        with_moment(checks_df, "start", "period.start"), "end", "period.end"
    )
    problems = F.expr(
        "explode(array(plain, IF(start.lo > end.hi, 'reversed_period', NULL)))"
    )
    multiple_ed_visits_df = (
        hospitalizations(store, period)
        .where("ed_count > 1")
        .selectExpr(
            *IDENTITY_COLUMNS,
            "'encounters' AS source_table",
            "'Encounter' AS resource_type",
            "'several_ed_visits' AS problem",
        )
    )
    errors_df = parsed_periods_df.withColumn("problem", problems).where(
        "problem IS NOT NULL"
    )
    return union_all(
        [
            errors_df.select(*multiple_ed_visits_df.columns).distinct(),
            multiple_ed_visits_df,
        ]
    )


def find_file_errors(store: ChartStore, period: MeasurementPeriod) -> DataFrame:
    """Return the `evaluation_errors` in patient files, with their `file_path` and `position`."""
    patients = store.patients.select("subject_key", "file_path", "patient_id")
    return (
        evaluation_errors(store, period)
        .join(patients, "subject_key")
        .withColumn("position", F.col("resource_key.position"))
        .select(
            "file_path",
            "position",
            "patient_id",
            "resource_type",
            "resource_id",
            "problem",
        )
    )


class EvaluationError(ValueError):
    """Raised in strict mode when resources cannot be evaluated."""


def require_no_errors(
    errors_df: DataFrame, location_column: str = "subject_key"
) -> None:
    """Raise if there are errors, reporting each problem's count and minimum `location_column`."""
    problems = (
        errors_df.groupBy("problem").agg(F.count("*"), F.min(location_column)).collect()
    )
    if problems:
        raise EvaluationError(
            "; ".join("{}: {}, first in {}".format(*p) for p in sorted(problems))
        )
