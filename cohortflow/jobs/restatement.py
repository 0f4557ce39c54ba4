"""Restate year-end screening results to account for late-arriving records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod, Moment
from cohortflow.measures import screening
from cohortflow.operators.relational import union_all
from cohortflow.operators.upsert import MergeOnReadTable
from cohortflow.plans.evaluation import evaluate
from cohortflow.sources.store import ClinicalStore
from cohortflow.storage import materialize

_CLINICAL_TABLES = (
    "encounters",
    "observations",
    "conditions",
    "care_events",
    "care_requests",
)
_FLAG_COLUMNS = {
    "population": "initial_population",
    "exclusion": "denominator_exclusion",
    "numerator": "numerator",
}
_BEFORE_COLUMNS = [f"{name}_before" for name in _FLAG_COLUMNS]
_AFTER_COLUMNS = [f"{name}_after" for name in _FLAG_COLUMNS]
_SCHEMA = ", ".join(
    [
        "subject_key bigint, late_count bigint",
        *(f"{name} boolean" for name in _BEFORE_COLUMNS + _AFTER_COLUMNS),
        "on_time_digest decimal(38), late_digest decimal(38)",
    ]
)


def restate_screening(
    store: ClinicalStore, output: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Store period-end results alongside current results, and flag differences as `changed`.

    For change detection, the table holds two digests per patient: one of the on-time rows and one
    of the late rows. A run first writes year-end results for patients whose on-time digest is new
    or changed. It then re-evaluates only those whose late digest changed and upserts their results.
    """
    table = MergeOnReadTable(
        store.spark, f"{output}/{period}", _SCHEMA, ["subject_key"], []
    )
    cutoff = period.end.plus(1)
    digests = materialize(_compute_record_digests(store, cutoff))

    def upsert_results(
        load_type: str,
        subjects: DataFrame,
        source: ClinicalStore,
        *flag_groups: list[str],
    ) -> None:
        if subjects.isEmpty():
            return
        last_commit = table.table.last()
        subject_store = (
            source.only_subjects(subjects.select("subject_key"))
            if last_commit
            else source
        )
        flag_exprs = [column for names in flag_groups for column in _alias_flags(names)]
        results = evaluate(subject_store, screening.OUTCOME, period).selectExpr(
            "subject_key", *flag_exprs
        )
        table.upsert(
            subjects.join(results, "subject_key"),
            f"{load_type}-{last_commit.number if last_commit else 0}",
        )

    new_or_changed = digests.join(
        table.read(), ["subject_key", "on_time_digest"], "anti"
    )
    late_defaults = {"late_count": F.lit(0), "late_digest": F.lit(0)}
    on_time_store = store.stored_before(cutoff)
    upsert_results(
        "year-end",
        materialize(new_or_changed.withColumns(late_defaults)),
        on_time_store,
        _BEFORE_COLUMNS,
        _AFTER_COLUMNS,
    )

    stored = table.read().selectExpr(
        "subject_key", "late_digest AS known_digest", *_BEFORE_COLUMNS
    )
    affected = digests.join(stored, "subject_key").where("late_digest != known_digest")
    upsert_results("restatement", materialize(affected), store, _AFTER_COLUMNS)

    unchanged_sql = " AND ".join(
        f"{before} <=> {after}"
        for before, after in zip(_BEFORE_COLUMNS, _AFTER_COLUMNS)
    )
    current = table.read().join(digests, "subject_key", "semi")
    return current.selectExpr(
        "subject_key",
        "late_count",
        *_BEFORE_COLUMNS,
        *_AFTER_COLUMNS,
        f"NOT ({unchanged_sql}) AS changed",
    )


def _compute_record_digests(store: ClinicalStore, cutoff: Moment) -> DataFrame:
    """Compute each patient's `on_time_digest`, `late_digest` and `late_count`.

    `on_time_digest` also covers the patient's gender and birth date, and the value sets.
    """
    resources = union_all(
        store.table(name).select(
            "subject_key",
            F.struct("resource_type", "resource_id").alias("resource"),
            (F.col("last_updated") >= cutoff.earliest).alias("late"),
            "last_updated",
        )
        for name in _CLINICAL_TABLES
    )
    digest_sql = "cast(xxhash64(resource, last_updated) AS decimal(38))"
    # Partial aggregation reduces on-time resources to one row per subject and task pre-shuffle.
    totals = (
        resources.groupBy("subject_key", "late", F.expr("IF(late, resource, NULL)"))
        .agg(F.expr(f"sum({digest_sql}) AS digest"))
        .groupBy("subject_key")
        .agg(
            F.expr("sum(digest) FILTER (WHERE NOT late) AS on_time_digest"),
            F.expr("sum(digest) FILTER (WHERE late) AS late_digest"),
            F.expr("count_if(late) AS late_count"),
        )
    )
    patient_digest_sql = (
        f"xxhash64(gender, '{store.terminology.fingerprint}', birth_date)"
    )
    return store.patients.join(totals, "subject_key", "left").selectExpr(
        "subject_key",
        f"coalesce(on_time_digest, 0) + {patient_digest_sql} AS on_time_digest",
        "coalesce(late_digest, 0) AS late_digest",
        "coalesce(late_count, 0) AS late_count",
    )


def _alias_flags(aliases: list[str]) -> list[str]:
    return [
        f"{flag} AS {alias}" for flag, alias in zip(_FLAG_COLUMNS.values(), aliases)
    ]
