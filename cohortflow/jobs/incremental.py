"""Tables that are updated incrementally as new and re-sent patient files arrive.

The latest file wins, by modification time and then path, regardless of load order. Each table
tracks the path and modification time of the files it has processed, and a load parses only
unprocessed files. Reruns are therefore idempotent and still pick up new files of any date.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.jobs.ingest import get_rejected_files
from cohortflow.jobs.measure_run import evaluate_files
from cohortflow.measures import screening
from cohortflow.operators.batch_log import BatchLog
from cohortflow.operators.relational import fingerprint, union_all
from cohortflow.operators.terminology import Terminology
from cohortflow.operators.upsert import MergeOnReadTable
from cohortflow.sources.charts import (
    FILE_COLUMNS,
    FULL_CHART_SELECTION,
    LandedCharts,
    build_section_rows,
)
from cohortflow.sources.documents import ensure_min_partitions
from cohortflow.storage import OutputTable, materialize, scratch_scope


def split_by_modification_time(documents: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split a backlog into loads that cover equal ranges of modification time."""
    modified_ts = F.expr("coalesce(unix_seconds(modified_at), 0)")
    min_ts, max_ts = (
        documents.select(F.min(modified_ts), F.max(modified_ts)).fillna(0).first()
    )
    step = (max_ts - min_ts) // num_loads + 1
    starts = range(min_ts, max_ts + 1, step)
    return [
        documents.where(modified_ts.between(start, start + step - 1))
        for start in starts
    ]


class IncrementalTable(ABC):
    """A keyed table that is updated by incremental loads of patient files.

    `settings` identifies all other inputs the rows depend on. Changing it reprocesses every file.
    """

    _FILES = "file_path string, modified_at timestamp, settings string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: tuple[str, ...],
        settings: str = "",
    ):
        self.table = MergeOnReadTable(
            spark, path, schema, key, newest_by=("modified_at", "file_path")
        )
        self.files = BatchLog(spark, f"{path}_files", self._FILES, ["file_path"])
        self.settings = settings

    def apply(self, documents: DataFrame) -> None:
        """Process the new files in one load and upsert the resulting rows into the table."""
        with scratch_scope(documents.sparkSession):
            new_documents = self._new(documents)
            files = materialize(
                new_documents.select(
                    "file_path", "modified_at", F.lit(self.settings).alias("settings")
                )
            )
            if files.isEmpty():
                return
            batch_id = self.files.last_batch() + 1
            load_id = f"load-{batch_id}-{fingerprint(files)}"
            if not self.table.has_load(load_id):
                self.table.upsert(
                    self._updates(load_id, ensure_min_partitions(new_documents)),
                    load_id,
                )
            self.files.append_once(files, batch_id)

    def backfill(self, documents: DataFrame, num_loads: int) -> DataFrame:
        """Ingest the new files of a backlog in several loads and return the table."""
        for batch in split_by_modification_time(documents, num_loads):
            self.apply(batch)
        return self.table.read()

    def _new(self, documents: DataFrame) -> DataFrame:
        if self.files.last_batch() < 0:
            return documents
        processed = self.files.read()
        stale = processed.where(F.col("settings") != self.settings).select(
            F.max("batch_id")
        )
        last_stale_batch = stale.fillna(-1).first()[0]
        return _exclude_files(
            documents, processed.where(F.col("batch_id") > last_stale_batch)
        )

    @abstractmethod
    def _updates(self, load_id: str, documents: DataFrame) -> DataFrame:
        """Quarantine unusable input and return the rows to upsert."""


class CurrentScreeningResults(IncrementalTable):
    """Maintains `results`: the screening result from the latest file per sender and patient."""

    SCHEMA = (
        "sender string, patient_id string, file_path string, modified_at timestamp,"
        " initial_population boolean, denominator_exclusion boolean, numerator boolean,"
        " pap_count bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        terminology: Terminology,
        period: MeasurementPeriod = CALENDAR_2019,
    ):
        key = ("sender", "patient_id")
        settings = f"{period} {terminology.fingerprint}"
        super().__init__(spark, f"{output}/results", self.SCHEMA, key, settings)
        self.quarantine = OutputTable(spark, f"{output}/quarantine")
        self.terminology = terminology
        self.period = period

    def _updates(self, load_id: str, documents: DataFrame) -> DataFrame:
        measure = screening.OUTCOME_ONLY
        files, results = evaluate_files(
            documents, measure, self.terminology, self.period
        )
        _append_if_new_file(_get_unusable_files(files), self.quarantine, load_id)
        return results.where("patient_id IS NOT NULL")


class ResourceStore(IncrementalTable):
    """Maintains `resources`: the latest copy of each chart resource, even if newer files omit it."""

    SCHEMA = (
        "sender string, patient_id string, resource_type string, resource_id string,"
        " file_path string, modified_at timestamp, status string, resource_json string"
    )

    def __init__(self, spark: SparkSession, output: str):
        key = ("sender", "patient_id", "resource_type", "resource_id")
        super().__init__(spark, f"{output}/resources", self.SCHEMA, key)
        self.set_aside = OutputTable(spark, f"{output}/set_aside")

    def _updates(self, load_id: str, documents: DataFrame) -> DataFrame:
        parsed = materialize(
            build_section_rows(documents, FULL_CHART_SELECTION).drop("entry")
        )
        resources = parsed.where("in_chart AND patient_id IS NOT NULL")
        missing_id = resources.where("resource_id IS NULL").selectExpr(
            *FILE_COLUMNS, "'no_resource_id' AS reason", "resource_json AS json_text"
        )
        unusable = _get_unusable_files(LandedCharts(parsed).files)
        _append_if_new_file(union_all([unusable, missing_id]), self.set_aside, load_id)
        return resources.where("resource_id IS NOT NULL")


def _append_if_new_file(df: DataFrame, table: OutputTable, load_id: str) -> None:
    """Append rows, skipping files already in the table from an interrupted or repeated load."""
    table.append_once(_exclude_files(df, table.everything(df.schema)), load_id)


def _exclude_files(df: DataFrame, files: DataFrame) -> DataFrame:
    file_keys = files.selectExpr("file_path AS _path", "modified_at AS _time")
    return df.join(
        file_keys, F.expr("file_path = _path AND modified_at <=> _time"), "anti"
    )


def _get_unusable_files(files: DataFrame) -> DataFrame:
    """Return rejected files and files whose Patient has no id to use as a key."""
    missing_patient_id = files.where(
        "patient_count > 0 AND patient_id IS NULL"
    ).selectExpr("file_path", "sender", "modified_at", "'no_patient_id' AS reason")
    return union_all([get_rejected_files(files), missing_patient_id])
