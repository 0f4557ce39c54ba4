"""Evaluate measures for every patient file, from raw JSON to written results."""

import hashlib
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.jobs.ingest import report_files
from cohortflow.operators.relational import fingerprint
from cohortflow.operators.terminology import Terminology
from cohortflow.plans.definitions import Measure
from cohortflow.plans.evaluation import evaluate
from cohortflow.plans.rendering import render_report_text
from cohortflow.reports import quality
from cohortflow.session import run_concurrently
from cohortflow.sources.charts import FILE_COLUMNS, ChartStore, land_charts
from cohortflow.sources.documents import (
    read_documents,
    read_patient_documents,
    ensure_min_partitions,
)
from cohortflow.sources.valuesets import read_terminology
from cohortflow.storage import OutputTable, publish
from cohortflow.vocabulary import EXAMPLE_VOCABULARY, Vocabulary


@dataclass(frozen=True)
class MeasureRun:
    """The inputs, output folder and period of a run. Each input is a folder or a Parquet table.

    Under `output`, a run writes `quarantine` and `warnings` once. For each measure it writes
    `<name>/results` with one row per file, `<name>/report` if `text_report` is set, and one table
    per check.

    With `resume`, a measure is skipped if its latest results have the same version and period and
    were computed from identical patient files and value sets. With `strict`, any resource that
    measures can't evaluate is written to `errors`, and the run fails without writing results.
    """

    spark: SparkSession
    patient_files: str
    valuesets: str | Sequence[str]
    output: str
    period: MeasurementPeriod = CALENDAR_2019
    vocabulary: Vocabulary = EXAMPLE_VOCABULARY
    file_format: str = "parquet"
    text_report: bool = False
    resume: bool = False
    strict: bool = False

    def evaluate(self, measure: Measure) -> DataFrame:
        """Run one measure and return its written results."""
        return self.evaluate_all([measure])[measure.name]

    def evaluate_all(self, measures: Sequence[Measure]) -> dict[str, DataFrame]:
        """Run several measures in one pass over the files and return their results by name."""
        if len({measure.name for measure in measures}) < len(measures):
            raise ValueError("the measures of one run need different names")
        documents = read_documents(self.spark, self.patient_files)
        terminology, documents_fingerprint = run_concurrently(
            self.spark,
            [
                partial(read_terminology, self.spark, self.valuesets, self.vocabulary),
                partial(fingerprint, documents),
            ],
        )
        required_valuesets = [
            name for measure in measures for name in measure.valuesets
        ]
        terminology.require(
            *required_valuesets, *(quality.VALIDATION_VALUESETS if self.strict else ())
        )
        inputs = repr(
            (
                documents_fingerprint,
                terminology.fingerprint,
                self.file_format,
                self.strict,
            )
        )
        suffix = f"{self.period}_{hashlib.sha256(inputs.encode()).hexdigest()[:16]}"
        labels = {measure.name: f"{measure.version}_{suffix}" for measure in measures}
        results = {m.name: self._finished(m, labels[m.name]) for m in measures}
        if not (
            pending := [
                measure for measure in measures if results[measure.name] is None
            ]
        ):
            return results

        selection = reduce(operator.or_, (measure.selection for measure in pending))
        if self.strict:
            selection |= quality.VALIDATION_SELECTION
        landed = land_charts(ensure_min_partitions(documents), selection, terminology)
        store = landed.as_store(terminology)
        # Write the file reports first, because a resumed run skips them once results exist.
        plan_tasks = (partial(self._plan, store, measure) for measure in pending)
        _, *result_dfs = run_concurrently(
            self.spark, [partial(report_files, landed.files, self.output), *plan_tasks]
        )
        if self.strict:
            self._write_errors(store)
        write_tasks = {
            measure.name: partial(self._write, store, measure, df, labels[measure.name])
            for measure, df in zip(pending, result_dfs)
        }
        return results | dict(
            zip(write_tasks, run_concurrently(self.spark, list(write_tasks.values())))
        )

    def find_errors(self) -> DataFrame:
        """Write resources that can't be evaluated to `errors`. A `strict` run fails if any exist."""
        terminology = read_terminology(self.spark, self.valuesets, self.vocabulary)
        terminology.require(*quality.VALIDATION_VALUESETS)
        landed = land_charts(
            read_patient_documents(self.spark, self.patient_files),
            quality.VALIDATION_SELECTION,
        )
        report_files(landed.files, self.output)
        return self._write_errors(landed.as_store(terminology))

    def _write_errors(self, store: ChartStore) -> DataFrame:
        errors = publish(
            quality.find_file_errors(store, self.period), f"{self.output}/errors"
        )
        if self.strict:
            quality.require_no_errors(errors, "file_path")
        return errors

    def _plan(self, store: ChartStore, measure: Measure) -> DataFrame:
        return evaluate(
            store, measure.definitions, self.period, keep=FILE_COLUMNS, with_items=True
        )

    def _write(
        self, store: ChartStore, measure: Measure, results: DataFrame, label: str
    ) -> DataFrame:
        for name, check in measure.checks.items():
            check_results = check(store, self.period).withColumnRenamed(
                "subject_key", "file_path"
            )
            self._table(measure, name).commit(check_results, label)
        written = self._table(measure, "results").publish(results, label)
        if self.text_report:
            self._table(measure, "report", "text").commit(
                render_report_text(written, measure), label
            )
        return written

    def _finished(self, measure: Measure, label: str) -> DataFrame | None:
        """Return this measure's results from a previous run, or None if they can't be reused."""
        table_names = ["results", *(["report"] if self.text_report else [])]
        commits = (self._table(measure, name).last() for name in table_names)
        if self.resume and all(commit and commit.label == label for commit in commits):
            return self._table(measure, "results").latest()
        return None

    def _table(
        self, measure: Measure, name: str, file_format: str | None = None
    ) -> OutputTable:
        path = f"{self.output}/{measure.name}/{name}"
        return OutputTable(self.spark, path, file_format or self.file_format)


def evaluate_files(
    documents: DataFrame,
    measure: Measure,
    terminology: Terminology,
    period: MeasurementPeriod,
) -> tuple[DataFrame, DataFrame]:
    """Return every file's outcome, and the measure's flags and counts for files with a Patient."""
    terminology.require(*measure.valuesets)
    landed = land_charts(documents, measure.selection, terminology)
    store = landed.as_store(terminology)
    return landed.files, evaluate(store, measure.definitions, period, keep=FILE_COLUMNS)
