"""Command-line interface. Run with `python -m cohortflow <command>` or through `spark-submit`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.jobs import ingest, valuesets
from cohortflow.jobs.incremental import CurrentScreeningResults, ResourceStore
from cohortflow.jobs.measure_run import MeasureRun
from cohortflow.jobs.version_impact import compare_versions
from cohortflow.measures import screening
from cohortflow.measures.libraries import LibraryRepository
from cohortflow.measures.registry import MeasureRegistry
from cohortflow.operators.terminology import Terminology
from cohortflow.plans.definitions import Measure
from cohortflow.queries.catalog import QUERIES
from cohortflow.session import build_session
from cohortflow.sources.documents import read_documents, read_patient_documents
from cohortflow.sources.valuesets import read_terminology
from cohortflow.storage import OutputTable
from cohortflow.streaming.patient_files import BundleIngest, ScreeningStream
from cohortflow.streaming.result_feed import (
    CotestDetector,
    DailyResultCounts,
    LastPapTests,
)
from cohortflow.streaming.runner import TriggerConfig
from cohortflow.vocabulary import VOCABULARIES

_FILE_JOB_COMMANDS = {
    "validate": ingest.validate_files,
    "normalize": ingest.normalize_files,
    "land": ingest.land_files,
    "valuesets": valuesets.load_valuesets,
    "resolve-valuesets": valuesets.resolve_valuesets,
}
_OBSERVATION_STREAMS = {
    "cotests": CotestDetector,
    "last-pap": LastPapTests,
    "volumes": DailyResultCounts,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_docstring_summary(query)}")
    else:
        arguments.run(build_session(), arguments)


def parse_period(text: str) -> MeasurementPeriod:
    """A calendar year such as 2019, or two days such as 2018-07-01..2019-06-30."""
    start, _, end = text.partition("..")
    if not end:
        return MeasurementPeriod.of_year(int(start))
    return MeasurementPeriod.of_days(date.fromisoformat(start), date.fromisoformat(end))


def _run_measures(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Evaluate measures for every patient file."""
    names = arguments.measure or [screening.MEASURE.name]
    MeasureRun(
        spark,
        arguments.input,
        arguments.valuesets,
        arguments.output,
        period=arguments.period,
        vocabulary=VOCABULARIES[arguments.vocabulary],
        file_format=arguments.format,
        text_report=arguments.text_report,
        resume=arguments.resume,
        strict=arguments.strict,
    ).evaluate_all(_measures(spark, arguments, names))


def _run_comparison(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Report patients whose results differ between two measures or measure versions."""
    old, new = _measures(spark, arguments, [arguments.old, arguments.new])
    documents = read_patient_documents(spark, arguments.input)
    terminology = _load_terminology(spark, arguments)
    compare_versions(
        documents, terminology, old, new, arguments.output, arguments.period
    )


def _measures(
    spark: SparkSession, arguments: argparse.Namespace, names: Sequence[str]
) -> list[Measure]:
    """Resolve measures, preferring Python definitions. Library documents require NAME@VERSION."""
    registry = MeasureRegistry()
    for library in arguments.library:
        registry.load(library)
    requested_keys = [tuple(name.split("@", 1)) for name in names]
    if arguments.library_files:
        libraries = LibraryRepository(spark, arguments.library_files)
        registered_keys = {(measure.name, measure.version) for measure in registry}
        for name, version in {
            key for key in requested_keys if len(key) == 2
        } - registered_keys:
            registry.add(libraries.measure(name, version))
    return [registry.get(*key) for key in requested_keys]


def _run_file_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _FILE_JOB_COMMANDS[arguments.command](spark, arguments.input, arguments.output)


def _validate_schemas(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Validate every resource in the patient files against its R4 schema."""
    ingest.validate_schemas(
        spark, arguments.input, arguments.output, arguments.definitions
    )


def _merge_results(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge a batch of patient files into the table of current screening results."""
    terminology = _load_terminology(spark, arguments)
    current_results = CurrentScreeningResults(
        spark, arguments.output, terminology, arguments.period
    )
    current_results.apply(read_documents(spark, arguments.input))


def _merge_resources(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge a batch of patient files into the store of latest resource versions."""
    ResourceStore(spark, arguments.output).apply(read_documents(spark, arguments.input))


def _stream_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest resources from patient files as they arrive."""
    stream = BundleIngest(spark, arguments.output)
    stream.start(arguments.input, _build_trigger_config(arguments)).awaitTermination()


def _stream_screening(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Evaluate the screening measure on patient files as they arrive."""
    stream = ScreeningStream(spark, arguments.output)
    terminology = _load_terminology(spark, arguments)
    query = stream.start(
        arguments.input, terminology, arguments.period, _build_trigger_config(arguments)
    )
    query.awaitTermination()


def _stream_observations(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stream new observations from a Parquet table."""
    stream = _OBSERVATION_STREAMS[arguments.kind](spark, arguments.output)
    query = stream.start(
        arguments.input,
        _load_terminology(spark, arguments),
        _build_trigger_config(arguments),
    )
    query.awaitTermination()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a query or recipe on a data folder and write its result."""
    result = QUERIES[arguments.name](spark, arguments.input)
    print(OutputTable(spark, arguments.output, arguments.format).commit(result))


def _load_terminology(
    spark: SparkSession, arguments: argparse.Namespace
) -> Terminology:
    return read_terminology(
        spark, arguments.valuesets, VOCABULARIES[arguments.vocabulary]
    )


def _build_trigger_config(arguments: argparse.Namespace) -> TriggerConfig:
    return TriggerConfig(arguments.interval, arguments.files_per_batch)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


_OPTIONS = {
    "--valuesets": {"required": True, "help": "a folder or table of ValueSet files"},
    "--vocabulary": {"choices": VOCABULARIES, "default": "example"},
    "--period": {
        "type": parse_period,
        "default": CALENDAR_2019,
        "help": parse_period.__doc__,
    },
    "--measure": {
        "action": "append",
        "metavar": "NAME[@VERSION]",
        "help": "may be repeated",
    },
    "--library": {
        "action": "append",
        "default": [],
        "help": "a module or .py file of measures",
    },
    "--library-files": {"help": "a folder or table of Library documents"},
    "--format": {"choices": ["parquet", "json"], "default": "parquet"},
    "--text-report": {"action": "store_true", "help": 'also write "name: value" text'},
    "--resume": {
        "action": "store_true",
        "help": "skip measures that an earlier run finished",
    },
    "--definitions": {
        "help": "StructureDefinition files to use in place of the built-in schema"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on resources that measures can't judge",
    },
    "--old": {"required": True, "metavar": "NAME[@VERSION]"},
    "--new": {"required": True, "metavar": "NAME[@VERSION]"},
    "--interval": {"help": 'keep running, with a batch every "1 minute" for example'},
    "--files-per-batch": {"type": int},
    "--kind": {"required": True, "choices": _OBSERVATION_STREAMS},
    "--name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "see `list`",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortflow")
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *options: str, help_source: Callable | None = None
    ) -> None:
        command = commands.add_parser(
            name, help=_get_docstring_summary(help_source or handler)
        )
        command.add_argument(
            "input", help="a folder, or a table whose name ends in .parquet"
        )
        command.add_argument("output", help="the folder to write under")
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        command.set_defaults(run=handler)

    terminology_options = ("--valuesets", "--vocabulary")
    trigger_options = ("--interval", "--files-per-batch")
    measure_options = ("--library", "--library-files", "--period")
    run_options = ("--format", "--text-report", "--resume", "--strict")
    add_command(
        "measure",
        _run_measures,
        *terminology_options,
        "--measure",
        *measure_options,
        *run_options,
    )
    add_command(
        "compare",
        _run_comparison,
        *terminology_options,
        "--old",
        "--new",
        *measure_options,
    )
    for name, job in _FILE_JOB_COMMANDS.items():
        add_command(name, _run_file_job, help_source=job)
    add_command("check-schemas", _validate_schemas, "--definitions")
    add_command("merge-results", _merge_results, *terminology_options, "--period")
    add_command("merge-resources", _merge_resources)
    add_command("stream-ingest", _stream_ingest, *trigger_options)
    add_command(
        "stream-screening",
        _stream_screening,
        *terminology_options,
        "--period",
        *trigger_options,
    )
    add_command(
        "stream-feed",
        _stream_observations,
        "--kind",
        *terminology_options,
        *trigger_options,
    )
    add_command("query", _run_query, "--name", "--format")
    commands.add_parser("list", help="List the queries and recipes.")
    return parser
