"""Ingest charts from patient files into typed tables and expose them as a `ClinicalStore`.

A single pass over the JSON writes one landing table, partitioned by `section`: one partition per
resource type, `files` for every file's outcome, and `outside_chart` for excluded resources. Measures
can then read several resource types without reparsing the JSON.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cache, partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.concepts import Concept
from cohortflow.functions.extensions import Extensions
from cohortflow.functions.literals import sql_in_list
from cohortflow.functions.references import extract_reference_id
from cohortflow.operators.terminology import (
    ValueSetNames,
    Terminology,
    get_valueset_names,
)
from cohortflow.session import run_concurrently
from cohortflow.sources.bundles import (
    REJECTED_CONDITION,
    parse_patient_files,
    resource_text,
)
from cohortflow.sources.datatypes import EXTENSION, STRING, ArrayOf
from cohortflow.sources.documents import DOCUMENT_SCHEMA
from cohortflow.sources.resources import (
    RESOURCE_TYPES,
    get_column_types,
    get_resource_types,
    with_typed_columns,
)
from cohortflow.sources.store import ClinicalStore
from cohortflow.storage import OutputTable, create_scratch_dir

FILE_COLUMNS = ("file_path", "sender", "modified_at", "patient_id")
_ENTRY_COLUMNS = ("position", "resource_id", "full_url", "status")


@dataclass(frozen=True)
class ChartSelection:
    """The resource types and columns to ingest from each chart.

    Observations make up most of a chart but each measure needs only a few, so they can be filtered
    to `observation_sets` before type conversion. `unread` lists columns, or entire choice elements,
    to skip. The types in `json_types` keep their raw JSON alongside their typed columns.
    """

    resource_types: tuple[str, ...] = tuple(RESOURCE_TYPES)
    observation_sets: tuple[str, ...] | None = None
    unread: tuple[str, ...] = ()
    json_types: tuple[str, ...] = ()
    outside_chart: bool = False

    @property
    def columns(self) -> list[str]:
        return [
            c
            for c in get_column_types(self.resource_types)
            if not c.startswith(self.unread)
        ]

    def __or__(self, other: ChartSelection) -> ChartSelection:
        """Return the union of the two selections."""
        both_filter_observations = (
            self.observation_sets is not None and other.observation_sets is not None
        )
        return ChartSelection(
            _ordered_union(self.resource_types, other.resource_types),
            (
                _ordered_union(self.observation_sets, other.observation_sets)
                if both_filter_observations
                else None
            ),
            tuple(name for name in self.unread if name in other.unread),
            _ordered_union(self.json_types, other.json_types),
            self.outside_chart or other.outside_chart,
        )


def _ordered_union(first: tuple[str, ...], second: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(first + second))


# Every resource of a chart, with its JSON.
FULL_CHART_SELECTION = ChartSelection(json_types=tuple(RESOURCE_TYPES))
# Every resource of a chart as columns, and the rest of the file as JSON.
FULL_FILE_SELECTION = ChartSelection(outside_chart=True)


def build_section_rows(
    documents: DataFrame,
    selection: ChartSelection,
    terminology: Terminology | None = None,
) -> DataFrame:
    """Build one row per file and per selected resource, with `section` but no clinical columns."""
    is_selected_type = f"r.resource_type IN {sql_in_list(selection.resource_types)}"
    selected_resources_sql = f"filter(resources, r -> IF(r.in_chart, {is_selected_type}, {selection.outside_chart}))"
    # The null prepended to each file's resources becomes its row in the `files` section.
    verbatim = bool(selection.json_types) or selection.outside_chart
    files = parse_patient_files(documents, verbatim).selectExpr(
        *FILE_COLUMNS,
        "outcome",
        "patient_count",
        f"IF({REJECTED_CONDITION}, json_text, NULL) AS rejected_text",
        f"concat(array(NULL), IF({REJECTED_CONDITION}, array(), {selected_resources_sql})) AS resources",
    )
    df = files.selectExpr("* EXCEPT (resources)", "inline_outer(resources)")
    if selection.observation_sets is not None:
        df = _filter_observations(df, selection.observation_sets, terminology)
    should_keep_json = F.expr("NOT in_chart") | F.col("resource_type").isin(
        list(selection.json_types)
    )
    section_sql = "CASE WHEN in_chart THEN resource_type WHEN NOT in_chart THEN 'outside_chart' END"
    return df.withColumns(
        {
            "status": F.expr(STRING.read(STRING.in_entry(".status"))),
            "resource_json": F.when(should_keep_json, F.expr(resource_text())),
            "section": F.expr(f"coalesce({section_sql}, 'files')"),
        }
    ).drop("source")


def build_landing_rows(
    documents: DataFrame,
    selection: ChartSelection = FULL_FILE_SELECTION,
    terminology: Terminology | None = None,
) -> DataFrame:
    """Build the typed rows of all sections from a batch or stream of patient files."""
    df = build_section_rows(documents, selection, terminology).drop("in_chart", "depth")
    columns = [name for name in selection.columns if name not in _ENTRY_COLUMNS]
    return with_typed_columns(df, selection.resource_types, columns).drop("entry")


def _filter_observations(
    df: DataFrame, valuesets: Iterable[str], terminology: Terminology
) -> DataFrame:
    concept_type = "struct<coding array<struct<system string, code string>>>"
    code_sql = f"try_variant_get(entry, '$.resource.code', '{concept_type}')"
    with_code_df = df.withColumn(
        "_code", F.expr(f"IF(resource_type = 'Observation', {code_sql}, NULL)")
    )
    flagged_df = terminology.flag(with_code_df, Concept("_code"), _needed=valuesets)
    return flagged_df.where("NOT resource_type <=> 'Observation' OR _needed").drop(
        "_code", "_needed"
    )


def land_charts(
    documents: DataFrame,
    selection: ChartSelection = FULL_FILE_SELECTION,
    terminology: Terminology | None = None,
) -> LandedCharts:
    """Parse patient files once and write their sections to scratch space."""
    spark = documents.sparkSession
    landing_df = build_landing_rows(documents, selection, terminology)
    table = OutputTable(spark, create_scratch_dir(spark))
    return LandedCharts(table.publish(landing_df, partition_by=["section"]), selection)


@dataclass(frozen=True, eq=False)
class LandedCharts:
    """A landing table partitioned by section. Reading one section doesn't scan the others."""

    rows: DataFrame
    selection: ChartSelection = FULL_FILE_SELECTION

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LandedCharts:
        """Load the fully ingested files that an earlier job saved to the output table at `path`."""
        schema = build_landing_rows(spark.createDataFrame([], DOCUMENT_SCHEMA)).schema
        return cls(OutputTable(spark, path).latest(schema))

    def save(self, path: str) -> LandedCharts:
        """Commit each section to an output table as a Parquet table with only its own columns."""
        spark = self.rows.sparkSession
        file_columns = [*FILE_COLUMNS, "outcome", "patient_count", "rejected_text"]
        sections = {
            name: self.resources(name) for name in self.selection.resource_types
        } | {
            "files": self._sections(["files"]).select(*file_columns),
            "outside_chart": self.outside_chart,
        }
        table = OutputTable(spark, path)
        with table.committing() as output_dir:
            writers = {
                f"{output_dir}/section={name}": df.write
                for name, df in sections.items()
            }
            run_concurrently(
                spark,
                [
                    partial(writer.parquet, partition_path)
                    for partition_path, writer in writers.items()
                ],
            )
        return LandedCharts(table.latest(self.rows.schema), self.selection)

    @property
    def files(self) -> DataFrame:
        """One row per input file, with its outcome and, if it was rejected, its text."""
        return self.rows.where("section = 'files'").selectExpr(
            *FILE_COLUMNS, "outcome", "patient_count", "rejected_text AS json_text"
        )

    @property
    def outside_chart(self) -> DataFrame:
        """Resources that are duplicates, of unknown type, or not linked to the file's patient."""
        return self.rows.where("section = 'outside_chart'").select(
            *FILE_COLUMNS, "resource_type", *_ENTRY_COLUMNS, "resource_json"
        )

    def resources(self, *resource_types: str) -> DataFrame:
        """Return the typed table for one or more resource types."""
        columns = dict.fromkeys(
            [*FILE_COLUMNS, *_ENTRY_COLUMNS, *self._columns(resource_types)]
        )
        return self._sections(resource_types).selectExpr(
            "section AS resource_type", *columns
        )

    def as_store(self, terminology: Terminology) -> ChartStore:
        """Return the charts as a store that treats each file as a separate subject."""

        def load_table(name: str) -> DataFrame:
            return self._sections(get_resource_types(name)).selectExpr(
                "file_path AS subject_key",
                "resource_id",
                "named_struct('position', position, 'json', resource_json) AS resource_key",
                "section AS resource_type",
                *(FILE_COLUMNS if name == "patients" else ["full_url"]),
                *dict.fromkeys(["status", *self._columns(get_resource_types(name))]),
            )

        spark = self.rows.sparkSession
        vocabulary = terminology.vocabulary
        return ChartStore(
            spark, cache(load_table), lambda: terminology, vocabulary, self.selection
        )

    def _columns(self, resource_types: Iterable[str]) -> list[str]:
        return [
            name
            for name in get_column_types(resource_types)
            if name in self.selection.columns
        ]

    def _sections(self, resource_types: Iterable[str]) -> DataFrame:
        return self.rows.where(f"section IN {sql_in_list(resource_types)}")


def resource_extensions() -> Extensions:
    """Return the extensions of any `ChartStore` resource whose type was ingested with its JSON."""
    extensions_type = ArrayOf(EXTENSION)
    resource_sql = "parse_json(resource_key.json)"
    extensions_sql = (
        f"try_variant_get({resource_sql}, '$.extension', '{extensions_type.json_type}')"
    )
    return Extensions(extensions_type.read(extensions_sql))


@dataclass(frozen=True, eq=False)
class ChartStore(ClinicalStore):
    """A store of ingested patient files. Resources are deduplicated and scoped to their file."""

    selection: ChartSelection = FULL_FILE_SELECTION
    # Each record was parsed from one row.
    records_fit_a_task: ClassVar[bool] = True

    def retrieve(
        self, resource_type: str, *valuesets: str, **flags: ValueSetNames
    ) -> DataFrame:
        """Retrieve resources. Raise if they weren't ingested, which would look like no evidence."""
        if resource_type not in self.selection.resource_types:
            raise LookupError(f"the selection leaves out {resource_type}")
        available_sets = self.selection.observation_sets
        requested_sets = get_valueset_names(valuesets, flags)
        if resource_type == "Observation" and available_sets is not None:
            if not requested_sets or not set(requested_sets) <= set(available_sets):
                raise LookupError(
                    f"the selection has only the observations in {available_sets}"
                )
        return super().retrieve(resource_type, *valuesets, **flags)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged. Charts are deduplicated at ingestion, so no shuffle is needed."""
        return df

    def in_sets(
        self,
        resources: DataFrame,
        concept: Concept | str,
        *valuesets: str,
        **flags: ValueSetNames,
    ) -> DataFrame:
        return self.terminology.filter(resources, concept, *valuesets, **flags)

    def with_code(
        self, resources: DataFrame, concept: Concept | str, *codes: str
    ) -> DataFrame:
        return resources.where(self.terminology.has_code(concept, *codes))

    def targets(self, resource_type: str, **flags: str) -> DataFrame:
        """Flag targets by value set. Keep non-members, which may be a reference's first match."""
        concept = RESOURCE_TYPES[resource_type].main_concept
        return self.terminology.flag(self.retrieve(resource_type), concept, **flags)

    def resolve(
        self,
        df: DataFrame,
        reference: Column | str,
        targets_df: DataFrame,
        output_column: str,
        *columns: str,
    ) -> DataFrame:
        """Resolve each reference to the first target in its file with a matching id or full URL."""
        target = F.struct("resource_key.position", "resource_id", *columns)
        join_keys: Mapping[str, Column] = {
            "resource_id": extract_reference_id("_reference"),
            "full_url": F.col("_reference"),
        }
        resolved_df = df.select("*", F.coalesce(reference).alias("_reference"))
        for target_key, reference_key in join_keys.items():
            lookup_df = targets_df.groupBy(
                "subject_key", F.col(target_key).alias("_key")
            ).agg(F.min(target).alias(f"_by_{target_key}"))
            resolved_df = resolved_df.withColumn("_key", reference_key)
            resolved_df = resolved_df.join(lookup_df, ["subject_key", "_key"], "left")
        return resolved_df.select(
            *df.columns, F.least("_by_resource_id", "_by_full_url").alias(output_column)
        )
