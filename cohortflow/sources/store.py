"""Source-independent access to the clinical data used by criteria and measures."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.concepts import Coding, Concept
from cohortflow.functions.moments import Moment
from cohortflow.functions.references import extract_reference_id
from cohortflow.operators.terminology import ValueSetNames, Terminology
from cohortflow.session import memoize, enable_skew_join_optimization
from cohortflow.sources.resources import (
    RESOURCE_TABLES,
    RESOURCE_TYPES,
    get_column_types,
    get_resource_types,
)
from cohortflow.sources.valuesets import read_terminology
from cohortflow.vocabulary import EXAMPLE_VOCABULARY, Vocabulary

# `resource_key` identifies a resource within its subject and type, and serves as a tiebreaker. In
# typed tables it is the id. In patient files, where ids may be missing, it is the file entry.
IDENTITY_COLUMNS = ("subject_key", "resource_id", "resource_key")


@dataclass(frozen=True, eq=False)
class ClinicalStore:
    """Typed resource tables keyed by `subject_key`, and the terminology used to query them.

    Tables may contain duplicate rows. Filter and project first, then deduplicate with `once`.
    """

    spark: SparkSession
    table: Callable[[str], DataFrame]
    load_terminology: Callable[[], Terminology]
    vocabulary: Vocabulary = EXAMPLE_VOCABULARY
    records_fit_a_task: ClassVar[bool] = False

    @property
    def terminology(self) -> Terminology:
        return self.load_terminology()

    @property
    def patients(self) -> DataFrame:
        return self.table("patients")

    def retrieve(
        self, resource_type: str, *valuesets: str, **flags: ValueSetNames
    ) -> DataFrame:
        """Return the resources of one type, optionally filtered by value set.

        A resource matches if its main concept is in any of the given value sets. Those passed by
        keyword are part of the filter too, and add a Boolean column named after the keyword.
        """
        definition = RESOURCE_TYPES[resource_type]
        resources = self.table(definition.table)
        if len(get_resource_types(definition.table)) > 1:
            resources = resources.where(f"resource_type = '{resource_type}'")
        if not valuesets and not flags:
            return resources
        if definition.main_concept is None:
            raise ValueError(
                f"{resource_type} has no code to match against a value set"
            )
        return self.in_sets(resources, definition.main_concept, *valuesets, **flags)

    def in_sets(
        self,
        resources: DataFrame,
        concept: Concept | str,
        *valuesets: str,
        **flags: ValueSetNames,
    ) -> DataFrame:
        """Filter by value set like `retrieve`, using the given concept. May return duplicates."""
        return self.terminology.matches(resources, concept, *valuesets, **flags)

    def with_code(
        self, resources: DataFrame, concept: Concept | str, *codes: str
    ) -> DataFrame:
        """Filter to resources whose concept has one of the named codes. May return duplicates."""
        codings = Concept.of(concept).explode(resources, "_coding")
        return codings.where(self.terminology.has_code(Coding("_coding"), *codes)).drop(
            "_coding"
        )

    def targets(self, resource_type: str, **flags: str) -> DataFrame:
        """Return targets for `resolve`, limited to the given value sets, with a flag for each."""
        return self.retrieve(resource_type, **flags)

    def once(self, resources: DataFrame, *columns: Column | str) -> DataFrame:
        """Select the identity columns and the given columns, then deduplicate."""
        return self.distinct(resources.select(*IDENTITY_COLUMNS, *columns))

    def distinct(self, df: DataFrame) -> DataFrame:
        """Drop duplicate rows caused by repeated delivery."""
        return df.distinct()

    def with_birth_date(self, df: DataFrame) -> DataFrame:
        """Add the subject's `birth_date`, or null if the subject has no patient row."""
        return df.join(
            self.patients.select("subject_key", "birth_date"), "subject_key", "left"
        )

    def resolve(
        self,
        df: DataFrame,
        reference: Column | str,
        targets: DataFrame,
        output_column: str,
        *columns: str,
    ) -> DataFrame:
        """Left join each row to the target it references.

        `output_column` is a struct of the target's `resource_id` and `columns`, or null if there
        is no match. Targets with a `subject_key` only match rows of the same subject.
        """
        scope_keys = ["subject_key"] if "subject_key" in targets.columns else []
        valid_targets = targets.where("NOT contains(resource_id, '/')")
        lookup = self.distinct(
            valid_targets.select(*scope_keys, "resource_id", *columns)
        ).select(
            *scope_keys,
            F.expr("resource_id AS _named"),
            F.struct("resource_id", *columns).alias(output_column),
        )
        # Give rows without a reference synthetic join keys that never match, to avoid null-key skew.
        join_key = F.coalesce(
            extract_reference_id(reference), F.expr("concat('/', resource_id)")
        )
        joined = df.withColumn("_named", join_key).join(
            lookup, [*scope_keys, "_named"], "left"
        )
        return joined.drop("_named")

    def with_resources(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> ClinicalStore:
        """Return a view of the store with `transform` applied to each of `RESOURCE_TABLES`."""
        return self._with_tables(RESOURCE_TABLES, transform)

    def with_patients(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> ClinicalStore:
        return self._with_tables(("patients",), transform)

    def with_terminology(self, terminology: Terminology) -> ClinicalStore:
        return replace(self, load_terminology=lambda: terminology)

    def stored_before(self, cutoff: Moment) -> ClinicalStore:
        """Return a point-in-time view: all patients, and resources last updated before `cutoff`."""
        return self.with_resources(
            lambda df: df.where(df.last_updated < cutoff.earliest)
        )

    def only_subjects(self, subjects: DataFrame) -> ClinicalStore:
        return self._with_tables(
            ("patients", *RESOURCE_TABLES),
            lambda df: df.join(subjects, "subject_key", "semi"),
        )

    def _with_tables(
        self, table_names: tuple[str, ...], transform: Callable[[DataFrame], DataFrame]
    ) -> ClinicalStore:
        def load_table(name: str) -> DataFrame:
            return (
                transform(self.table(name)) if name in table_names else self.table(name)
            )

        return replace(self, table=cache(load_table))


def open_store(
    spark: SparkSession,
    folder: str,
    valuesets: str | None = None,
    vocabulary: Vocabulary = EXAMPLE_VOCABULARY,
) -> ClinicalStore:
    """Open a store over a folder of typed tables, each named `<table>.parquet`.

    Value sets are loaded lazily from `valuesets`, which defaults to the folder's
    `valueset_files.parquet`.
    """
    enable_skew_join_optimization(spark)

    def load_table(name: str) -> DataFrame:
        df = spark.read.schema(get_table_schema(name)).parquet(
            f"{folder}/{name}.parquet"
        )
        return with_identity_columns(df, name)

    def load_terminology() -> Terminology:
        return read_terminology(
            spark, valuesets or f"{folder}/valueset_files.parquet", vocabulary
        )

    return ClinicalStore(
        spark, cache(load_table), memoize(load_terminology), vocabulary
    )


def get_table_schema(table: str) -> str:
    """Return the read schema for a typed table. Columns missing from its files are read as null."""
    resource_types = get_resource_types(table)
    columns = {
        "subject_key": "bigint",
        "resource_id": "string",
        "resource_type": "string",
    }
    columns |= {
        name: datatype.sql_type
        for name, datatype in get_column_types(resource_types).items()
    }
    columns |= {"last_updated": "timestamp"}
    if len(resource_types) == 1:
        del columns["resource_type"]
    if table == "patients":
        del columns["resource_id"]
        columns["replaced_by"] = "bigint"
    if table == "catalog_resources":
        del columns["subject_key"], columns["last_updated"]
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def with_identity_columns(df: DataFrame, table: str) -> DataFrame:
    """Add the identity columns that a typed table doesn't store."""
    resource_id_sql = "string(subject_key)" if table == "patients" else "resource_id"
    derived_columns = {
        "resource_id": F.expr(resource_id_sql),
        "resource_key": F.expr(resource_id_sql),
    }
    first_type, *other_types = get_resource_types(table)
    if not other_types:
        derived_columns["resource_type"] = F.lit(first_type)
    return df.withColumns(derived_columns)
