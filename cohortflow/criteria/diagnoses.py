"""Resolve encounter diagnoses to the Condition resources they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.concepts import first_coding
from cohortflow.functions.lists import length, single_element
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore


def principal_diagnosis_references() -> Column:
    """Return the references of an encounter's rank 1 diagnoses."""
    return F.expr("filter(diagnoses, d -> d.rank = 1).reference")


def principal_reference() -> Column:
    """Return the principal diagnosis reference, or null unless exactly one entry has rank 1."""
    return single_element(principal_diagnosis_references()).alias("principal_reference")


def has_multiple_principal_diagnoses() -> Column:
    return length(principal_diagnosis_references()) > 1


def explode_diagnoses(store: ClinicalStore) -> DataFrame:
    """Return one row per diagnosis with `position`, `rank`, `reference` and resolved `condition`."""
    encounters_with_diagnoses = store.retrieve("Encounter").where(
        "array_size(diagnoses) > 0"
    )
    entries = store.once(encounters_with_diagnoses, "diagnoses").selectExpr(
        *IDENTITY_COLUMNS, "posexplode(diagnoses) AS (position, entry)"
    )
    return _resolve_condition(
        store, entries.select(*IDENTITY_COLUMNS, "position", "entry.*"), "reference"
    )


def get_principal_diagnoses(store: ClinicalStore) -> DataFrame:
    """Return each encounter's principal `condition`, with the lookup status in `outcome`."""
    encounters = store.once(
        store.retrieve("Encounter"),
        length(principal_diagnosis_references()).alias("principal_count"),
        principal_reference(),
    )
    outcome = F.expr(
        """CASE WHEN principal_count = 0 THEN 'none' WHEN principal_count > 1 THEN 'ambiguous'
            WHEN condition IS NULL THEN 'unresolved' ELSE 'found' END"""
    )
    return _resolve_condition(store, encounters, "principal_reference").withColumn(
        "outcome", outcome
    )


def _resolve_condition(
    store: ClinicalStore, df: DataFrame, reference_col: str
) -> DataFrame:
    conditions = store.retrieve("Condition").withColumnRenamed("code", "concept")
    coded_conditions = conditions.select("*", *first_coding("concept").fields())
    return store.resolve(
        df, reference_col, coded_conditions, "condition", "code_system", "code"
    )
