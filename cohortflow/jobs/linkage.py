"""Record linkage: merge patient records that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.graphs import find_connected_components
from cohortflow.sources.store import ClinicalStore
from cohortflow.storage import materialize, publish


def link_records(store: ClinicalStore, output: str) -> ClinicalStore:
    """Write `person_keys` and return a store keyed by person instead of by patient record.

    Records belong to the same person if `replaced_by` links them, directly or transitively. The
    record with the smallest key survives: its patient row gains a `record_count` column, and the
    resources of all linked records are reassigned to it.
    """
    records = store.patients.selectExpr("subject_key AS node", "replaced_by AS target")
    edges = records.join(records.selectExpr("node AS target"), "target", "semi")
    merge_mapping = materialize(
        find_connected_components(edges)
        .where("node != group")
        .selectExpr("node AS subject_key", "group AS merged_into")
    )

    def add_person_key(df: DataFrame) -> DataFrame:
        person_key = F.expr("coalesce(merged_into, subject_key)")
        return df.join(merge_mapping, "subject_key", "left").withColumn(
            "person_key", person_key
        )

    def rekey_resources(resources: DataFrame) -> DataFrame:
        new_keys = {
            "subject_key": F.col("person_key"),
            "resource_key": F.struct("resource_key", "subject_key"),
        }
        return (
            add_person_key(resources).withColumns(new_keys).select(*resources.columns)
        )

    def deduplicate_patients(patients: DataFrame) -> DataFrame:
        duplicate_counts = merge_mapping.groupBy(
            F.expr("merged_into AS subject_key")
        ).count()
        return (
            patients.join(merge_mapping, "subject_key", "anti")
            .join(duplicate_counts, "subject_key", "left")
            .selectExpr(*patients.columns, "coalesce(count, 0) + 1 AS record_count")
        )

    publish(
        add_person_key(store.patients).select("subject_key", "person_key"),
        f"{output}/person_keys",
    )
    return store.with_resources(rekey_resources).with_patients(deduplicate_patients)
