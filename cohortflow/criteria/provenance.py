"""Reverse reference lookup of the Provenance records that target a resource."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.references import extract_reference_id
from cohortflow.operators.relational import get_single_row_per_key
from cohortflow.sources.store import ClinicalStore


def with_provenance(
    store: ClinicalStore, resources: DataFrame, strict: bool = False
) -> DataFrame:
    """Add `provenance_count` and, if it is 1, that record's `provenance_id` and `recorded` string.

    Targets are matched by id only; the resource type in the reference isn't checked.
    """
    targets = store.retrieve("Provenance").withColumn("target", F.explode("targets"))
    provenance_links = store.once(
        targets, extract_reference_id("target").alias("target_id"), "recorded"
    ).selectExpr(
        "subject_key",
        "target_id AS resource_id",
        "resource_id AS provenance_id",
        "recorded",
    )
    join_keys = ["subject_key", "resource_id"]
    provenance_by_resource = get_single_row_per_key(
        provenance_links, join_keys, "provenance_count", strict
    )
    return resources.join(provenance_by_resource, join_keys, "left").fillna(
        0, ["provenance_count"]
    )
