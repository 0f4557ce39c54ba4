"""Terminology reports: value set membership, unmapped codes and cohort sizes."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.concepts import Coding, Concept
from cohortflow.functions.moments import MeasurementPeriod, Moment
from cohortflow.measures import screening
from cohortflow.operators.relational import union_all
from cohortflow.operators.terminology import ANY_VALUESET
from cohortflow.plans.evaluation import evaluate
from cohortflow.sources.resources import CODED_TABLES, get_main_concept
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore

# 2^14 registers keep the standard error of a distinct count near 0.8%.
_HLL_LG_CONFIG_K = 14
# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def _union_coded_tables(
    store: ClinicalStore,
    column_name: str,
    add_column: Callable[[Concept, DataFrame], DataFrame],
) -> DataFrame:
    """Union all coded tables, adding `source_table` and a column derived from the main concept."""
    return union_all(
        add_column(get_main_concept(table), store.table(table)).selectExpr(
            *IDENTITY_COLUMNS,
            f"'{table}' AS source_table",
            "resource_type",
            "last_updated",
            column_name,
        )
        for table in CODED_TABLES
    )


def _match_valuesets(store: ClinicalStore) -> DataFrame:
    """Return one row per resource, coding and matching value set, keeping duplicate deliveries."""

    def explode_codings(concept: Concept, resources: DataFrame) -> DataFrame:
        coding_struct = F.struct("coding.system", "coding.code")
        return concept.explode(resources, "coding").withColumn("coding", coding_struct)

    return store.terminology.join_sets(
        _union_coded_tables(store, "coding", explode_codings), Coding("coding")
    )


def get_valueset_memberships(store: ClinicalStore) -> DataFrame:
    """Return one row per resource and value set containing its main concept."""
    columns = [*IDENTITY_COLUMNS, "source_table", "resource_type", "valueset_url"]
    return _match_valuesets(store).select(columns).distinct()


def unmapped_codes(store: ClinicalStore) -> DataFrame:
    """Count codes on resources in no value set, flagging mismatches due only to case or spaces."""

    def add_concept(concept: Concept, resources: DataFrame) -> DataFrame:
        return resources.selectExpr(
            "*", f"struct({concept.codings} AS coding) AS concept"
        )

    resources = _union_coded_tables(store, "concept", add_concept)
    flagged = store.terminology.flag(resources, "concept", mapped=ANY_VALUESET)
    codings = (
        flagged.where("NOT mapped")
        .selectExpr("*", "inline(concept.coding)")
        .where("system IS NOT NULL AND code IS NOT NULL")
        .selectExpr(
            *IDENTITY_COLUMNS,
            "resource_type",
            "source_table",
            "system AS code_system",
            "code",
        )
        .distinct()
    )
    counts = codings.groupBy("source_table", "code_system", "code").agg(
        F.expr("count(*) AS resource_count"),
        F.expr("count(DISTINCT subject_key) AS subject_count"),
    )
    valueset_codes = store.terminology.codes.select(
        "code_system", _normalize_code(), F.expr("true AS near_miss")
    )
    return (
        counts.select("*", _normalize_code())
        .join(valueset_codes.distinct(), ["code_system", "loose_code"], "left")
        .selectExpr(*counts.columns, "near_miss IS TRUE AS near_miss")
    )


def _normalize_code() -> Column:
    normalized = F.translate(
        F.trim("code"), string.ascii_lowercase, string.ascii_uppercase
    )
    return normalized.alias("loose_code")


def compute_alias_impact(
    store: ClinicalStore, system_aliases: Mapping[str, str], period: MeasurementPeriod
) -> DataFrame:
    """Compare each patient's screening exclusion with and without code system aliases."""
    exact = evaluate(store, screening.EXCLUSION, period).selectExpr(
        "subject_key", "denominator_exclusion AS excluded_exact"
    )
    aliased_store = store.with_terminology(
        store.terminology.with_aliases(system_aliases)
    )
    aliased = evaluate(aliased_store, screening.EXCLUSION, period).selectExpr(
        "subject_key",
        "has_hospice AS hospice_aliased",
        "absent_cervix_count > 0 AS absent_cervix_aliased",
        "denominator_exclusion AS excluded_aliased",
    )
    return exact.join(aliased, "subject_key")


def estimate_cohort_sizes(store: ClinicalStore) -> DataFrame:
    """Estimate distinct subjects per value set and `last_updated` year; year 0 covers all years.

    Only HyperLogLog sketches are shuffled, and the yearly sketches are merged for the total.
    Deduplication is unnecessary because duplicates do not change a sketch.
    """
    stored_year = F.year(Moment.of_timestamp("last_updated").date).alias("year")
    return (
        _match_valuesets(store)
        .groupBy("valueset_url", stored_year)
        .agg(F.hll_sketch_agg("subject_key", _HLL_LG_CONFIG_K).alias("sketch"))
        .withColumn("stored_year", F.expr("explode(array(year, 0))"))
        .groupBy("valueset_url", "stored_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("subject_estimate"))
    )


def estimate_percentiles(store: ClinicalStore) -> DataFrame:
    """Estimate percentiles of final or amended numeric results per value set and unit.

    The count, minimum and maximum are exact.
    """
    observations = store.retrieve("Observation").selectExpr("*", "value_quantity.*")
    numeric_results = observations.where(
        "status IN ('final', 'amended') AND value IS NOT NULL AND unit IS NOT NULL"
    )
    matches = store.terminology.join_sets(numeric_results, "code")
    percentiles_sql = f"percentile_approx(double(value), array(0.05, 0.5, 0.95), {_PERCENTILE_ACCURACY})"
    return (
        matches.select(*IDENTITY_COLUMNS, "valueset_url", "unit", "value")
        .distinct()
        .groupBy("valueset_url", "unit")
        .agg(
            F.expr("count(*) AS result_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr(f"{percentiles_sql} AS spread"),
        )
        .selectExpr(
            "* EXCEPT (spread)",
            "spread[0] AS p05",
            "spread[1] AS p50",
            "spread[2] AS p95",
        )
    )
