"""Supplemental data that every measure reports: sex, race, ethnicity and payers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.concepts import Coding
from cohortflow.functions.extensions import Extensions
from cohortflow.plans.definitions import Evidence, Items, Value
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore

VALUESETS = ("payer",)


def race_codings(store: ClinicalStore) -> Column:
    return _category_codings(store.vocabulary.race_extension)


def ethnicity_codings(store: ClinicalStore) -> Column:
    return _category_codings(store.vocabulary.ethnicity_extension)


def _category_codings(url: str) -> Column:
    return Extensions().named(url).nested.named("ombCategory", "detailed").codings


def distinct_codes_sql(codings: str) -> str:
    """Build a SQL expression for the sorted, distinct, non-null codes in an array of codings."""
    return f"sort_array(array_distinct(array_compact({codings}.code)))"


def payers(store: ClinicalStore) -> DataFrame:
    """Deduplicate each subject's coverages by payer and period, keeping the lowest id.

    No date filter is applied. `payer_code` comes from the first coding in the payer value set.
    A null coding or period is treated as equal to one whose fields are all null.
    """
    normalized_codings_sql = "transform(payer_type.coding, c -> struct(c.system, c.version, c.code, c.display))"
    codings = store.retrieve("Coverage").selectExpr(
        *IDENTITY_COLUMNS,
        f"struct({normalized_codings_sql} AS coding, payer_type.text) AS payer_type",
        "struct(cover_period.start, cover_period.end) AS cover_period",
        "posexplode(payer_type.coding) AS (place, coding)",
    )
    first_coverage = F.expr(
        "min(struct(resource_id, resource_key, place, coding.code AS payer_code))"
    )
    return (
        store.terminology.filter(codings, Coding("coding"), "payer")
        .groupBy("subject_key", "payer_type", "cover_period")
        .agg(first_coverage.alias("first"))
        .select("subject_key", "first.*", "payer_type", "cover_period")
        .drop("place")
    )


payer_evidence = Evidence(payers, distinct=True)

SEX = Value(
    "sex",
    "CASE gender WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END",
    title="SDE Sex",
)
RACE = Value("race", lambda store, _: race_codings(store), title="SDE Race")
ETHNICITY = Value(
    "ethnicity", lambda store, _: ethnicity_codings(store), title="SDE Ethnicity"
)

DEFINITIONS = (
    SEX,
    RACE,
    ETHNICITY,
    Value("race_codes", f"array_join({distinct_codes_sql('race')}, ',')"),
    Value("ethnicity_codes", f"array_join({distinct_codes_sql('ethnicity')}, ',')"),
    Items("payer", payer_evidence, title="SDE Payer"),
)
