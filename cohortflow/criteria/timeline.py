"""Normalize resources of different types into a single narrow timeline table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.concepts import Concept, ConceptList
from cohortflow.functions.moments import Span
from cohortflow.operators.relational import union_all
from cohortflow.operators.times import with_interval, with_period
from cohortflow.sources.datatypes import CONCEPT, PERIOD, QUANTITY, STRING
from cohortflow.sources.resources import RESOURCE_TYPES
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore

WHEN = Span.column("when_held")

_TIME_CHOICE_BY_TABLE = {
    "observations": "effective",
    "conditions": "onset",
    "allergies": "onset",
    "care_events": "performed",
}
_PERIOD_BY_TABLE = {
    "encounters": "visit_period",
    "coverages": "cover_period",
    "care_requests": "named_struct('start', authored_on, 'end', authored_on)",
}
_CONCEPT_BY_TABLE = {
    "encounters": ConceptList("encounter_type"),
    "coverages": Concept("payer_type"),
}
_OPTIONAL_COLUMN_TYPES = {
    "status": STRING,
    "value_quantity": QUANTITY,
    "code": CONCEPT,
    "no_period": PERIOD,
}


def build_timeline(store: ClinicalStore, resource_types: Collection[str]) -> DataFrame:
    """Union resources of the given types into a common schema.

    Returns the identity columns, `resource_type`, `status`, `value_quantity`, `concept` and `WHEN`.
    `concept` is the encounter type, the coverage payer, or otherwise the resource's own code.
    `WHEN` is the resource's period, or its effective, onset, performed or authored time. Columns
    that a resource type lacks are null.
    """

    def normalize_table(table: str) -> DataFrame:
        df = store.table(table).where(F.col("resource_type").isin(*resource_types))
        missing_columns = {
            name: dtype
            for name, dtype in _OPTIONAL_COLUMN_TYPES.items()
            if name not in df.columns
        }
        df = df.withColumns(
            {
                name: F.lit(None).cast(dtype.sql_type)
                for name, dtype in missing_columns.items()
            }
        )
        if choice := _TIME_CHOICE_BY_TABLE.get(table):
            enriched_df = (
                store.with_birth_date(df) if f"{choice}_age" in df.columns else df
            )
            interval_df = with_interval(enriched_df, choice).withColumnRenamed(
                choice, "when_held"
            )
        else:
            interval_df = with_period(
                df, "when_held", _PERIOD_BY_TABLE.get(table, "no_period")
            )
        return interval_df.selectExpr(
            *IDENTITY_COLUMNS,
            "resource_type",
            "status",
            "value_quantity",
            f"struct({_CONCEPT_BY_TABLE.get(table, Concept('code')).codings} AS coding) AS concept",
            "when_held",
        )

    return union_all(
        map(
            normalize_table,
            sorted({RESOURCE_TYPES[name].table for name in resource_types}),
        )
    )
