"""Expressions for parsing references between FHIR resources."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_reference_id(reference: Column | str) -> Column:
    """Return the referenced id: the part after the last "/", or the whole string if it has none."""
    return F.substring_index(reference, "/", -1)


def classify_reference_format(reference: str) -> Column:
    """Classify a reference as versioned, urn, absolute, relative or bare."""
    return F.expr(f"""CASE
            WHEN contains({reference}, '/_history/') THEN 'versioned'
            WHEN startswith({reference}, 'urn:') THEN 'urn'
            WHEN contains({reference}, '://') THEN 'absolute'
            WHEN contains({reference}, '/') THEN 'relative'
            ELSE 'bare'
        END""")
