"""Expressions for FHIR quantities. Units are matched exactly and never converted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.literals import quoted


def value_in_unit(quantity: str, unit: str) -> Column:
    """Return the value if its unit matches, else null, so threshold comparisons are also null."""
    return F.expr(f"IF({quantity}.unit = {quoted(unit)}, {quantity}.value, NULL)")
