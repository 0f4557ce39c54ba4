"""FHIR extensions: values that a profile attaches to a resource, keyed by URL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.lists import length, single_element
from cohortflow.functions.literals import sql_in_list


@dataclass(frozen=True)
class Extensions:
    """Chainable selector over an array of extensions.

    For example: `Extensions().named(race_url).nested.named("text").single()`.
    """

    sql: str = "extensions"

    def named(self, *names: str, prefix: str = "") -> Extensions:
        """Filter to extensions whose URL equals `prefix` followed by one of `names`."""
        urls = sql_in_list(prefix + name for name in names)
        return Extensions(f"filter({self.sql}, e -> e.url IN {urls})")

    @property
    def nested(self) -> Extensions:
        """The child extensions, flattened into one array."""
        return Extensions(f"flatten(array_compact({self.sql}.extension))")

    @property
    def column(self) -> Column:
        return F.expr(self.sql)

    @property
    def count(self) -> Column:
        return length(self.column)

    @property
    def codings(self) -> Column:
        """The distinct codings of these extensions, or an empty array if there are none."""
        return F.expr(
            f"array_distinct(array_compact(coalesce({self.sql}.value_coding, array())))"
        )

    def single(self, strict: bool = False) -> Column:
        return single_element(self.column, strict)
