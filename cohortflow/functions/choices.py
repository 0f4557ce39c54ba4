"""FHIR choice elements such as `onset[x]`, stored as one column per type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Choice:
    """A choice element stored in `<name>_<form>` columns. The first non-null one is selected."""

    name: str
    forms: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, name: str) -> Choice:
        prefix = f"{name}_"
        return cls(
            name,
            tuple(c.removeprefix(prefix) for c in df.columns if c.startswith(prefix)),
        )

    @property
    def columns(self) -> list[str]:
        return [f"{self.name}_{form}" for form in self.forms]

    @property
    def form(self) -> Column:
        """The selected form, such as "date_time" or "period", or "none" if every column is null."""
        return F.expr(
            f"coalesce({self.when(**{form: repr(form) for form in self.forms})}, 'none')"
        )

    @property
    def is_present(self) -> Column:
        """Whether any of the columns is non-null. False and empty strings count as present."""
        return F.expr(" OR ".join(f"{column} IS NOT NULL" for column in self.columns))

    def when(self, **sql_by_form: str) -> str:
        """Return a SQL CASE that yields the selected form's expression, or null if it has none."""
        cases = (
            f"WHEN {column} IS NOT NULL THEN {sql_by_form.get(form, 'NULL')}"
            for form, column in zip(self.forms, self.columns)
        )
        return f"CASE {' '.join(cases)} END"
