"""Building blocks for declaring measures.

A definition produces one result per patient. `Items`, `Exists` and `Aggregate` summarize the
patient's rows in a *source*: any function that takes a store and a period and returns a DataFrame
with `subject_key`. Rows are deduplicated by `resource_key`. A `Value` is an expression over patient
columns and earlier definitions. Definitions with a title are published; those without one are
intermediate results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import KW_ONLY, dataclass, field, replace

from pyspark.sql import Column, DataFrame

from cohortflow.functions.ages import age_in_years
from cohortflow.functions.moments import MeasurementPeriod, Moment, Uncertain
from cohortflow.sources.charts import FULL_CHART_SELECTION, ChartSelection
from cohortflow.sources.store import ClinicalStore

Source = Callable[[ClinicalStore, MeasurementPeriod], DataFrame]
Expression = str | Callable[[ClinicalStore, MeasurementPeriod], Column]

BIRTH = Moment.column("birth")


def age_at_start(period: MeasurementPeriod) -> Uncertain:
    """Return the patient's age in years on the period's first day, for use in a `Value`."""
    return age_in_years(BIRTH, period.start)


@dataclass(frozen=True)
class Evidence:
    """A source split into period-independent `rows` and a period-specific predicate, `test`.

    Definitions and periods that use the same `rows` function share one scan. Set `distinct` if
    the rows are already unique per resource, to skip the deduplication shuffle.
    """

    rows: Callable[[ClinicalStore], DataFrame]
    test: Callable[[MeasurementPeriod], Column] | None = None
    distinct: bool = False

    def where(self, predicate: Callable[[MeasurementPeriod], Column]) -> Evidence:
        """Return a copy with its predicate replaced."""
        return replace(self, test=predicate)

    def __call__(self, store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
        df = self.rows(store)
        return df.where(self.test(period)) if self.test else df


@dataclass(frozen=True)
class Definition:
    name: str
    _: KW_ONLY
    title: str | None = None

    def columns(self, with_items: bool) -> list[str]:
        """Return the output column names. The last one is the published column."""
        return [self.name]


@dataclass(frozen=True)
class Summary(Definition):
    """A definition over a source's rows, optionally filtered by the SQL predicate `where`."""

    source: Source
    _: KW_ONLY
    where: str | None = None


@dataclass(frozen=True)
class Exists(Summary):
    """Whether the patient has at least one matching row. Never null."""


@dataclass(frozen=True)
class Items(Summary):
    """A list of resources, whose size is output as `<name>_count`.

    When read from patient files, a published list also includes the resources' positions in
    `<name>_positions` and their JSON in `<name>_items`.
    """

    def columns(self, with_items: bool) -> list[str]:
        suffixes = (
            ("count", "positions", "items") if with_items and self.title else ("count",)
        )
        return [f"{self.name}_{suffix}" for suffix in suffixes]


@dataclass(frozen=True)
class Aggregate(Summary):
    """An aggregate of `value` over the matching rows. Null for patients with no evidence."""

    function: Callable[[str], Column]
    value: Expression


@dataclass(frozen=True)
class Value(Definition):
    """A derived column, defined by a SQL expression or a function of the store and period."""

    expression: Expression


@dataclass(frozen=True)
class Measure:
    """A named and versioned library of definitions.

    `valuesets` are validated before a job reads any patient data. `selection` specifies which part
    of a patient file the definitions read. Each entry in `checks` returns records that the measure
    cannot evaluate, which are written alongside the results.
    """

    name: str
    version: str
    definitions: tuple[Definition, ...]
    valuesets: tuple[str, ...] = ()
    selection: ChartSelection = FULL_CHART_SELECTION
    checks: Mapping[str, Source] = field(default_factory=dict)

    @property
    def published(self) -> list[Definition]:
        return [
            definition
            for definition in dict.fromkeys(self.definitions)
            if definition.title
        ]
