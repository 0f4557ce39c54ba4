"""Build measures from Library documents, which hold user-written definitions in JSON.

A Library has a `name`, a `version`, an `include` list of aliased libraries, and a `define` list of
named expressions. An expression is an object whose `op` is one of:

- `ref`: references a `definition` by name, in the library included as `alias` if given.
- `retrieve`: selects resources of a `type`, optionally limited to any of the value sets in `sets`.
- `union`: combines the lists in `args`.
- A filter on the list given by `of`:
  - `status`: the status is one of `values`.
  - `below`: the quantity is less than `value`, in `unit`.
  - `overlaps`: the interval overlaps the measurement period.
  - `during`: the `bound` (start or end) falls within the period plus a lookback of `years`.
  - `with`: a different resource in `other` starts `min` to `max` hours after the `bound`.
- `count`, `exists`: the size of a list, and whether it has at least `min` items.
- `age`, `gender`: whether age is between `min` and `max`, and whether gender equals `value`.
- `and`, `or` (over `args`) and `not`: three-valued logic, where null means unknown.

Each list is translated to a boolean flag on a single narrow resource table, and each scalar to a
patient-level column.
"""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.criteria.timeline import WHEN, build_timeline
from cohortflow.functions.moments import HOUR, MeasurementPeriod, Span
from cohortflow.functions.quantities import value_in_unit
from cohortflow.operators.semi_join import TimeBand, semi_join
from cohortflow.plans.definitions import Definition, Items, Measure, Value, age_at_start
from cohortflow.sources.bundles import explode_resources, parse_documents, resource_text
from cohortflow.sources.charts import ChartSelection
from cohortflow.sources.datatypes import STRING
from cohortflow.sources.documents import read_documents
from cohortflow.sources.resources import RESOURCE_TYPES
from cohortflow.sources.store import ClinicalStore
from cohortflow.storage import materialize

_RESOURCE_KEY_COLUMNS = ["subject_key", "resource_type", "resource_key"]


class LibraryError(ValueError):
    """Raised when a library is missing or its definitions are invalid."""


class LibraryRepository:
    """Loads Library resources from a directory or table.

    If several share a name and version, the one whose file path sorts last takes precedence.
    """

    def __init__(self, spark: SparkSession, path: str):
        resources_df = explode_resources(
            parse_documents(read_documents(spark, path)), "file_path"
        )
        self._documents = materialize(
            resources_df.where("resource_type = 'Library'").selectExpr(
                *(
                    f"{STRING.read(STRING.in_entry(f'.{field}'))} AS {field}"
                    for field in ("name", "version")
                ),
                f"struct(file_path, position, {resource_text()} AS json) AS copy",
            )
        )
        self._fetch = cache(self._document)

    def measure(self, name: str, version: str) -> Measure:
        """Build a measure from the library with this exact name and version.

        All definitions declared directly in that library are published.
        """
        try:
            return _LibraryTranslator(self._fetch).measure(name, version)
        except (KeyError, TypeError) as error:
            raise LibraryError(
                f"{name} {version} has a missing or bad member: {error}"
            ) from error

    def _document(self, name: str, version: str) -> dict:
        matches_df = self._documents.where(
            (F.col("name") == name) & (F.col("version") == version)
        )
        if (json_text := matches_df.select(F.max("copy")["json"]).first()[0]) is None:
            raise LibraryError(f"there is no library {name} {version}")
        return json.loads(json_text, parse_float=Decimal)


@dataclass(frozen=True)
class _TranslatedExpression:
    """A library expression translated to a function from measurement period to Column.

    The column is a predicate on resources if `is_list`, and a patient-level value otherwise.
    """

    is_list: bool
    column: Callable[[MeasurementPeriod], Column]


class _LibraryTranslator:
    """Collects the dependencies of a library's expressions and translates it into a `Measure`."""

    def __init__(self, fetch: Callable[[str, str], dict]):
        self.fetch = fetch
        self.terms: dict[tuple[str, str, str], _TranslatedExpression | None] = {}
        self.retrieves: list[tuple[str, tuple[str, ...], Column]] = []
        self.set_flags: dict[tuple[str, ...], str] = {}
        self.relations: dict[
            str, tuple[_TranslatedExpression, _TranslatedExpression, TimeBand]
        ] = {}
        self.lists: dict[_TranslatedExpression, str] = {}

    def measure(self, name: str, version: str) -> Measure:
        library = self.fetch(name, version)
        published_defs: list[Definition] = []
        for index, title in enumerate(
            dict.fromkeys(d["name"] for d in library["define"])
        ):
            term = self._defined(library, title)
            col_name = f"d{index}_{re.sub('[^a-z0-9]+', '_', title.lower())}"
            if term.is_list:
                published_defs.append(
                    Items(col_name, self._rows, where=self._flag(term), title=title)
                )
            else:
                published_defs.append(
                    Value(col_name, lambda _, p, own=term: own.column(p), title=title)
                )
        count_defs = [
            Items(flag, self._rows, where=flag) for flag in self.lists.values()
        ]
        resource_types = tuple(
            dict.fromkeys(resource_type for resource_type, _, _ in self.retrieves)
        )
        observation_sets = [
            sets
            for resource_type, sets, _ in self.retrieves
            if resource_type == "Observation"
        ]
        selection = ChartSelection(
            resource_types=tuple(dict.fromkeys(["Patient", *resource_types])),
            observation_sets=(
                sum(observation_sets, ()) if all(observation_sets) else None
            ),
            json_types=resource_types,
        )
        return Measure(
            name,
            version,
            (*count_defs, *published_defs),
            sum(self.set_flags, ()),
            selection,
        )

    def _rows(self, store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
        """Return the retrieved resources with a membership flag for each list."""
        flags = {name: sets for sets, name in self.set_flags.items()}
        timeline_df = build_timeline(
            store, {resource_type for resource_type, _, _ in self.retrieves}
        )
        flagged_df = store.terminology.flag(timeline_df, "concept", **flags).drop(
            "concept"
        )
        retrieve_filter = reduce(
            operator.or_, (predicate for _, _, predicate in self.retrieves)
        )
        df = materialize(store.distinct(flagged_df.where(retrieve_filter)))
        for name, (left, right, band) in self.relations.items():
            join_inputs = (df.where(side.column(period)) for side in (left, right))
            related_df = semi_join(
                *join_inputs, _are_different_resources, band=band
            ).select(*_RESOURCE_KEY_COLUMNS)
            df = df.join(
                materialize(related_df.withColumn(name, F.lit(True))),
                _RESOURCE_KEY_COLUMNS,
                "left",
            )
        return df.withColumns(
            {name: term.column(period) for term, name in self.lists.items()}
        )

    def _defined(self, library: dict, name: str) -> _TranslatedExpression:
        key = (library["name"], library["version"], name)
        if key not in self.terms:
            expressions = {
                entry["name"]: entry["expression"] for entry in library["define"]
            }
            if name not in expressions:
                raise LibraryError("{} {} doesn't define {!r}".format(*key))
            self.terms[key] = None
            self.terms[key] = self._term(library, expressions[name])
        if self.terms[key] is None:
            raise LibraryError("in {} {}, {!r} depends on itself".format(*key))
        return self.terms[key]

    def _term(
        self, library: dict, expression: dict, is_list: bool | None = None
    ) -> _TranslatedExpression:
        if expression["op"] == "ref":
            includes = {entry["alias"]: entry for entry in library.get("include") or []}
            if alias := expression.get("alias"):
                library = self.fetch(
                    includes[alias]["name"], includes[alias]["version"]
                )
            term = self._defined(library, expression["definition"])
        else:
            term = self._list(library, expression) or self._scalar(library, expression)
        if is_list not in (None, term.is_list):
            raise LibraryError(
                f"expected a {'list' if is_list else 'single value'}: {expression}"
            )
        return term

    def _list(self, library: dict, expression: dict) -> _TranslatedExpression | None:
        def apply_filter(
            predicate: Callable[[MeasurementPeriod], Column],
        ) -> _TranslatedExpression:
            source = self._term(library, expression["of"], is_list=True)
            return _TranslatedExpression(
                True, lambda period: source.column(period) & predicate(period)
            )

        match expression:
            case {"op": "retrieve", "type": resource_type} if (
                resource_type in RESOURCE_TYPES
            ):
                predicate, sets = F.col("resource_type") == resource_type, tuple(
                    expression.get("sets") or ()
                )
                if sets:
                    predicate &= F.col(
                        self.set_flags.setdefault(
                            sets, f"in_sets_{len(self.set_flags)}"
                        )
                    )
                self.retrieves.append((resource_type, sets, predicate))
                return _TranslatedExpression(True, lambda _: predicate)
            case {"op": "union", "args": args}:
                return self._combined(library, args, operator.or_, is_list=True)
            case {"op": "status", "values": values}:
                return apply_filter(lambda _: F.col("status").isin(values))
            case {"op": "below", "value": threshold, "unit": unit}:
                return apply_filter(
                    lambda _: value_in_unit("value_quantity", unit) < threshold
                )
            case {"op": "overlaps"}:
                return apply_filter(WHEN.overlaps)
            case {"op": "during", "bound": "start" | "end" as bound}:
                years = expression.get("years") or 0
                time = getattr(WHEN, bound)
                return apply_filter(
                    lambda p: Span(p.start.plus_years(-years), p.end).contains(time)
                )
            case {
                "op": "with",
                "bound": "start" | "end" as bound,
                "min": min_hours,
                "max": max_hours,
            }:
                left, right = (
                    self._term(library, expression[key], True)
                    for key in ("of", "other")
                )
                band = TimeBand(
                    getattr(WHEN, bound),
                    WHEN.start,
                    int(min_hours * HOUR),
                    int(max_hours * HOUR),
                )
                flag_name = f"related_{len(self.relations)}"
                self.relations[flag_name] = (left, right, band)
                return _TranslatedExpression(True, lambda _: F.col(flag_name))
        return None

    def _scalar(self, library: dict, expression: dict) -> _TranslatedExpression:
        def get_count_column() -> Column:
            return F.col(
                f"{self._flag(self._term(library, expression['of'], is_list=True))}_count"
            )

        match expression:
            case {"op": "count"}:
                value = get_count_column()
            case {"op": "exists"}:
                value = get_count_column() >= (
                    1 if expression.get("min") is None else expression["min"]
                )
            case {"op": "gender", "value": gender}:
                value = F.col("gender") == gender
            case {"op": "age", "min": int(min_age), "max": int(max_age)}:
                return _TranslatedExpression(
                    False, lambda period: age_at_start(period).between(min_age, max_age)
                )
            case {"op": "and" | "or" as op, "args": args}:
                return self._combined(
                    library, args, getattr(operator, f"{op}_"), is_list=False
                )
            case {"op": "not", "of": operand}:
                term = self._term(library, operand, is_list=False)
                return _TranslatedExpression(False, lambda period: ~term.column(period))
            case _:
                raise LibraryError(f"not a known expression: {expression}")
        return _TranslatedExpression(False, lambda _: value)

    def _combined(
        self, library: dict, args: list, combine: Callable, is_list: bool
    ) -> _TranslatedExpression:
        terms = [self._term(library, arg, is_list) for arg in args]
        identity = F.lit(combine is operator.and_)
        return _TranslatedExpression(
            is_list, lambda p: reduce(combine, (t.column(p) for t in terms), identity)
        )

    def _flag(self, list_term: _TranslatedExpression) -> str:
        return self.lists.setdefault(list_term, f"list_{len(self.lists)}")


def _are_different_resources(own: Column, other: Column) -> Column:
    return reduce(
        operator.or_, (own[name] != other[name] for name in _RESOURCE_KEY_COLUMNS[1:])
    )
