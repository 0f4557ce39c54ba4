"""Predicates on coded concepts. Matching uses system and code, never version, display or text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.literals import quoted, sql_in_list


class Code(NamedTuple):
    system: str
    code: str


@dataclass(frozen=True)
class Concept:
    """Expression builder for the codings of a CodeableConcept column.

    Systems and codes are referenced as two arrays, outside any lambda, so that nested schema
    pruning can skip the other fields.
    """

    column: str

    @staticmethod
    def of(concept: Concept | str) -> Concept:
        return Concept(concept) if isinstance(concept, str) else concept

    @property
    def codings(self) -> str:
        """SQL for the codings as an array of `struct<system, code>`."""
        return f"arrays_zip({self.column}.coding.system, {self.column}.coding.code)"

    def has_any(self, codes: Iterable[Code]) -> str:
        """Return a SQL predicate for whether any coding matches one of the codes. Never null."""
        return f"coalesce({self._any_coding(list(codes))}, false)"

    def explode(self, df: DataFrame, name: str) -> DataFrame:
        """Return one row per coding, with its system and code in the struct column `name`."""
        return df.selectExpr("*", f"explode({self.codings}) AS {name}")

    def copied(self, df: DataFrame, name: str) -> tuple[DataFrame, Concept]:
        """Add a pruned copy for use in multiple predicates; the original would be read in full."""
        return df.selectExpr(
            "*", f"struct({self.codings} AS coding) AS {name}"
        ), Concept(name)

    def _any_coding(self, codes: list[Code]) -> str:
        fields = f"{self.column}.coding.system, {self.column}.coding.code"
        return f"array_contains(zip_with({fields}, (s, c) -> {_matches_any_code_sql('s', 'c', codes)}), true)"


class ConceptList(Concept):
    """Expression builder for the codings of an array of CodeableConcepts."""

    @property
    def codings(self) -> str:
        flattened = f"flatten(array_compact({self.column}.coding))"
        return f"transform({flattened}, c -> struct(c.system, c.code))"

    def explode(self, df: DataFrame, name: str) -> DataFrame:
        concepts = df.selectExpr("*", f"explode({self.column}.coding) AS _codings")
        return concepts.selectExpr(
            "* EXCEPT (_codings)", f"explode(_codings) AS {name}"
        )

    def copied(self, df: DataFrame, name: str) -> tuple[DataFrame, Concept]:
        return df.selectExpr(
            "*", f"arrays_zip({self.column}.coding) AS {name}"
        ), ConceptList(name)

    def _any_coding(self, codes: list[Code]) -> str:
        predicate = _matches_any_code_sql("c.system", "c.code", codes)
        return f"exists({self.column}.coding, codings -> exists(codings, c -> {predicate}))"


class Coding(Concept):
    """Expression builder for a single Coding."""

    @property
    def codings(self) -> str:
        return f"array(struct({self.column}.system, {self.column}.code))"

    def fields(self) -> list[Column]:
        """Return the coding as two columns, `code_system` and `code`."""
        return [
            F.expr(f"{self.column}.system AS code_system"),
            F.expr(f"{self.column}.code AS code"),
        ]

    def _any_coding(self, codes: list[Code]) -> str:
        return _matches_any_code_sql(
            f"{self.column}.system", f"{self.column}.code", codes
        )


def first_coding(concept: str) -> Coding:
    return Coding(f"get({concept}.coding, 0)")


def _matches_any_code_sql(system_sql: str, code_sql: str, codes: list[Code]) -> str:
    codes_by_system = defaultdict(list)
    for coding in sorted(codes):
        codes_by_system[coding.system].append(coding.code)
    predicates = [
        f"({code_sql} IN {sql_in_list(system_codes)} AND {system_sql} = {quoted(url)})"
        for url, system_codes in codes_by_system.items()
    ]
    return " OR ".join(predicates) or "false"
