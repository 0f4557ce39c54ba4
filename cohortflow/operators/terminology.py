"""Match resources against value sets."""

from __future__ import annotations

import copy
import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortflow.functions.concepts import Code, Coding, Concept
from cohortflow.functions.literals import quoted
from cohortflow.operators.relational import (
    fingerprint,
    join_aggregate,
    with_computed_columns,
)
from cohortflow.storage import materialize
from cohortflow.vocabulary import EXAMPLE_VOCABULARY, Vocabulary

INLINE_LIMIT = 20_000
ANY_VALUESET = None

ValueSetNames = str | Iterable[str] | None
_ENTRY_COLUMNS = ("valueset_url", "code_system", "code")


class UndefinedValueSetError(LookupError):
    """A required value set is not defined in any file. Missing sets are never treated as empty."""


class UnresolvedValueSetError(LookupError):
    """A required value set is defined but cannot be expanded into codes."""


class Terminology:
    """Value set lookups and membership checks for coded columns.

    `entries` has the columns `valueset_url`, `code_system` and `code`. A row without a code defines
    an empty set, and a row whose optional `outcome` is "unresolved" marks the set as unusable. Sets
    of up to `inline_limit` entries are inlined as literals in the plan, so rows are checked during
    the scan without shuffling the fact table. Larger sets are matched with a join.
    """

    def __init__(
        self,
        entries: DataFrame,
        vocabulary: Vocabulary = EXAMPLE_VOCABULARY,
        inline_limit: int = INLINE_LIMIT,
    ):
        self.vocabulary = vocabulary
        self.inline_limit = inline_limit
        self.system_aliases: Mapping[str, str] = {}
        outcome = (
            "outcome" if "outcome" in entries.columns else "string(NULL) AS outcome"
        )
        self.entries = entries.selectExpr(*_ENTRY_COLUMNS, outcome)
        self._all_sets = self._collect_if_small(self.entries)
        if self._all_sets is None:
            self.entries = materialize(self.entries.distinct())

    def with_aliases(self, system_aliases: Mapping[str, str]) -> Terminology:
        """Return a copy that resolves code system aliases in records, sets and named codes."""
        if chained := set(system_aliases) & set(system_aliases.values()):
            raise ValueError(
                f"a system can't both be an alias and have one: {sorted(chained)}"
            )
        aliased = copy.copy(self)
        aliased.system_aliases = system_aliases
        return aliased

    def require(self, *names: str) -> None:
        """Raise an error if any named value set is undefined or unresolved."""
        urls = {self.vocabulary.valueset_url(name) for name in names}
        codes_by_url = self._all_sets
        if codes_by_url is None:
            status_df = self._entries_of(urls).withColumns(
                dict.fromkeys(_ENTRY_COLUMNS[1:], F.lit(None))
            )
            codes_by_url = _group_codes_by_url(status_df.distinct().collect())
        if missing := sorted(url for url in urls if url not in codes_by_url):
            raise UndefinedValueSetError(f"undefined value sets: {', '.join(missing)}")
        if unresolved := sorted(url for url in urls if codes_by_url[url] is None):
            raise UnresolvedValueSetError(
                f"unresolved value sets: {', '.join(unresolved)}"
            )

    @property
    def is_small(self) -> bool:
        """Whether the combined value sets fit within the inline limit and are held in memory."""
        return self._all_sets is not None

    @property
    def has_unresolved(self) -> bool:
        if self._all_sets is None:
            return not self.entries.where("outcome = 'unresolved'").isEmpty()
        return None in self._all_sets.values()

    @property
    def fingerprint(self) -> str:
        """A short hash of the codes, vocabulary and code system aliases."""
        if self._all_sets is None:
            codes = fingerprint(self.codes)
        else:
            codes = sorted(
                (url, c)
                for url, set_codes in self._all_sets.items()
                for c in set_codes or ()
            )
        settings = repr((codes, self.vocabulary, self.system_aliases))
        return hashlib.sha256(settings.encode()).hexdigest()[:16]

    def has_code(self, concept: Concept | str, *codes: str | Code) -> Column:
        """Check whether the concept has any of `codes` (`Code` objects or vocabulary names)."""
        resolved_codes = (
            self.vocabulary.codes[code] if isinstance(code, str) else code
            for code in codes
        )
        return F.expr(
            Concept.of(concept).has_any(self._under_all_names(resolved_codes))
        )

    def flag(
        self, df: DataFrame, concept: Concept | str, **flags: ValueSetNames
    ) -> DataFrame:
        """Add a non-null boolean column per flag, true if the concept is in any of its sets."""
        concept = Concept.of(concept)
        urls = {name: self._urls(valuesets) for name, valuesets in flags.items()}
        codes = {name: self._inline_codes(urls[name]) for name in flags}
        inline_flags = {
            name: concept.has_any(codes[name])
            for name in flags
            if codes[name] is not None
        }
        join_flags = {name: urls[name] for name in flags if codes[name] is None}
        flagged_df = with_computed_columns(df, **inline_flags) if inline_flags else df
        return (
            self._flag_by_join(flagged_df, concept, join_flags)
            if join_flags
            else flagged_df
        )

    def filter(
        self, df: DataFrame, concept: Concept | str, *names: str, **flags: ValueSetNames
    ) -> DataFrame:
        """Filter to rows matching a value set in `names` or `flags`, and add the flag columns."""
        names = get_valueset_names(names, flags)
        if (codes := self._inline_codes(self._urls(names))) is not None:
            return self.flag(
                df.where(Concept.of(concept).has_any(codes)), concept, **flags
            )
        return (
            self.flag(df, concept, _in_set=names, **flags)
            .where("_in_set")
            .drop("_in_set")
        )

    def matches(
        self, df: DataFrame, concept: Concept | str, *names: str, **flags: ValueSetNames
    ) -> DataFrame:
        """Like `filter`, but return one row per matching coding.

        Use this when the result is deduplicated downstream. It avoids higher-order functions, so
        the scan stays in whole-stage codegen and non-matching rows are never materialized. For
        streaming input, a row's flags may be spread across its duplicates.
        """
        if flags and self._needs_stream_join(df, get_valueset_names(names, flags)):
            return self._flag_codings(df, Concept.of(concept), names, flags)
        if flags:
            extended_df, concept_copy = Concept.of(concept).copied(df, "_copy")
            matched_df = self.matches(
                extended_df, concept_copy, *get_valueset_names(names, flags)
            )
            return self.flag(matched_df, concept_copy, **flags).drop("_copy")
        urls = self._urls(names)
        codings = Concept.of(concept).explode(df, "_coding")
        if (codes := self._inline_codes(urls)) is not None:
            return codings.where(Coding("_coding").has_any(codes)).drop("_coding")
        return self._join_codes(
            codings, self.codes.where(_is_in_valuesets(urls)), "semi"
        )

    def tag(
        self,
        df: DataFrame,
        concept: Concept | str,
        *names: str,
        may_repeat: bool = False,
    ) -> DataFrame:
        """Return one row per input row and matching value set in `names`, with `set_name`."""
        if not may_repeat and self._needs_stream_join(df, names):
            with_duplicates = self.tag(
                df.withColumn("_row", F.uuid()), concept, *names, may_repeat=True
            )
            return with_duplicates.dropDuplicates(["_row", "set_name"]).drop("_row")
        flags = {f"_in_set_{index}": name for index, name in enumerate(names)}
        flagged_df = (self.matches if may_repeat else self.filter)(df, concept, **flags)
        tags = ", ".join(
            f"IF({flag}, {quoted(name)}, NULL)" for flag, name in flags.items()
        )
        tagged_df = flagged_df.selectExpr("*", f"explode(array({tags})) AS set_name")
        return tagged_df.where("set_name IS NOT NULL").drop(*flags)

    def join_sets(self, df: DataFrame, concept: Concept | str) -> DataFrame:
        """Join each coding to every value set that contains it, adding `valueset_url`."""
        return self._join_codes(
            Concept.of(concept).explode(df, "_coding"), self.codes, "inner"
        )

    @cached_property
    def codes(self) -> DataFrame:
        """The distinct entries, with size statistics so Spark only broadcasts them when small."""
        if self._all_sets is None:
            return self.entries.select(*_ENTRY_COLUMNS).dropna()
        rows = [
            dict(zip(_ENTRY_COLUMNS, (url, *code)))
            for url, codes in self._all_sets.items()
            for code in codes or ()
        ]
        schema = pa.schema([(name, pa.string()) for name in _ENTRY_COLUMNS])
        return self.entries.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows, schema)
        )

    def _entries_of(self, urls: set[str] | None) -> DataFrame:
        return self.entries.where(_is_in_valuesets(urls))

    def _collect_if_small(
        self, entries: DataFrame
    ) -> dict[str, set[Code] | None] | None:
        rows = entries.limit(self.inline_limit + 1).collect()
        return _group_codes_by_url(rows) if len(rows) <= self.inline_limit else None

    def _needs_stream_join(self, df: DataFrame, names: ValueSetNames) -> bool:
        return df.isStreaming and self._inline_codes(self._urls(names)) is None

    def _flag_codings(
        self,
        df: DataFrame,
        concept: Concept,
        names: Iterable[str],
        flags: Mapping[str, ValueSetNames],
    ) -> DataFrame:
        """Return one row per matching coding with that coding's flags, using a stateless join."""
        flag_aggregates = (
            F.bool_or(_is_in_valuesets(self._urls(valuesets))).alias(name)
            for name, valuesets in flags.items()
        )
        codes = self.codes.where(
            _is_in_valuesets(self._urls(get_valueset_names(names, flags)))
        )
        flagged_codes = codes.groupBy("code_system", "code").agg(*flag_aggregates)
        return self._join_codes(concept.explode(df, "_coding"), flagged_codes, "inner")

    def _urls(self, names: ValueSetNames) -> set[str] | None:
        if names is ANY_VALUESET:
            return ANY_VALUESET
        names = _as_list(names)
        self.require(*names)
        return {self.vocabulary.valueset_url(name) for name in names}

    def _inline_codes(self, urls: set[str] | None) -> set[Code] | None:
        codes_by_url = self._all_sets
        if codes_by_url is None:
            codes_by_url = self._collect_if_small(self._entries_of(urls))
        if codes_by_url is None:
            return None
        selected_urls = codes_by_url if urls is ANY_VALUESET else urls
        return self._under_all_names(
            code for url in selected_urls for code in codes_by_url[url]
        )

    def _under_all_names(self, codes: Iterable[Code]) -> set[Code]:
        aliases = self.system_aliases
        canonical = {Code(aliases.get(system, system), code) for system, code in codes}
        return canonical | {
            Code(alias, code)
            for alias, name in aliases.items()
            for system, code in canonical
            if system == name
        }

    def _join_codes(self, codings: DataFrame, codes: DataFrame, how: str) -> DataFrame:
        lookup_keys = {
            "_system": self._canonical("code_system"),
            "_code": F.col("code"),
        }
        lookup_df = codes.withColumns(lookup_keys).drop("code_system", "code")
        join_keys = {
            "_system": self._canonical("_coding.system"),
            "_code": F.col("_coding.code"),
        }
        return (
            codings.withColumns(join_keys)
            .join(lookup_df, list(join_keys), how)
            .drop("_coding", *join_keys)
        )

    def _canonical(self, system_column: str) -> Column:
        canonical = F.col(system_column)
        for alias, name in self.system_aliases.items():
            canonical = F.when(F.col(system_column) == alias, name).otherwise(canonical)
        return canonical

    def _flag_by_join(
        self, df: DataFrame, concept: Concept, flags: dict[str, set[str] | None]
    ) -> DataFrame:
        """Compute flags once per distinct array of codings and join them back to `df`."""
        if df.isStreaming:
            raise ValueError("test a stream against large sets with `matches` or `tag`")
        keyed_df = df.withColumn(
            "_concept", F.expr(f"struct({concept.codings} AS coding)")
        )
        concept_flags = (
            self.join_sets(keyed_df.select("_concept").distinct(), "_concept")
            .groupBy("_concept")
            .agg(
                *(
                    F.bool_or(_is_in_valuesets(urls)).alias(name)
                    for name, urls in flags.items()
                )
            )
        )
        flagged_df = join_aggregate(
            keyed_df, concept_flags, ["_concept"], "left"
        ).fillna(False, list(flags))
        return flagged_df.select(*df.columns, *flags)


def _group_codes_by_url(entries: list[Row]) -> dict[str, set[Code] | None]:
    """Map each value set URL to its codes, or to None if it is unresolved."""
    codes_by_url = defaultdict(set)
    for url, system, code, _ in entries:
        codes_by_url[url].update(
            [] if system is None or code is None else [Code(system, code)]
        )
    return dict(codes_by_url) | {
        url: None for url, *_, outcome in entries if outcome == "unresolved"
    }


def _as_list(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def get_valueset_names(
    names: Iterable[str], flags: Mapping[str, ValueSetNames]
) -> list[str]:
    return [
        *names,
        *(name for valuesets in flags.values() for name in _as_list(valuesets)),
    ]


def _is_in_valuesets(urls: set[str] | None) -> Column:
    return (
        F.lit(True)
        if urls is ANY_VALUESET
        else F.col("valueset_url").isin(sorted(urls))
    )
