"""Evaluate definitions for every patient.

Evidence for all definitions is unioned into one narrow table, aggregated by subject and joined to
the patients once. The number of shuffles therefore doesn't grow with the number of definitions or
periods, and partial aggregation reduces a skewed subject to one row per task before the shuffle.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.literals import quoted
from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.operators.relational import union_all
from cohortflow.operators.times import with_moment
from cohortflow.plans.definitions import (
    Aggregate,
    Definition,
    Evidence,
    Exists,
    Expression,
    Items,
    Source,
    Summary,
    Value,
)
from cohortflow.session import run_concurrently
from cohortflow.sources.charts import ChartStore
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore


def evaluate(
    store: ClinicalStore,
    definitions: Sequence[Definition],
    period: MeasurementPeriod = CALENDAR_2019,
    *,
    keep: Sequence[str] = ("subject_key",),
    with_items: bool = False,
) -> DataFrame:
    """Return one row per patient: the patient columns in `keep`, then each definition's columns.

    Item lists are only collected if `with_items` is set. This requires patient files, where a
    list's size is bounded by its file. For typed tables, use `list_items` to get the items as rows.
    """
    results = evaluate_periods(
        store, definitions, [period], keep=keep, with_items=with_items
    )
    return results.drop("period_start", "period_end")


def evaluate_periods(
    store: ClinicalStore,
    definitions: Sequence[Definition],
    periods: Sequence[MeasurementPeriod],
    *,
    keep: Sequence[str] = ("subject_key",),
    with_items: bool = False,
) -> DataFrame:
    """Like `evaluate`, but per patient and period, adding `period_start` and `period_end`."""
    if with_items and not isinstance(store, ChartStore):
        raise ValueError("lists can be collected from patient files only")
    definitions = list(dict.fromkeys(definitions))
    output_columns = [
        name for definition in definitions for name in definition.columns(with_items)
    ]
    if duplicates := [
        name for name, count in Counter([*keep, *output_columns]).items() if count > 1
    ]:
        raise ValueError(f"more than one definition gives the columns {duplicates}")
    summaries = [
        definition for definition in definitions if isinstance(definition, Summary)
    ]

    patients = with_moment(store.patients, "birth", "birth_date")
    if summaries:
        agg_df = _aggregate_by_subject(store, summaries, periods, with_items)
        patients = patients.join(agg_df, "subject_key", "left")
    period_structs = [
        _period_struct_sql(summaries, i, period, with_items)
        for i, period in enumerate(periods)
    ]
    results = patients.selectExpr("*", f"inline(array({', '.join(period_structs)}))")

    values = [_value(d, store, periods) for d in definitions if isinstance(d, Value)]
    return results.select("*", *values).selectExpr(
        *keep, "period_start", "period_end", *output_columns
    )


def _value(
    definition: Value, store: ClinicalStore, periods: Sequence[MeasurementPeriod]
) -> Column:
    *preceding_values, value = (
        _to_column(definition.expression, store, period) for period in periods
    )
    for period_index, period_value in enumerate(
        preceding_values if callable(definition.expression) else []
    ):
        value = F.when(F.expr(f"_period = {period_index}"), period_value).otherwise(
            value
        )
    return value.alias(definition.name)


def list_items(
    store: ClinicalStore,
    definitions: Sequence[Definition],
    period: MeasurementPeriod = CALENDAR_2019,
) -> DataFrame:
    """Return the `Items` results as rows of `subject_key`, `definition` and `resource_id`."""
    item_definitions = [
        definition for definition in definitions if isinstance(definition, Items)
    ]
    titles = {
        _summary_column_name(items, 0): quoted(items.title or items.name)
        for items in item_definitions
    }

    def explode_items(scan: _SourceScan) -> DataFrame:
        matched_titles = ", ".join(
            f"IF({column_name}, {titles[column_name]}, NULL)"
            for column_name in scan.values
        )
        definition_sql = (
            f"explode(array_compact(array({matched_titles}))) AS definition"
        )
        return scan.rows.withColumns(scan.values).selectExpr(
            *IDENTITY_COLUMNS, definition_sql
        )

    items_df = store.distinct(
        union_all(map(explode_items, _build_scans(store, item_definitions, [period])))
    )
    return items_df.select("subject_key", "definition", "resource_id")


@dataclass
class _SourceScan:
    """A source DataFrame with a filter and value expression for each definition and period."""

    rows: DataFrame
    conditions: list[Column] = field(default_factory=list)
    values: dict[str, Column] = field(default_factory=dict)
    repeats_matter: bool = False

    @property
    def lists_resources(self) -> bool:
        return "resource_key" in self.rows.columns

    def facts(self, scan_index: int) -> DataFrame:
        dedup_keys = (
            ["resource_key", F.expr(f"{scan_index} AS _scan")]
            if self.lists_resources
            else []
        )
        if dedup_keys and "resource_type" in self.rows.columns:
            dedup_keys.append("resource_type")
        values = (
            value.alias(column_name) for column_name, value in self.values.items()
        )
        filtered_df = self.rows.where(reduce(operator.or_, self.conditions))
        return filtered_df.select("subject_key", *dedup_keys, *values)


def _build_scans(
    store: ClinicalStore,
    summaries: Sequence[Summary],
    periods: Sequence[MeasurementPeriod],
) -> list[_SourceScan]:
    """Build one scan per distinct source call, shared by all definitions and periods using it."""

    def get_source_call(source: Source, period: MeasurementPeriod) -> tuple:
        return (
            (source.rows, store)
            if isinstance(source, Evidence)
            else (source, store, period)
        )

    calls = dict.fromkeys(
        get_source_call(s.source, period) for period in periods for s in summaries
    )
    source_dfs = run_concurrently(store.spark, [partial(*call) for call in calls])
    scans = dict(zip(calls, map(_SourceScan, source_dfs)))

    for (period_index, period), summary in product(enumerate(periods), summaries):
        scan = scans[get_source_call(summary.source, period)]
        condition = _build_summary_filter(summary, period)
        value = (
            _to_column(summary.value, store, period)
            if isinstance(summary, Aggregate)
            else True
        )
        scan.conditions.append(condition)
        scan.values[_summary_column_name(summary, period_index)] = F.when(
            condition, value
        )
        is_distinct = isinstance(summary.source, Evidence) and summary.source.distinct
        if not is_distinct and not isinstance(summary, Exists):
            scan.repeats_matter = scan.lists_resources
    return list(scans.values())


def _build_summary_filter(summary: Summary, period: MeasurementPeriod) -> Column:
    """Build the predicate that selects the source rows included in the summary."""
    condition = F.expr(summary.where or "true")
    if isinstance(summary.source, Evidence) and summary.source.test:
        return condition & summary.source.test(period)
    return condition


def _aggregate_by_subject(
    store: ClinicalStore,
    summaries: list[Summary],
    periods: Sequence[MeasurementPeriod],
    with_items: bool,
) -> DataFrame:
    scans = list(enumerate(_build_scans(store, summaries, periods)))
    facts = [
        scan.facts(scan_index) for scan_index, scan in scans if not scan.repeats_matter
    ]
    if facts_to_dedup := [
        scan.facts(scan_index) for scan_index, scan in scans if scan.repeats_matter
    ]:
        facts.append(store.distinct(union_all(facts_to_dedup)))
    aggregates = (
        aggregate
        for period_index, summary in product(range(len(periods)), summaries)
        for aggregate in _build_aggregates(
            summary, _summary_column_name(summary, period_index), with_items
        )
    )
    return union_all(facts).groupBy("subject_key").agg(*aggregates)


def _build_aggregates(
    summary: Summary, column_name: str, with_items: bool
) -> list[Column]:
    if isinstance(summary, Aggregate):
        return [summary.function(column_name).alias(column_name)]
    aggregates = [F.expr(f"count({column_name}) AS {column_name}")]
    if isinstance(summary, Items) and with_items and summary.title:
        items_sql = f"sort_array(collect_list(IF({column_name}, resource_key, NULL)))"
        aggregates.append(F.expr(f"{items_sql} AS {column_name}_items"))
    return aggregates


def _period_struct_sql(
    summaries: list[Summary],
    period_index: int,
    period: MeasurementPeriod,
    with_items: bool,
) -> str:
    """Build SQL for a struct of one period's summaries, aliased to their output column names."""
    fields = [
        f"{period_index} AS _period",
        f"DATE '{period.first_day}' AS period_start",
        f"DATE '{period.last_day}' AS period_end",
    ]
    for summary in summaries:
        column_name = _summary_column_name(summary, period_index)
        match summary:
            case Exists():
                values = [f"coalesce({column_name} > 0, false)"]
            case Items():
                item_arrays = (
                    f"coalesce({column_name}_items.{field_name}, array())"
                    for field_name in ("position", "json")
                )
                values = [f"coalesce({column_name}, 0)", *item_arrays]
            case _:
                values = [column_name]
        fields += (
            f"{sql} AS {name}" for sql, name in zip(values, summary.columns(with_items))
        )
    return f"struct({', '.join(fields)})"


def _summary_column_name(summary: Summary, period_index: int) -> str:
    return f"_{summary.columns(with_items=False)[0]}_{period_index}"


def _to_column(
    expression: Expression, store: ClinicalStore, period: MeasurementPeriod
) -> Column:
    return (
        F.expr(expression) if isinstance(expression, str) else expression(store, period)
    )
