"""Report the impact of a new measure version before it is adopted."""

from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortflow.functions.literals import quoted
from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.operators.terminology import Terminology
from cohortflow.plans.definitions import Items, Measure
from cohortflow.plans.evaluation import evaluate
from cohortflow.session import run_concurrently
from cohortflow.sources.charts import ChartStore, land_charts
from cohortflow.storage import publish


def compare_versions(
    documents: DataFrame,
    terminology: Terminology,
    old: Measure,
    new: Measure,
    output: str,
    period: MeasurementPeriod = CALENDAR_2019,
) -> DataFrame:
    """Evaluate two measure versions in one pass over patient files and write the diff to `changes`.

    The output has one row per file and published definition whose value differs, with `old_value`
    and `new_value` as strings. For lists these hold the lengths, and `gained_count` and
    `lost_count` count the added and removed resources. Definitions are matched by title. Those that
    exist in only one version, or changed between list and scalar, go to `definition_changes`.
    """
    spark = documents.sparkSession
    terminology.require(*old.valuesets, *new.valuesets)
    selection = replace(old.selection | new.selection, json_types=())
    store = land_charts(documents, selection, terminology).as_store(terminology)
    (old_df, old_is_list), (new_df, new_is_list) = run_concurrently(
        spark,
        [
            partial(_evaluate_published_values, store, measure, period)
            for measure in (old, new)
        ],
    )
    definition_changes = _diff_definitions(old_is_list, new_is_list)
    columns = {
        "definition": list(definition_changes),
        "change": list(definition_changes.values()),
    }
    arrow_table = pa.table(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )
    publish(spark.createDataFrame(arrow_table), f"{output}/definition_changes")

    diff_exprs = [
        _value_diff_sql(
            title, f"old.v{index}", f"new.v{list(new_is_list).index(title)}", is_list
        )
        for index, (title, is_list) in enumerate(old_is_list.items())
        if title not in definition_changes
    ] or [_value_diff_sql("", "NULL", "NULL", is_list=False)]
    joined = old_df.alias("old").join(
        new_df.drop("patient_id").alias("new"), "file_path"
    )
    compared = joined.selectExpr(
        "file_path", "patient_id", f"inline(array({', '.join(diff_exprs)}))"
    )
    return publish(compared.where("differs").drop("differs"), f"{output}/changes")


def _evaluate_published_values(
    store: ChartStore, measure: Measure, period: MeasurementPeriod
) -> tuple[DataFrame, dict[str, bool]]:
    """Return each file's published values as `v0`, `v1`, etc., and an is-list flag per title."""
    id_columns = ["file_path", "patient_id"]
    results = evaluate(
        store, measure.definitions, period, keep=id_columns, with_items=True
    )
    columns = {
        definition.title: (
            f"{definition.name}_positions"
            if isinstance(definition, Items)
            else definition.name
        )
        for definition in measure.published
    }
    values = (
        F.col(name).alias(f"v{index}") for index, name in enumerate(columns.values())
    )
    types = {title: results.schema[name].dataType for title, name in columns.items()}
    return results.select(*id_columns, *values), {
        t: isinstance(types[t], ArrayType) for t in types
    }


def _diff_definitions(old: dict[str, bool], new: dict[str, bool]) -> dict[str, str]:
    type_changed = [title for title in old if title in new and old[title] != new[title]]
    return (
        {title: "removed" for title in old if title not in new}
        | {title: "added" for title in new if title not in old}
        | {
            title: "became_list" if new[title] else "became_scalar"
            for title in type_changed
        }
    )


def _value_diff_sql(title: str, old: str, new: str, is_list: bool) -> str:
    """Build the SQL for a struct that compares a definition's old and new values."""
    value_exprs = [f"coalesce(string({value}), 'null')" for value in (old, new)]
    differs = " != ".join(value_exprs)
    gained = "NULL"
    lost = "NULL"
    if is_list:
        old, new = (f"coalesce({items}, array())" for items in (old, new))
        value_exprs = [f"string(array_size({items}))" for items in (old, new)]
        gained, lost = (
            f"array_size(array_except({a}, {b}))" for a, b in ((new, old), (old, new))
        )
        differs = f"{gained} + {lost} > 0"
    return f"""named_struct('definition', {quoted(title)}, 'differs', {differs},
        'old_value', {value_exprs[0]}, 'new_value', {value_exprs[1]},
        'gained_count', bigint({gained}), 'lost_count', bigint({lost}))"""
