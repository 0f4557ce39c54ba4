"""Render results as text, with one "name: value" entry per published definition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cohortflow.functions.literals import quoted
from cohortflow.plans.definitions import Definition, Measure


def render_report_entries(
    results: DataFrame, measure: Measure, *passthrough_columns: str | Column
) -> DataFrame:
    """Explode each result into rows of `definition`, `scalar_text`, `item_count` and `line`."""
    return results.select(
        *passthrough_columns, F.inline(_build_entries_array(results, measure))
    )


def render_report_text(results: DataFrame, measure: Measure) -> DataFrame:
    """Render one text block per patient file: the file path followed by its entries."""
    lines = F.array_join(_build_entries_array(results, measure)["line"], "\n")
    return results.select(
        F.concat("file_path", F.lit("\n"), lines, F.lit("\n")).alias("value")
    )


def _build_entries_array(results: DataFrame, measure: Measure) -> Column:
    entries = (
        _entry_struct_sql(results, definition) for definition in measure.published
    )
    return F.expr(f"array({', '.join(entries)})")


def _entry_struct_sql(results: DataFrame, definition: Definition) -> str:
    column = definition.columns(with_items=True)[-1]
    data_type = results.schema[column].dataType
    if isinstance(data_type, ArrayType):
        items = f"coalesce({column}, array())"
        scalar_text = "NULL"
        item_count = f"array_size({items})"
        if isinstance(data_type.elementType, StructType):
            items = f"transform({items}, item -> to_json(item))"
        text = f"concat('[', array_join(cast({items} AS array<string>), ',\\n', 'null'), ']')"
    else:
        scalar_text = f"coalesce(string({column}), 'null')"
        item_count = "NULL"
        text = scalar_text
    title = quoted(definition.title)
    return (
        f"named_struct('definition', {title}, 'scalar_text', string({scalar_text}),"
        f" 'item_count', bigint({item_count}), 'line', concat({title}, ': ', {text}))"
    )
