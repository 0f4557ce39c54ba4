"""Parse date/time strings, periods and choice elements into `Moment` and `Span` columns."""

from pyspark.sql import DataFrame

from cohortflow.functions import time_text
from cohortflow.functions.ages import date_at_age_sql
from cohortflow.functions.choices import Choice
from cohortflow.functions.moments import DAY, MINUTE, UNBOUNDED
from cohortflow.operators.relational import with_computed_columns

# Maps intermediate column names to SQL expressions. Each step may reference earlier ones.
SqlSteps = dict[str, str]


def with_moment(df: DataFrame, name: str, text_column: str) -> DataFrame:
    """Parse `text_column` into the moment column `name`; null if missing or unparseable."""
    return _apply_steps(
        df, _build_time_parsing_steps("_time", text_column), name, "_time"
    )


def with_period(df: DataFrame, name: str, period_column: str) -> DataFrame:
    """Parse a `struct<start, end>` of date/time strings into the span column `name`.

    A missing or unparseable bound is treated as unbounded. The span is null if both ends are
    unbounded, or if the start is entirely after the end.
    """
    steps = _build_time_parsing_steps(
        "_start", f"{period_column}.start"
    ) | _build_time_parsing_steps("_end", f"{period_column}.end")
    return _apply_steps(df, steps, name, _period("_start", "_end"))


def with_interval(df: DataFrame, name: str, strict: bool = False) -> DataFrame:
    """Convert a choice element such as `onset` into a span column of the same name.

    The first non-null variant is used. A date/time becomes both the start and the end, and a period
    keeps its bounds. An age covers one year from the day it is reached, and a range runs from the
    start of its low age to the end of its high age; both require a `birth_date` column.
    Other variants yield null. If `strict` is set, a timing or string fails the job instead.
    """
    choice = Choice.of(df, name)
    time_columns = {
        variant: f"{name}_{variant}" for variant in ("date_time", "instant")
    }
    steps = {
        "_start_text": choice.when(**time_columns, period=f"{name}_period.start"),
        **_build_time_parsing_steps("_start", "_start_text"),
        **_build_time_parsing_steps("_end", f"{name}_period.end"),
    }
    spans = dict.fromkeys(
        time_columns, f"IF(_start IS NULL, NULL, {_span_sql('_start', '_start')})"
    )
    spans["period"] = _period("_start", "_end")
    if "age" in choice.forms:
        steps |= _build_age_steps(choice)
        spans |= {"age": "_aged", "range": "_aged"}
    if strict:
        spans |= {
            variant: f"raise_error('{name} is a {variant}')"
            for variant in ("timing", "string")
        }
    return _apply_steps(df, steps, name, choice.when(**spans))


def _apply_steps(
    df: DataFrame, steps: SqlSteps, name: str, result_sql: str
) -> DataFrame:
    staged_df = df.selectExpr("*", *(f"{sql} AS {step}" for step, sql in steps.items()))
    return with_computed_columns(staged_df, dropping=list(steps), **{name: result_sql})


def _build_time_parsing_steps(name: str, text_column: str) -> SqlSteps:
    local = f"{name}_local"
    offset = f"{name}_offset"
    lo = f"{name}_lo"
    moment = _moment_sql(
        lo, f"{lo} + {time_text.precision_range_millis(text_column, local)}", offset
    )
    return {
        local: time_text.local_start(text_column),
        offset: time_text.offset_minutes(text_column),
        lo: f"{time_text.epoch_millis(local)} - {offset} * {MINUTE}",
        name: f"IF({lo} IS NULL, NULL, {moment})",
    }


def _build_age_steps(choice: Choice) -> SqlSteps:
    age_column = f"{choice.name}_age"
    range_column = f"{choice.name}_range"
    birth_date = f"date({time_text.local_start('birth_date')})"
    age_span = _span_sql(_moment_sql("_from", "_from"), _moment_sql("_to", "_to"))
    return {
        "_low": f"coalesce({age_column}, {range_column}.low)",
        "_high": f"coalesce({age_column}, {range_column}.high)",
        "_born": f"IF(_low IS NOT NULL AND octet_length(birth_date) >= 10, {birth_date}, NULL)",
        "_year_later": f"add_months({date_at_age_sql('_born', '_high')}, 12)",
        "_from": f"unix_date({date_at_age_sql('_born', '_low')}) * {DAY}L",
        "_to": f"IF(year(_year_later - 1) <= 9999, unix_date(_year_later) * {DAY}L - 1, NULL)",
        "_aged": f"IF(_from <= _to, {age_span}, NULL)",
    }


def _period(start: str, end: str) -> str:
    unbounded_start, unbounded_end = (
        _moment_sql(str(bound), str(bound)) for bound in (-UNBOUNDED, UNBOUNDED)
    )
    bounds = _span_sql(
        f"coalesce({start}, {unbounded_start})", f"coalesce({end}, {unbounded_end})"
    )
    return f"IF({start} IS NULL AND {end} IS NULL OR {start}.lo > {end}.hi, NULL, {bounds})"


def _moment_sql(lo: str, hi: str, offset: str = "0") -> str:
    return f"named_struct('lo', {lo}, 'hi', {hi}, 'offset', {offset})"


def _span_sql(start: str, end: str) -> str:
    return f"named_struct('start', {start}, 'end', {end})"
