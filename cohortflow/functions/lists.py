"""Helpers for array fields of a resource. A null array is treated as empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def length(items: Column | str) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


def single_element(items: Column | str, strict: bool = False) -> Column:
    """Return the array's only element, or null if it is empty.

    Multiple elements also yield null, or fail the job if `strict` is set.
    """
    size = F.array_size(items)
    element = F.when(size == 1, F.get(items, 0))
    if strict:
        return element.when(size > 1, F.raise_error("expected at most one element"))
    return element


def while_loop_sql(condition: str, loop_var: str, start: str, step: str) -> str:
    """Return SQL that sets `loop_var` to `start`, then to `step` for as long as `condition` holds.

    Runs up to 512 iterations, enough to descend a variant's 1,000 nesting levels two at a time.
    `aggregate` cannot exit early, so three loops of eight are nested, which skips most of the work
    when few iterations are needed.
    """
    for initial in (loop_var, loop_var, start):
        merge_lambda = f"({loop_var}, _) -> IF({condition}, {step}, {loop_var})"
        step = f"aggregate(sequence(1, 8), {initial}, {merge_lambda})"
    return step
