"""Registry of all queries and recipes, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortflow.queries import (
    audits,
    file_measures,
    files,
    older_adults,
    predictions,
    records,
    screening,
    stays,
    streams,
    stroke,
)
from cohortflow.recipes import files as file_recipes
from cohortflow.recipes import filters, joins, summaries, times

_MODULES = (
    files,
    file_measures,
    screening,
    stroke,
    stays,
    older_adults,
    records,
    audits,
    streams,
    predictions,
    file_recipes,
    filters,
    times,
    joins,
    summaries,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
