"""Escape and quote strings as SQL literals."""

from collections.abc import Iterable

# "$" is escaped because Spark would otherwise expand "${...}" as a variable.
_SQL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(text: str) -> str:
    return f"'{text.translate(_SQL_ESCAPES)}'"


def sql_in_list(values: Iterable[str]) -> str:
    """Format strings as a parenthesized list of literals for an IN clause."""
    return f"({', '.join(map(quoted, values))})"
