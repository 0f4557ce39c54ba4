"""Extract extensions of any value type from any element of the resources in JSON documents."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortflow.operators.relational import with_computed_columns
from cohortflow.sources import exact_json
from cohortflow.sources.bundles import explode_resources, parse_documents, resource_text

_EXTENSIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "element": pa.string(),
            "index": pa.int32(),
            "url": pa.string(),
            "url_count": pa.int64(),
            "value_member": pa.string(),
            "value_text": pa.string(),
            "value_json": pa.string(),
        }
    )
)


def extract_extensions(documents: DataFrame, *file_columns: str) -> DataFrame:
    """Return one row per object in any "extension" array, at any depth of any resource.

    In addition to `file_columns` and the resource's `position` and `resource_type`, each row has:

    - `path`: the path from the file root to the extension.
    - `element`: the path from the resource to the element that contains the array.
    - `url`: the extension URL, or null if it is not a string.
    - `url_count`: the number of times that URL occurs in the array.
    - `value_member`: the name of the first non-null "value..." member, sorted by name.
    - `value_json`: that member's value as JSON.
    - `value_text`: that member's value if it is a string, otherwise null.

    Spark SQL can't traverse arbitrary nesting, so candidate resources go through a Python UDF.
    """

    @F.arrow_udf(from_arrow_type(_EXTENSIONS_ARROW_TYPE))
    def extract_extensions_udf(resources: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_extension_rows(text.as_py())) for text in resources],
            _EXTENSIONS_ARROW_TYPE,
        )

    resources = explode_resources(_parse_extension_candidates(documents), *file_columns)
    # Keys may contain Unicode escapes in the source text, but Spark serializes them unescaped.
    candidates = with_computed_columns(resources, json=resource_text()).where(
        F.col("json").contains('"extension"') | F.col("source").contains("\\u")
    )
    metadata_columns = (*file_columns, "position", "resource_type")
    extensions = candidates.select(
        *metadata_columns, "path", F.inline(extract_extensions_udf("json"))
    )
    return extensions.selectExpr(
        *metadata_columns,
        "concat(path, element, 'extension[', index, ']') AS path",
        "left(element, length(element) - 1) AS element",
        *_EXTENSIONS_ARROW_TYPE.value_type.names[2:],
    )


def filter_extensions(
    extensions: DataFrame, url: str, element: str | None = None
) -> DataFrame:
    """Filter the output of `extract_extensions` by URL and, optionally, by element.

    `element` is a path without array indexes, such as "diagnosis". Use "" for the resource itself.
    """
    url_matches = extensions.where(F.col("url") == url)
    if element is None:
        return url_matches
    return url_matches.where(F.regexp_replace("element", r"\[\d+\]", "") == element)


def filter_single_extensions(
    extensions: DataFrame, url: str, element: str | None = None, strict: bool = False
) -> DataFrame:
    """Apply `filter_extensions`, keeping only extensions whose URL is unique on their element.

    If `strict` is set, duplicates fail the job instead of being dropped.
    """
    on_duplicate_expr = (
        "raise_error(concat('more than one ', url, ' at ', path))"
        if strict
        else "false"
    )
    matches = filter_extensions(extensions, url, element)
    flagged = with_computed_columns(
        matches, _single=f"IF(url_count = 1, true, {on_duplicate_expr})"
    )
    return flagged.where("_single").drop("_single")


def _parse_extension_candidates(documents: DataFrame) -> DataFrame:
    """Apply `parse_documents` and prune most of the `resources` that have no extensions.

    Serializing a resource costs several times as much as parsing it, so the raw text of a Bundle's
    top-level entries is searched first. A resource is kept unless that search rules it out.
    """

    def may_contain_extension(text_expr: str) -> str:
        return (
            rf"""contains({text_expr}, '"extension"') OR contains({text_expr}, r'\u')"""
        )

    entries_expr = "from_json(json_text, 'entry array<string>').entry"
    candidates = with_computed_columns(
        documents.where(may_contain_extension("json_text")),
        _likely=f"transform({entries_expr}, entry -> {may_contain_extension('entry')})",
    )
    entry_index_expr = r"try_cast(regexp_extract(r.path, r'^entry\[(\d+)') AS int)"
    keep_predicate = (
        f"r.source IS NOT NULL OR coalesce(get(_likely, {entry_index_expr}), true)"
    )
    parsed = parse_documents(candidates)
    return parsed.withColumn(
        "resources", F.expr(f"filter(resources, r -> {keep_predicate})")
    )


def _iter_extension_rows(resource: str) -> Iterator[tuple]:
    stack = [("", exact_json.load(resource))]
    while stack:
        path, value = stack.pop()
        for name, member in exact_json.members(value):
            if isinstance(member, str):
                continue
            child_path = (
                f"{path[:-1]}[{name}]."
                if isinstance(name, int)
                else f"{path}{_replace_surrogates(name)}."
            )
            stack.append((child_path, member))
            if name == "extension" and isinstance(member, list):
                yield from (
                    (path, *fields) for fields in _parse_extension_items(member)
                )


def _parse_extension_items(items: list) -> Iterator[tuple]:
    objects = {
        index: item for index, item in enumerate(items) if isinstance(item, dict)
    }
    urls = {
        index: exact_json.decode_string(item.get("url"))
        for index, item in objects.items()
    }
    url_counts = Counter(urls.values())
    for index, item in objects.items():
        value_members = (
            name for name in item if name.startswith("value") and item[name] != "null"
        )
        value_fields = (None, None, None)
        if name := min(value_members, default=None):
            value_fields = (
                _replace_surrogates(name),
                exact_json.decode_string(item[name]),
                exact_json.serialize_json(item[name]),
            )
        yield index, urls[index], (
            None if urls[index] is None else url_counts[urls[index]]
        ), *value_fields


def _replace_surrogates(name: str) -> str:
    return name.encode(errors="replace").decode()
