"""Parse JSON documents, flatten their bundles and identify the resources in each file's chart.

All per-file logic runs within the file's row, before its resources are exploded. Each file is
therefore parsed once, no shuffle is needed, and the same code works for batch and streaming.

A resource is stored as the variant of its Bundle `entry`. Extracting a nested variant rebuilds it,
which is as expensive as parsing, whereas reading a path inside a variant needs no rebuild.

Spark's parser rejects duplicate keys, very long strings and very deep nesting, and conversion to a
variant is lossy for a few values. Only the affected documents fall back to `exact_json`.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortflow.functions.lists import while_loop_sql
from cohortflow.functions.literals import sql_in_list
from cohortflow.operators.relational import with_computed_columns
from cohortflow.session import add_library_to_worker_path
from cohortflow.sources.datatypes import REFERENCE, STRING, Struct
from cohortflow.sources.exact_json import split_document
from cohortflow.sources.resources import RESOURCE_TYPES

REJECTED_CONDITION = "outcome IN ('unreadable', 'no_patient')"

_PATIENT_LINK_FIELDS = {
    name: t.patient_link for name, t in RESOURCE_TYPES.items() if t.patient_link
}
_UNLINKED_TYPES = [
    name for name in RESOURCE_TYPES if name not in (*_PATIENT_LINK_FIELDS, "Patient")
]
_ENTRY_HEADER = Struct(
    fullUrl=STRING,
    resource=Struct(
        resourceType=STRING,
        id=STRING,
        **dict.fromkeys(_PATIENT_LINK_FIELDS.values(), REFERENCE),
    ),
)
_ARROW_RESOURCE_TYPE = pa.struct(
    {
        "depth": pa.int32(),
        "path": pa.string(),
        "source": pa.string(),
        "entry": pa.string(),
    }
)
_ARROW_DOCUMENT_TYPE = pa.struct(
    {"root_type": pa.string(), "resources": pa.list_(_ARROW_RESOURCE_TYPE)}
)

# A variant drops a decimal's trailing zeros, which indicate precision in FHIR. To preserve them,
# the digits are also parsed as a marker string, under the same key suffixed with U+0000. Keys are
# serialized in sorted order, so the marker directly follows the number that it replaces.
_TRAILING_ZERO_DECIMAL_PATTERN = r'[{,]\s*+"(\w++)"\s*+:\s*+(-?\d++\.\d*0)(?=\s*+[,}])'
_DECIMAL_MARKER_REPLACEMENT = r'$0,"$1\\u0000":"$2"'
_DECIMAL_MARKER_PATTERN = r':[-\d.]++,"\w++\\u0000":"([-\d.]++)"'
# Other input that doesn't round-trip through a variant: numbers that don't fit a decimal, decimals
# with trailing zeros in arrays, unpaired surrogates, and keys that could be mistaken for markers.
_LOSSY_NUMBER_PATTERN = r"[:\[,]\s*+-?(?=\d)(?:[\d.]++[eE][-+]?\d++\s*+[,}\]]|[\d.]{38}|\d++\.\d*0\s*+(?:]|,\s*+[-\d]))"
_LOSSY_ESCAPE_PATTERN = r"\\u(?:0000|[dD][89abAB]..(?!\\u[dD][c-fC-F])|[dD][c-fC-F](?<!\\u[dD][89abAB]..\\u..))"


def parse_documents(
    documents: DataFrame, verbatim: bool = True, with_bundles: bool = False
) -> DataFrame:
    """Add each document's `root_type` and its `resources`; both are null if it is unreadable.

    A document is readable if it is a single JSON object, of any size or depth, with a string
    `resourceType`. For duplicate keys, the last value is used. Resources are listed depth first,
    with every Bundle replaced by its entries, as structs of `position`, `depth`, `resource_type`,
    `resource_id`, `full_url`, `patient_link`, `path`, `entry` and `source`.

    Disable `verbatim` if `resource_text` isn't needed, to skip the regex scans of each document.
    `with_bundles` adds the Bundles themselves, as a `bundles` array of the same structs.
    """
    add_library_to_worker_path(documents.sparkSession)
    json_sql, is_lossy = "json_text", "false"
    if verbatim:
        json_sql = f"regexp_replace(json_text, r'{_TRAILING_ZERO_DECIMAL_PATTERN}', r'{_DECIMAL_MARKER_REPLACEMENT}')"
        is_lossy = f"json_text RLIKE r'{_LOSSY_NUMBER_PATTERN}' OR json_text RLIKE r'{_LOSSY_ESCAPE_PATTERN}'"
    # The parser stops after the first JSON value, so append a sentinel to detect trailing content.
    # The sentinel is the document's own hash, which the document can't contain and so can't spoof.
    parse_with_sentinel_sql = (
        f"""try_parse_json(concat('[', {json_sql}, ',"', _marker, '"]'))"""
    )
    parsed_df = with_computed_columns(
        with_computed_columns(documents, _marker="md5(json_text)"),
        _marked=f"IF({is_lossy}, NULL, {parse_with_sentinel_sql})",
    )
    is_parsed = "try_variant_get(_marked, '$[1]', 'string') <=> _marker"
    unparsed_text = F.expr(f"IF({is_parsed}, NULL, json_text)")
    root_type_sql = STRING.read("variant_get(_marked, '$[0].resourceType')")
    with_root_type_df = with_computed_columns(
        parsed_df.withColumn(
            "_split", _split_documents_verbatim(unparsed_text, with_bundles)
        ),
        root_type=f"IF({is_parsed}, {root_type_sql}, _split.root_type)",
    )

    json_options_sql = f"map('maxStringLen', '{2**31 - 1}')"
    fallback_entries_sql = f"""transform(_split.resources, r -> struct(r.depth, r.path, r.source,
        from_json(concat('{{"entry":', r.entry, '}}'), 'entry variant', {json_options_sql}).entry))"""
    entries_sql = _bundle_entries_sql("_marked", "$[0]", depth="0", path="''")
    root_entry_sql = f"""array(named_struct('depth', 0, 'path', '', 'source', string(NULL),
        'entry', try_parse_json(concat('{{"resource":', {json_sql}, '}}'))))"""
    top_level_sql = f"""CASE
        WHEN _split IS NOT NULL THEN {fallback_entries_sql}
        WHEN root_type = 'Bundle' AND NOT {with_bundles} THEN {entries_sql}
        WHEN root_type IS NOT NULL THEN {root_entry_sql}
    END"""
    flattened_df = with_computed_columns(
        with_root_type_df,
        dropping=["_marker", "_marked", "_split"],
        nodes=_flatten_bundles_sql(_entry_nodes_sql(top_level_sql), with_bundles),
    )
    output_columns = {
        "resources": _node_metadata_sql("filter(nodes, n -> n.type != 'Bundle')")
    }
    if with_bundles:
        output_columns["bundles"] = _node_metadata_sql(
            "filter(nodes, n -> n.type = 'Bundle')"
        )
    return with_computed_columns(flattened_df, dropping=["nodes"], **output_columns)


def parse_patient_files(documents: DataFrame, verbatim: bool = True) -> DataFrame:
    """Run `parse_documents` and add each file's `outcome`, patient and chart membership.

    The patient is the file's first Patient. The chart contains that Patient, the resources that
    reference it, and resources of types with no patient link. It is deduplicated by type and id,
    keeping the first occurrence. Each element of `resources` gets an `in_chart` flag.
    """
    with_patient_df = with_computed_columns(
        parse_documents(documents, verbatim),
        _patients="transform(filter(resources, r -> r.resource_type = 'Patient'),"
        " r -> struct(r.position, r.resource_id, r.full_url))",
    ).withColumn("_patient", F.expr("get(_patients, 0)"))

    belongs_to_chart = f"""_patient IS NOT NULL AND (
        r.position = _patient.position
        OR r.resource_type IN {sql_in_list(_UNLINKED_TYPES)}
        OR substring_index(r.patient_link, '/', -1) = _patient.resource_id
        OR r.patient_link = _patient.full_url)"""
    dedup_key_sql = "concat(r.resource_type, coalesce(concat('/', r.resource_id), string(r.position)))"
    sort_key_sql = f"named_struct('identity', IF({belongs_to_chart}, {dedup_key_sql}, NULL), 'position', r.position)"
    # Sorting makes duplicates adjacent, so they can be found without comparing all pairs.
    with_sorted_keys_df = with_computed_columns(
        with_patient_df, _keys=f"sort_array(transform(resources, r -> {sort_key_sql}))"
    )
    is_first = (
        "k.identity IS NOT NULL AND NOT k.identity <=> get(_keys, i - 1).identity"
    )
    chart_flags_sql = f"sort_array(transform(_keys, (k, i) -> struct(k.position, {is_first} AS in_chart)))"
    flagged_df = with_computed_columns(
        with_sorted_keys_df,
        _charted=f"""zip_with(resources, {chart_flags_sql}, (r, k) -> struct(
            r.position, r.depth, r.resource_type, r.resource_id, r.full_url, k.in_chart,
            r.entry, r.source
        ))""",
    )
    return flagged_df.selectExpr(
        *documents.columns,
        """CASE WHEN root_type IS NULL THEN 'unreadable' WHEN _patient IS NULL THEN 'no_patient'
            WHEN array_size(_patients) = 1 THEN 'ok' ELSE 'many_patients' END AS outcome""",
        "root_type = 'Bundle' AS is_bundle",
        "bigint(array_size(_charted)) AS resource_count",
        "bigint(array_size(_patients)) AS patient_count",
        "_patient.resource_id AS patient_id",
        "bigint(array_size(array_remove(_charted.in_chart, false))) AS chart_count",
        "_charted AS resources",
    )


def explode_resources(parsed_df: DataFrame, *file_columns: str) -> DataFrame:
    """Explode parsed documents into one row per resource, keeping the given file columns."""
    return parsed_df.select(*file_columns, F.inline("resources"))


def resource_text(prefix: str = "") -> str:
    """Return SQL for a resource's JSON text, with every value preserved verbatim.

    Fields are read from top-level columns, or from a struct if `prefix` is its name plus a dot.
    """
    serialized_sql = f"variant_get({prefix}entry, '$.resource', 'string')"
    return f"coalesce({prefix}source, regexp_replace({serialized_sql}, r'{_DECIMAL_MARKER_PATTERN}', ':$1'))"


def entry_json_sql(resource_json: str, full_url: str | None = None) -> str:
    """Return SQL that builds a Bundle entry's JSON from its resource JSON and an optional URL."""
    prefix_sql = """'{"resource":'"""
    if full_url:
        url_member_sql = (
            f"trim(TRAILING '}}' FROM to_json(named_struct('fullUrl', {full_url})))"
        )
        prefix_sql = f"""IF({full_url} IS NULL, {prefix_sql}, concat({url_member_sql}, ',"resource":'))"""
    return f"concat({prefix_sql}, {resource_json}, '}}')"


def get_bundle_prefix_and_suffix(bundle_type: str) -> tuple[str, str]:
    """Return the JSON text that precedes and follows the entries of a flat Bundle."""
    return f'{{"resourceType":"Bundle","type":"{bundle_type}","entry":[', "]}"


def build_bundle_json(bundle_type: str, entries: Column | str) -> Column:
    """Build the JSON text of a flat Bundle from an array of serialized entries."""
    prefix, suffix = map(F.lit, get_bundle_prefix_and_suffix(bundle_type))
    return F.concat(prefix, F.array_join(entries, ","), suffix)


def _split_documents_verbatim(json_column: Column, with_bundles: bool) -> Column:
    @F.arrow_udf(from_arrow_type(_ARROW_DOCUMENT_TYPE))
    def split_refused_documents(batch: pa.Array) -> pa.Array:
        documents = [
            split_document(json_text, with_bundles) if json_text else None
            for json_text in batch.to_pylist()
        ]
        return pa.array(documents, _ARROW_DOCUMENT_TYPE)

    return split_refused_documents(json_column)


def _bundle_entries_sql(variant: str, json_path: str, depth: str, path: str) -> str:
    """Return SQL for the entries of the Bundle at `json_path`, given its own `depth` and `path`."""
    entries_sql = f"coalesce(try_variant_get({variant}, '{json_path}.entry', 'array<variant>'), array())"
    return f"""transform({entries_sql}, (entry, i) -> named_struct(
        'depth', {depth} + 1,
        'path', concat({path}, 'entry[', i, '].resource.'),
        'source', string(NULL),
        'entry', entry))"""


def _entry_nodes_sql(entries_sql: str) -> str:
    """Return SQL that adds each entry's header, resource type and `open` (needs expanding) flag."""
    header_sql = f"try_cast(e.entry AS {_ENTRY_HEADER.json_type})"
    with_header_sql = (
        f"transform({entries_sql}, e -> struct(e AS own, {header_sql} AS header))"
    )
    resource_type_sql = STRING.read("h.header.resource.resourceType")
    with_type_sql = f"transform({with_header_sql}, h -> struct(h.own, h.header, {resource_type_sql} AS type))"
    return f"""transform({with_type_sql}, t -> struct(
        t.own, t.header, t.type, t.type <=> 'Bundle' AND t.own.source IS NULL AS open))"""


def _flatten_bundles_sql(nodes_sql: str, with_bundles: bool) -> str:
    """Return SQL that replaces Bundle nodes with their entries until all are expanded."""
    children_sql = _entry_nodes_sql(
        _bundle_entries_sql("n.own.entry", "$.resource", "n.own.depth", "n.own.path")
    )
    if with_bundles:
        children_sql = f"concat(array(struct(n.own, n.header, n.type, false AS open)), {children_sql})"
    step_sql = f"flatten(transform(found, n -> IF(n.open, {children_sql}, array(n))))"
    return while_loop_sql(
        "array_contains(found.open, true)", "found", nodes_sql, step_sql
    )


def _node_metadata_sql(nodes_sql: str) -> str:
    """Return SQL that assigns each node a position and extracts its header fields."""
    patient_link_cases = " ".join(
        f"WHEN n.type IN {sql_in_list(name for name, link in _PATIENT_LINK_FIELDS.items() if link == member)}"
        f" THEN {REFERENCE.read(f'n.header.resource.{member}')}"
        for member in dict.fromkeys(_PATIENT_LINK_FIELDS.values())
    )
    return f"""transform({nodes_sql}, (n, position) -> named_struct(
        'position', position,
        'depth', n.own.depth,
        'resource_type', n.type,
        'resource_id', {STRING.read("n.header.resource.id")},
        'full_url', {STRING.read("n.header.fullUrl")},
        'patient_link', CASE {patient_link_cases} END,
        'path', n.own.path,
        'entry', n.own.entry,
        'source', n.own.source))"""
