"""Find schema violations in the members and values of JSON resources.

Resources are traversed one nesting level at a time: objects are exploded into members, which are
joined to their element definitions. Valid primitives are dropped immediately, violations are
carried forward, and nested objects are expanded at the next level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.literals import sql_in_list
from cohortflow.operators.relational import union_all, with_computed_columns
from cohortflow.sources.bundles import parse_documents
from cohortflow.sources.datatypes import STRING
from cohortflow.storage import materialize
from cohortflow.validation.elements import DATE_TYPES, PRIMITIVES, INTEGER_TYPES

# Deep enough for nearly every resource. More deeply nested objects get another pass.
_LEVELS_PER_PASS = 4
_SOURCE_COLUMNS = ("file_path", "position", "resource_type", "resource_id")


def schema_problems(documents: DataFrame, elements: DataFrame) -> DataFrame:
    """Return one row per violation, with its resource, `path`, `problem` and the JSON `found`.

    The problem codes are: unreadable (an entire file), unknown_type (no schema for the type),
    unknown_member, missing_member, several_choices, expected_list, unexpected_list, wrong_type,
    empty_value, invalid_value and invalid_code. The enclosing Bundles are also validated, and have
    a null position.
    """
    members, rules = _build_members_and_rules(elements)
    nodes = (
        parse_documents(documents, verbatim=False, with_bundles=True)
        .selectExpr("file_path", "inline_outer(concat(resources, bundles))")
        .withColumn("position", F.expr("IF(resource_type = 'Bundle', NULL, position)"))
        .selectExpr(
            *_SOURCE_COLUMNS,
            "resource_type AS path",
            "resource_type AS type",
            "variant_get(entry, '$.resource') AS value",
            "IF(entry IS NULL, 'unreadable', NULL) AS problem",
        )
    )
    violations = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _validate_primitives(
                _join_member_definitions(_explode_objects(nodes, rules), members)
            )
        visited_nodes = materialize(
            nodes.withColumn("found", F.to_json("value")).drop("value")
        )
        violations.append(visited_nodes.where("problem IS NOT NULL"))
        nodes = visited_nodes.where("problem IS NULL").withColumn(
            "value", F.parse_json("found")
        )
        if nodes.isEmpty():
            return union_all(violations).select(
                *_SOURCE_COLUMNS, "path", "problem", "found"
            )


def _build_members_and_rules(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build lookup tables of each type's JSON members and its required and choice element rules."""
    suffix = "concat(upper(left(t, 1)), substr(t, 2))"
    member_names = f"transform(types, t -> IF(array_size(types) > 1, concat(name, {suffix}), name))"
    elements_with_members = elements.withColumn("members", F.expr(member_names))
    member_struct = "struct(members AS member, types AS expected, codes)"
    # A primitive's id and extensions are stored in a companion member: its name prefixed with "_".
    companion_struct = "named_struct('member', concat('_', members), 'expected', 'Element', 'codes', NULL)"
    has_companion = f"types IN {sql_in_list(PRIMITIVES)}"
    members = elements_with_members.selectExpr(
        "owner", "repeats", "codes", "inline(arrays_zip(members, types))"
    ).selectExpr(
        "owner AS type",
        "repeats",
        f"inline(slice(array({member_struct}, {companion_struct}), 1, IF({has_companion}, 2, 1)))",
    )
    rule_expr = (
        "IF(required OR array_size(members) > 1, struct(name, members, required), NULL)"
    )
    rules = elements_with_members.groupBy(F.expr("owner AS type")).agg(
        F.expr(f"collect_list({rule_expr}) AS rules")
    )
    return materialize(members), materialize(rules)


def _explode_objects(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each pending object into one row per member and one per violated presence rule."""
    objects = nodes.join(rules, "type", "left").selectExpr(
        "*",
        "IF(problem IS NULL, try_cast(value AS map<string, variant>), NULL) AS content",
        """CASE WHEN problem IS NOT NULL THEN problem WHEN content IS NULL THEN 'wrong_type'
            WHEN rules IS NULL THEN 'unknown_type' WHEN cardinality(content) = 0 THEN 'empty_value'
        END AS own_problem""",
    )

    def build_struct(member: str, value: str, problem: str) -> str:
        return (
            f"named_struct('member', {member}, 'value', {value}, 'problem', {problem})"
        )

    problem_expr = """CASE array_size(array_intersect(map_keys(content), rule.members))
        WHEN 0 THEN IF(
            rule.required AND NOT exists(rule.members, m -> map_contains_key(content, '_' || m)),
            'missing_member', NULL)
        WHEN 1 THEN NULL ELSE 'several_choices' END"""
    rule_results = (
        f"transform(rules, rule -> {build_struct('rule.name', 'NULL', problem_expr)})"
    )
    member_rows = f"transform(map_entries(content), m -> {build_struct('m.key', 'm.value', 'NULL')})"
    rows_expr = f"""IF(own_problem IS NULL,
        concat({member_rows}, filter({rule_results}, b -> b.problem IS NOT NULL)),
        array({build_struct("NULL", "value", "own_problem")}))"""
    return objects.selectExpr(*_SOURCE_COLUMNS, "path", "type", f"inline({rows_expr})")


def _join_member_definitions(df: DataFrame, members: DataFrame) -> DataFrame:
    """Join each member to its element definition, check its cardinality and explode arrays."""
    is_type_discriminator = "member <=> 'resourceType' AND string(value) <=> type"
    joined_df = df.where(f"NOT ({is_type_discriminator})").join(
        members, ["type", "member"], "left"
    )
    return joined_df.selectExpr(
        "*",
        "try_cast(value AS array<variant>) AS items",
        """CASE WHEN problem IS NOT NULL THEN problem WHEN expected IS NULL THEN 'unknown_member'
            WHEN is_variant_null(value) OR array_size(items) = 0 THEN 'empty_value'
            WHEN repeats AND items IS NULL THEN 'expected_list'
            WHEN NOT repeats AND items IS NOT NULL THEN 'unexpected_list'
        END AS member_problem""",
    ).selectExpr(
        *_SOURCE_COLUMNS,
        "concat_ws('.', path, member) AS path",
        "expected",
        "codes",
        "member_problem",
        "IF(member_problem IS NULL AND repeats, NULL, value) AS whole",
        "posexplode_outer(IF(member_problem IS NULL, items, NULL)) AS (place, item)",
    )


def _validate_primitives(df: DataFrame) -> DataFrame:
    """Validate primitive values, keeping only violations and objects still to be expanded."""
    kind_cases = " ".join(
        f"WHEN '{name}' THEN '{kind}'" for name, (kind, _) in PRIMITIVES.items()
    )
    pattern_cases = " ".join(
        rf"WHEN '{name}' THEN text RLIKE r'^(?:{pattern})\z'"
        for name, (_, pattern) in PRIMITIVES.items()
        if pattern
    )
    typed_df = df.selectExpr(
        "*",
        "coalesce(item, whole) AS value",
        f"CASE expected {kind_cases} END AS expected_kind",
        "IF(expected_kind IS NULL, NULL, left(schema_of_variant(value), 3)) AS kind",
        "IF(expected_kind IS NULL, NULL, try_cast(value AS string)) AS text",
    )
    # In a companion array, null is a placeholder for a primitive with no id or extensions.
    problem_expr = f"""CASE
        WHEN member_problem IS NOT NULL THEN member_problem
        WHEN is_variant_null(value) THEN IF(expected = 'Element', NULL, 'empty_value')
        WHEN expected_kind IS NULL THEN NULL
        WHEN NOT CASE expected_kind WHEN 'string' THEN kind = 'STR' WHEN 'boolean' THEN kind = 'BOO'
            ELSE kind IN ('BIG', 'DEC', 'DOU') END THEN 'wrong_type'
        WHEN text = '' THEN 'empty_value'
        WHEN NOT array_contains(codes, text) THEN 'invalid_code'
        WHEN NOT CASE expected {pattern_cases} END THEN 'invalid_value'
        WHEN expected IN {sql_in_list(INTEGER_TYPES)} AND try_cast(text AS INT) IS NULL
            THEN 'invalid_value'
        WHEN expected IN {sql_in_list(DATE_TYPES)} AND try_cast(left(text, 10) AS DATE) IS NULL
            THEN 'invalid_value'
    END"""
    contained_type = "try_variant_get(value, '$.resourceType', 'string')"
    # Resources in Bundle entries are validated separately, as top-level resources.
    is_entry = f"""resource_type = 'Bundle' AND path RLIKE r'^Bundle\\.entry\\[\\d+]\\.resource$'
        AND {STRING.read("variant_get(value, '$.resourceType')")} IS NOT NULL"""
    return (
        with_computed_columns(typed_df, problem=problem_expr)
        .where(f"problem IS NOT NULL OR NOT ({is_entry})")
        .where(
            "problem IS NOT NULL OR expected_kind IS NULL AND NOT is_variant_null(value)"
        )
        .selectExpr(
            *_SOURCE_COLUMNS,
            "IF(place IS NULL, nullif(path, ''), concat(path, '[', place, ']')) AS path",
            f"IF(expected = 'Resource', {contained_type}, expected) AS type",
            "value",
            "problem",
        )
    )
