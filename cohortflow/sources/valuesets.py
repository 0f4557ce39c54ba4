"""Read standalone or bundled ValueSets and resolve their expansions, imports and exclusions.

Each definition is flattened into *terms*: one row per code listed in a clause, and one per value
set that a clause imports. A clause selects the intersection of its parts (code list and imports).
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.lists import while_loop_sql
from cohortflow.operators.relational import union_all, with_computed_columns
from cohortflow.operators.terminology import INLINE_LIMIT, Terminology
from cohortflow.sources.bundles import explode_resources, parse_documents
from cohortflow.sources.datatypes import BOOLEAN, STRING, ArrayOf, Struct
from cohortflow.sources.documents import is_parquet_path, read_documents
from cohortflow.storage import (
    OutputTable,
    get_file_signatures,
    materialize,
    create_scratch_dir,
)
from cohortflow.vocabulary import EXAMPLE_VOCABULARY, Vocabulary

_CLAUSES_SCHEMA = ArrayOf(
    Struct(
        system=STRING,
        concept=ArrayOf(Struct(code=STRING, display=STRING)),
        valueSet=ArrayOf(STRING),
        filter=ArrayOf(STRING),
    )
)
_VALUESET_SCHEMA = Struct(
    url=STRING,
    compose=Struct(include=_CLAUSES_SCHEMA, exclude=_CLAUSES_SCHEMA),
    expansion=Struct(id=STRING),
)
_CODE_KEY_COLUMNS = ["valueset_url", "code_system", "code"]

_terminology_cache: dict[tuple, Terminology] = {}


def read_terminology(
    spark: SparkSession,
    paths: str | Sequence[str],
    vocabulary: Vocabulary = EXAMPLE_VOCABULARY,
    inline_limit: int = INLINE_LIMIT,
    only: Collection[str] = (),
) -> Terminology:
    """Read value sets from folders or tables of documents, merging definitions with the same URL.

    Clauses with no codes or imports are skipped. If `only` is given, import resolution stops once
    those value sets are resolved. A single path may also point to the output of a `jobs.valuesets`
    job, in which case its tables are used. The most recent small table that needed no resolution
    is cached until its files change.
    """
    cache_key = None
    if isinstance(paths, str) and is_parquet_path(paths):
        cache_key = (
            spark,
            get_file_signatures(spark, paths),
            repr(vocabulary),
            inline_limit,
        )
        if cached := _terminology_cache.get(cache_key):
            return cached
    elif isinstance(paths, str):
        codes_table, sets_table = (
            OutputTable(spark, f"{paths}/{name}") for name in ("codes", "sets")
        )
        if codes_table.last():
            published = union_all(
                table.latest() for table in (codes_table, sets_table) if table.last()
            )
            return Terminology(published, vocabulary, inline_limit)
    terms = (
        extract_valueset_terms(read_valueset_files(spark, paths, verbatim=False))
        .where("in_force AND valueset_url IS NOT NULL")
        .withColumn("fault", F.expr("nullif(fault, 'empty_clause')"))
    )
    # Most terminologies contain only plain code lists, so a single pass is enough.
    outcome = F.expr("IF(imports OR excludes OR fault IS NOT NULL, 'unresolved', NULL)")
    terminology = Terminology(
        terms.withColumn("outcome", outcome), vocabulary, inline_limit
    )
    if terminology.has_unresolved:
        resolved = resolve(
            terms, until={vocabulary.valueset_url(name) for name in only}
        )
        return Terminology(resolved, vocabulary, inline_limit)
    if cache_key and terminology.is_small:
        _terminology_cache.clear()
        _terminology_cache[cache_key] = terminology
    return terminology


def read_valueset_files(
    spark: SparkSession, paths: str | Sequence[str], verbatim: bool = True
) -> DataFrame:
    """Read and parse the documents at all paths. `origin` is the index of the source path."""
    documents = union_all(
        read_documents(spark, path).withColumn("origin", F.lit(index))
        for index, path in enumerate([paths] if isinstance(paths, str) else paths)
    )
    return parse_documents(documents, verbatim).drop("json_text")


def extract_valueset_terms(parsed: DataFrame) -> DataFrame:
    """Flatten every ValueSet into terms, with a null term for each empty definition or clause.

    Each term has its `valueset_url`, `definition` and `clause`, along with the clause's `excludes`
    flag, number of `parts`, and any `fault` that makes it unresolvable. A term either `imports`
    the value set in `imported`, or has a `code_system`, `code` and `display`. An expansion is
    treated as one clause and takes precedence: any `in_compose` clauses are then not `in_force`.
    """

    def build_clauses_sql(clause_type: str) -> str:
        concepts_sql = "coalesce(c.concept, array())"
        imports_sql = "coalesce(c.valueSet, array())"
        part_count_sql = f"least(array_size({concepts_sql}), 1) + array_size(array_distinct({imports_sql}))"
        return f"""transform(coalesce(valueset.compose.{clause_type}, array()), c -> named_struct(
            'in_compose', true,
            'excludes', {clause_type == "exclude"},
            'parts', {part_count_sql},
            'fault', IF(array_size(c.filter) > 0, 'filter', IF({part_count_sql} = 0, 'empty_clause', NULL)),
            'terms', concat(
                transform({concepts_sql}, x -> {_term("c.system", "x.code", "x.display")}),
                transform({imports_sql}, x -> {_term(imported="x")}))))"""

    expansion_sql = f"""named_struct('in_compose', false, 'excludes', false, 'parts', 1,
        'fault', string(NULL), 'terms', IF(valueset.expansion IS NULL, NULL, {_build_expansion_sql()}))"""
    resources = explode_resources(parsed, "origin", "file_path").where(
        "resource_type = 'ValueSet'"
    )
    extracted = with_computed_columns(resources, members=_VALUESET_SCHEMA.in_entry())
    return (
        with_computed_columns(extracted, valueset=_VALUESET_SCHEMA.read("members"))
        .selectExpr(
            "valueset.url AS valueset_url",
            "struct(origin, file_path, position) AS definition",
            "valueset.expansion IS NOT NULL AS expanded",
            f"""posexplode(concat(array({expansion_sql}), {build_clauses_sql("include")}, {build_clauses_sql("exclude")}))
                AS (clause, own)""",
        )
        .selectExpr("*", "own.*", "NOT (expanded AND own.in_compose) AS in_force")
        .selectExpr("* EXCEPT (expanded, own, terms)", "inline_outer(terms)")
    )


def resolve(terms: DataFrame, until: Collection[str] = ()) -> DataFrame:
    """Resolve `in_force` terms into each value set's distinct codes, with `outcome` "resolved".

    A value set with no codes gets one "empty" row, and one that can't be resolved gets one
    "unresolved" row with a `reason`. Each pass resolves the sets whose imports are all resolved,
    so sets that are invalid, part of an import cycle or dependent on such a set remain unresolved.
    If `until` is given (URLs must be distinct), resolution stops once those sets are resolved, and
    any sets not yet processed are omitted.
    """
    spark = terms.sparkSession
    terms = materialize(terms.where("valueset_url IS NOT NULL"))
    resolved_table = OutputTable(spark, create_scratch_dir(spark))
    while True:
        codes = resolved_table.everything(
            "valueset_url string, code_system string, code string"
        )
        resolved_urls = codes.where("code IS NULL").select("valueset_url")
        if until and resolved_urls.where(
            F.col("valueset_url").isin(*until)
        ).count() == len(until):
            return _with_outcomes(codes)
        pending = terms.join(resolved_urls, "valueset_url", "anti")
        blocked = terms.where("imports OR fault IS NOT NULL").join(
            resolved_urls.toDF("ready"),
            F.expr("imported = ready AND fault IS NULL"),
            "anti",
        )
        ready = pending.join(blocked.select("valueset_url"), "valueset_url", "anti")
        if resolved_table.publish(_resolve_codes(ready, codes)).isEmpty():
            return union_all(
                [_with_outcomes(codes), _build_unresolved_rows(pending, terms)]
            )


def _term(
    system: str = "NULL",
    code: str = "NULL",
    display: str = "NULL",
    imported: str = "NULL",
) -> str:
    return f"""named_struct('code_system', string({system}), 'code', string({code}),
        'display', string({display}), 'imports', {imported != "NULL"},
        'imported', string({imported}))"""


def _build_expansion_sql() -> str:
    """Build SQL that flattens an expansion's nested entries into terms, skipping abstract ones."""

    def build_children_sql(variant_sql: str, path: str) -> str:
        nodes_sql = f"coalesce(try_variant_get({variant_sql}, '{path}.contains', 'array<variant>'), array())"
        return (
            f"transform({nodes_sql}, node -> named_struct('node', node, 'open', true))"
        )

    visited_node_sql = "array(named_struct('node', e.node, 'open', false))"
    expand_node_sql = f"IF(e.open, concat({visited_node_sql}, {build_children_sql('e.node', '$')}), {visited_node_sql})"
    entries_sql = while_loop_sql(
        "array_contains(found.open, true)",
        "found",
        start=build_children_sql("entry", "$.resource.expansion"),
        step=f"flatten(transform(found, e -> {expand_node_sql}))",
    )
    is_abstract_sql = BOOLEAN.read("variant_get(e.node, '$.abstract')")
    system_sql, code_sql = (
        STRING.read(f"variant_get(e.node, '$.{name}')") for name in ("system", "code")
    )
    concrete_entries_sql = f"filter({entries_sql}, e -> {is_abstract_sql} IS NOT TRUE)"
    return f"transform({concrete_entries_sql}, e -> {_term(system_sql, code_sql)})"


def _resolve_codes(terms: DataFrame, resolved_codes: DataFrame) -> DataFrame:
    """Return the codes of the value sets in `terms`, plus one null-code marker row per set."""
    imported_codes = resolved_codes.where("code IS NOT NULL").toDF(
        "imported", "its_system", "its_code"
    )
    candidate_codes = terms.join(imported_codes, "imported", "left").withColumns(
        {
            "code_system": F.coalesce("its_system", "code_system"),
            "code": F.coalesce("its_code", "code"),
        }
    )
    included_codes = (
        candidate_codes.dropna(subset=_CODE_KEY_COLUMNS)
        .repartition(*_CODE_KEY_COLUMNS)
        .groupBy(*_CODE_KEY_COLUMNS, "definition", "clause", "excludes", "parts")
        .agg(F.expr("count(DISTINCT struct(imported)) = parts AS selects"))
        .groupBy(*_CODE_KEY_COLUMNS, "definition")
        .agg(
            F.expr(
                "any(selects AND NOT excludes) AND NOT any(selects AND excludes) AS holds"
            )
        )
        .where("holds")
    )
    return union_all(
        [
            included_codes.select(*_CODE_KEY_COLUMNS).distinct(),
            terms.select("valueset_url").distinct(),
        ]
    )


def _with_outcomes(codes: DataFrame) -> DataFrame:
    empty_valuesets = codes.groupBy("valueset_url").count().where("count = 1")
    return union_all(
        [
            codes.where("code IS NOT NULL").selectExpr("*", "'resolved' AS outcome"),
            empty_valuesets.selectExpr(
                "valueset_url", "'empty' AS outcome", "string(NULL) AS reason"
            ),
        ]
    )


def _build_unresolved_rows(pending: DataFrame, terms: DataFrame) -> DataFrame:
    defined_urls = terms.selectExpr(
        "valueset_url AS imported", "true AS defined"
    ).distinct()
    reason_sql = """CASE WHEN max(fault) IS NOT NULL THEN max(fault)
        WHEN any(imports AND defined IS NULL) THEN 'undefined_import'
        ELSE 'circular_or_unresolved_import' END"""
    return (
        pending.join(defined_urls, "imported", "left")
        .groupBy("valueset_url")
        .agg(F.lit("unresolved").alias("outcome"), F.expr(reason_sql).alias("reason"))
    )
