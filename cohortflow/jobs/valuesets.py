"""Jobs that convert value-set files to tables, which `read_terminology` also accepts as input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import run_concurrently
from cohortflow.sources.bundles import (
    get_bundle_prefix_and_suffix,
    entry_json_sql,
    explode_resources,
    resource_text,
)
from cohortflow.sources.valuesets import (
    read_valueset_files,
    resolve,
    extract_valueset_terms,
)
from cohortflow.storage import OutputTable, materialize, publish


def load_valuesets(spark: SparkSession, valuesets: str, output: str) -> DataFrame:
    """Merge the codes listed in value-set files into the `codes` table and return it.

    `sets` lists every defined URL, with or without codes, and marks those that need
    `resolve_valuesets` as unresolved. `problems` lists unreadable files and sets without a URL.
    `bundle` holds all resources, in file order, as one flat collection Bundle.
    """
    parsed = materialize(read_valueset_files(spark, valuesets))
    terms = materialize(extract_valueset_terms(parsed))
    key_columns = ["valueset_url", "code_system", "code"]
    codes = (
        terms.where("in_compose AND NOT excludes")
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(
            F.expr("min(display) AS display"),
            F.expr("count(DISTINCT definition.file_path) AS file_count"),
        )
    )
    needs_resolution = """any(imports OR excludes OR fault = 'filter' OR NOT in_force
        OR NOT in_compose AND code IS NOT NULL)"""
    sets = (
        terms.where("valueset_url IS NOT NULL")
        .groupBy("valueset_url")
        .agg(F.expr(f"IF({needs_resolution}, 'unresolved', 'listed') AS outcome"))
    )
    entries = explode_resources(parsed, "file_path").sort("file_path", "position")
    entries_json = entries.selectExpr(
        f"{entry_json_sql(resource_text(), 'full_url')} AS value"
    )
    bundle_table = OutputTable(spark, f"{output}/bundle", "text")
    written, *_ = run_concurrently(
        spark,
        [
            lambda: publish(codes, f"{output}/codes"),
            lambda: publish(sets, f"{output}/sets"),
            lambda: publish(_find_file_problems(parsed, terms), f"{output}/problems"),
            lambda: bundle_table.commit_joined(
                entries_json, "bundle.json", *get_bundle_prefix_and_suffix("collection")
            ),
        ],
    )
    return written


def resolve_valuesets(
    spark: SparkSession, valuesets: str | Sequence[str], output: str
) -> DataFrame:
    """Resolve expansions, imports and exclusions into the `codes` table and return it.

    Empty and unresolved sets also get a row, so measures can distinguish them from undefined sets.
    `sets` has each URL's outcome and, if unresolved, the reason. `problems` lists unusable files.
    """
    parsed = materialize(read_valueset_files(spark, valuesets, verbatim=False))
    terms = extract_valueset_terms(parsed)
    publish(_find_file_problems(parsed, terms), f"{output}/problems")
    codes = publish(resolve(terms.where("in_force")), f"{output}/codes")
    publish(
        codes.select("valueset_url", "outcome", "reason").distinct(), f"{output}/sets"
    )
    return codes


def _find_file_problems(parsed: DataFrame, terms: DataFrame) -> DataFrame:
    unreadable = parsed.where("root_type IS NULL").selectExpr(
        "file_path", "'unreadable'"
    )
    missing_url = terms.where("valueset_url IS NULL").selectExpr(
        "definition.file_path", "'no_url'"
    )
    return unreadable.union(missing_url.distinct()).toDF("file_path", "problem")
