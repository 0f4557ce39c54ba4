"""Export typed tables as FHIR Bundles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.ranking import with_row_index
from cohortflow.operators.relational import union_all
from cohortflow.session import run_concurrently
from cohortflow.sources.bundles import build_bundle_json, entry_json_sql
from cohortflow.sources.resources import RESOURCE_TABLES, resource_json
from cohortflow.sources.store import ClinicalStore
from cohortflow.storage import OutputTable, materialize

PAGE_SIZE = 1000

_SORT_COLUMNS = ["resource_type", "resource_id", "source_table"]
_KEY_COLUMNS = ["subject_key", *_SORT_COLUMNS]


def export_bundles(
    store: ClinicalStore,
    output_path: str,
    page_size: int = PAGE_SIZE,
    compression: str = "gzip",
) -> DataFrame:
    """Write each patient's record as paginated collection Bundles and return one row per page.

    Every page starts with the Patient, followed by resources sorted by type and id. `bundles` has
    one JSON Bundle per line. Resources whose subject has no patient row are written to `orphans`.

    The JSON is many times larger than the tables, so it is compressed by default. Pass
    `compression="none"` for uncompressed files.
    """
    spark = store.spark
    keys = _build_resource_entries(store).select(*_KEY_COLUMNS)
    resource_counts = keys.groupBy("subject_key").count()
    multi_page_subjects = materialize(
        resource_counts.where(f"count > {page_size}").select("subject_key")
    )
    overflow_pages = _assign_overflow_pages(keys, multi_page_subjects, page_size)
    pages = materialize(
        _build_pages(store, multi_page_subjects, overflow_pages), compression="zstd"
    )
    unmatched_subjects = (
        keys.select("subject_key")
        .distinct()
        .join(store.patients, "subject_key", "anti")
    )
    orphans = keys.join(
        materialize(unmatched_subjects), "subject_key", "semi"
    ).distinct()
    bundles_table = OutputTable(spark, f"{output_path}/bundles", "text")
    writes = [
        lambda: bundles_table.commit(
            pages.select("bundle_json"), compression=compression
        ),
        lambda: OutputTable(spark, f"{output_path}/orphans").commit(orphans),
    ]
    run_concurrently(spark, writes)
    return pages


def _build_resource_entries(store: ClinicalStore) -> DataFrame:
    return union_all(
        store.table(table)
        .withColumn("source_table", F.lit(table))
        .selectExpr(*_KEY_COLUMNS, _bundle_entry_sql(table))
        for table in RESOURCE_TABLES
    )


def _bundle_entry_sql(table: str) -> str:
    return f"{entry_json_sql(resource_json(table, 'subject_key'))} AS entry"


def _assign_overflow_pages(
    keys: DataFrame, multi_page_subjects: DataFrame, page_size: int
) -> DataFrame:
    """Assign page numbers to resources beyond the first page, sorting only multi-page subjects."""
    multi_page_keys = keys.join(multi_page_subjects, "subject_key", "semi").distinct()
    indexed = with_row_index(multi_page_keys, "place", "subject_key", _SORT_COLUMNS)
    pages = indexed.selectExpr(*_KEY_COLUMNS, f"int(place div {page_size}) AS page")
    return materialize(pages.where("page > 0"))


def _build_pages(
    store: ClinicalStore, multi_page_subjects: DataFrame, overflow_pages: DataFrame
) -> DataFrame:
    """Build one Bundle per subject and page.

    The Patient is unioned in as an extra row per page, to avoid shuffling whole pages by subject.
    """
    resources = _build_resource_entries(store)
    # The page lookup may require a shuffle, so single-page subjects bypass it.
    single_page_entries = resources.join(multi_page_subjects, "subject_key", "anti")
    multi_page_entries = resources.join(
        multi_page_subjects, "subject_key", "semi"
    ).join(overflow_pages, _KEY_COLUMNS, "left")
    patients = store.patients.selectExpr("subject_key", _bundle_entry_sql("patients"))
    overflow_patients = patients.join(
        overflow_pages.select("subject_key", "page").distinct(), "subject_key"
    )
    entries = union_all(
        [single_page_entries, multi_page_entries, patients, overflow_patients]
    ).fillna(0, ["page"])
    # Repartition first: map-side aggregation would sort and spill all entries with no size savings.
    entries = entries.repartition("subject_key", "page")

    def get_entry_reference(position: int) -> Column:
        item = f"element_at(items, {position})"
        return F.expr(
            f"IF(size(items) > 1, {item}.resource_type || '/' || {item}.resource_id, NULL)"
        )

    # The Patient row has a null resource_type, so it sorts first and shows that the page has one.
    return (
        entries.groupBy("subject_key", "page")
        .agg(
            F.expr(
                f"sort_array(collect_set(struct({', '.join(_SORT_COLUMNS)}, entry))) AS items"
            )
        )
        .where("items[0].resource_type IS NULL")
        .select(
            "subject_key",
            "page",
            F.expr("bigint(size(items)) AS entry_count"),
            get_entry_reference(2).alias("first_entry"),
            get_entry_reference(-1).alias("last_entry"),
            build_bundle_json("collection", "items.entry").alias("bundle_json"),
        )
    )
