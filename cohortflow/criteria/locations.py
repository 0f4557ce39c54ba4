"""Encounter locations, ICU stays and the facility hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria.encounters import VISIT
from cohortflow.criteria.stays import (
    HOSPITALIZATION,
    get_extended_inpatient_stays,
    hospitalizations,
)
from cohortflow.functions.moments import (
    MeasurementPeriod,
    Span,
    day_of_or_day_after,
    through_next_day,
)
from cohortflow.functions.references import extract_reference_id
from cohortflow.operators.graphs import find_roots
from cohortflow.operators.times import with_period
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore

LOCATION_PERIOD = Span.column("at_location")
ICU_PERIOD = Span.column("in_icu")


def get_hospitalization_locations(
    store: ClinicalStore, period: MeasurementPeriod
) -> DataFrame:
    """Return one row per location entry of each hospitalization, with ED entries positioned first.

    A stay with no entries, or with multiple ED visits, yields one row with a null `position`.
    """
    ed_entries_sql = "coalesce(ed.locations, array())"
    entries_sql = f"IF(ed_count > 1, NULL, concat({ed_entries_sql}, coalesce(locations, array())))"
    entries = hospitalizations(store, period, "locations").selectExpr(
        *IDENTITY_COLUMNS,
        f"array_size({ed_entries_sql}) AS ed_entry_count",
        f"posexplode_outer({entries_sql}) AS (position, entry)",
    )
    return with_period(entries, "at_location", "entry.period").select(
        *IDENTITY_COLUMNS,
        "position",
        F.expr("position < ed_entry_count AS from_ed"),
        extract_reference_id("entry.reference").alias("location_id"),
        *LOCATION_PERIOD.timestamps(),
    )


def get_arrival_locations(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Return each hospitalization's earliest location. Entries with no valid start sort first."""
    return (
        get_hospitalization_locations(store, period)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.expr("count(position) AS location_count"),
            F.expr(
                "min(struct(start_at AS arrival_at, position, location_id)) AS first"
            ),
        )
        .select(
            *IDENTITY_COLUMNS, "location_count", "first.arrival_at", "first.location_id"
        )
    )


def get_first_icu_stays(store: ClinicalStore, *encounter_valuesets: str) -> DataFrame:
    """Return the earliest ICU entry within each encounter's period, omitting encounters with none."""
    entries = explode_locations(store.retrieve("Encounter", *encounter_valuesets))
    locations = store.targets("Location", intensive="icu")
    resolved = store.resolve(entries, "entry.reference", locations, "unit", "intensive")
    icu_entries = with_period(
        resolved.where("unit.intensive"), "in_icu", "entry.period"
    )
    entries_in_visit = with_period(icu_entries, "visit", "visit_period").where(
        VISIT.contains(ICU_PERIOD)
    )
    entry = F.expr(
        "struct(in_icu.start.lo, position, unit.resource_id AS location_id, in_icu)"
    )
    return (
        store.once(entries_in_visit, entry.alias("entry"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.expr("min(entry) AS first"), F.expr("count(*) AS icu_entry_count"))
        .select(
            *IDENTITY_COLUMNS, "first.location_id", "first.in_icu", "icu_entry_count"
        )
    )


def get_admission_day_windows(
    store: ClinicalStore, period: MeasurementPeriod
) -> DataFrame:
    """Return the timely-care windows, which run through the day after admission or ICU entry."""
    icu_stays = get_first_icu_stays(store, "inpatient").select(
        "subject_key", "resource_key", "in_icu"
    )
    stays = get_extended_inpatient_stays(store, period).join(
        icu_stays, ["subject_key", "resource_key"], "left"
    )
    admission_window = through_next_day(HOSPITALIZATION.start, VISIT.start)
    return stays.select(
        *IDENTITY_COLUMNS,
        *admission_window.timestamps("window_start", "admission_window_end"),
        through_next_day(HOSPITALIZATION.start, ICU_PERIOD.start).end.latest.alias(
            "icu_window_end"
        ),
        day_of_or_day_after(VISIT.start).start.earliest.alias("day_window_start"),
    )


def resolve_facility_hierarchy(store: ClinicalStore) -> DataFrame:
    """Return each Location with its root `facility_id` and the number of `hops` to that root.

    Both are null if an ancestor is missing or the path contains a cycle.
    """
    locations = store.retrieve("Location")
    scope_columns = ["subject_key"] if "subject_key" in locations.columns else []
    nodes = locations.withColumn("node", F.struct(*scope_columns, "resource_id"))
    parent = F.struct(
        *scope_columns, extract_reference_id("parent_reference").alias("resource_id")
    )
    edges = nodes.where(
        "parent_reference IS NOT NULL AND resource_id IS NOT NULL"
    ).select("node", F.struct(parent.alias("node")).alias("parent"))
    roots = nodes.where(
        "parent_reference IS NULL AND resource_id IS NOT NULL"
    ).selectExpr("node AS top", "resource_id AS facility_id")
    return (
        nodes.join(find_roots(edges), "node", "left")
        .withColumn("top", F.expr("coalesce(root.node, node)"))
        .join(roots, "top", "left")
        .withColumn("hops", F.expr("IF(facility_id IS NULL, NULL, coalesce(hops, 0))"))
        .drop("node", "top", "root")
    )


def get_encounter_facilities(
    store: ClinicalStore, *encounter_valuesets: str
) -> DataFrame:
    """Return each encounter's first resolvable Location and its root facility."""
    entries = explode_locations(store.retrieve("Encounter", *encounter_valuesets))
    resolved = store.resolve(
        entries,
        "entry.reference",
        resolve_facility_hierarchy(store),
        "place",
        "facility_id",
        "hops",
    )
    first_location = F.expr("min_by(place, IF(place IS NULL, NULL, position)) AS place")
    return (
        resolved.groupBy(*IDENTITY_COLUMNS)
        .agg(first_location)
        .selectExpr(
            *IDENTITY_COLUMNS,
            "place.resource_id AS location_id",
            "place.facility_id",
            "place.hops",
        )
    )


def explode_locations(encounters: DataFrame) -> DataFrame:
    """Explode locations into `position` and `entry`, both null for an encounter with none."""
    return encounters.selectExpr(
        "*", "posexplode_outer(locations) AS (position, entry)"
    )
