"""Inpatient stays, linked to the emergency department (ED) and observation visits before them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria.encounters import VISIT, encounters
from cohortflow.functions.moments import HOUR, MeasurementPeriod, Moment, Span
from cohortflow.operators.asof import look_back, sweep_back
from cohortflow.operators.graphs import find_roots
from cohortflow.operators.relational import (
    join_aggregate,
    semi_join_cohort,
    shared,
    union_all,
)
from cohortflow.sources.store import ClinicalStore
from cohortflow.storage import materialize

MAX_STAY_DAYS = 120
# Maximum gap between the end of one visit and the start of the next that counts as a transfer.
MAX_TRANSFER_GAP = HOUR

HOSPITALIZATION = Span.column("hospitalization")


def is_short_stay_ending_in(period: MeasurementPeriod) -> Column:
    ends_in_period = period.may_hold("visit_period.end") & period.contains(VISIT.end)
    return ends_in_period & (VISIT.length_days <= MAX_STAY_DAYS)


def get_stay_lookback_period(period: MeasurementPeriod) -> MeasurementPeriod:
    """Extend the period back to cover every short stay ending in it, plus the transfer gap.

    Length of stay uses local dates, so three extra days allow for the UTC offsets at both ends.
    """
    return period.starting_earlier(MAX_STAY_DAYS + 3)


def inpatient_stays(
    store: ClinicalStore, period: MeasurementPeriod, *columns: Column | str
) -> DataFrame:
    """Return finished inpatient stays of at most 120 days that end in the period."""
    finished_stays = encounters(store, "inpatient").where("status = 'finished'")
    return store.once(
        finished_stays.where(is_short_stay_ending_in(period)), "visit", *columns
    )


def hospitalizations(
    store: ClinicalStore, period: MeasurementPeriod, *columns: str
) -> DataFrame:
    """Return inpatient stays joined to the finished ED visit they were transferred from.

    `ed_count` is the number of matching visits. With exactly one match, `ed` holds its id, period
    and `columns`, and `hospitalization` starts with that visit. With several, the start is null.
    """
    lookback_filter = get_stay_lookback_period(period).may_hold("visit_period.end")
    stays = look_back(
        _get_stays_and_visits(
            store, period, lookback_filter, "status", *columns, is_ed="ed-visit"
        ),
        "ed",
        keep=F.col("is_stay"),
        anchor=VISIT.start.value,
        event_time=F.when(F.expr("is_ed AND status = 'finished'"), VISIT.end.value),
        event=F.struct("resource_id", "visit", *columns),
        tolerance=MAX_TRANSFER_GAP,
    )
    start_sql = "CASE ed_count WHEN 0 THEN visit.start WHEN 1 THEN ed.visit.start END"
    return stays.withColumns(
        {
            "ed": F.expr("IF(ed_count = 1, ed, NULL)"),
            "hospitalization": F.expr(f"struct({start_sql} AS start, visit.end)"),
        }
    )


def get_extended_inpatient_stays(
    store: ClinicalStore, period: MeasurementPeriod, *columns: str
) -> DataFrame:
    """Return inpatient stays extended as in `extend_stays`, scanning the encounters only once."""
    df = _get_stays_and_visits(
        store, period, _may_extend_stay(period), *columns, **_PRIOR_VISIT_VALUESETS
    )
    df = shared(df)
    stays = df.where("is_stay").drop("is_stay", *_PRIOR_VISIT_VALUESETS)
    return _join_prior_visits(stays, df.where(" OR ".join(_PRIOR_VISIT_VALUESETS)))


def extend_stays(
    store: ClinicalStore, stays: DataFrame, period: MeasurementPeriod
) -> DataFrame:
    """Extend stays back through the latest prior observation stay, then the latest ED visit.

    Adds `observation` and `ed`, each null if there was no such transfer, and the resulting
    `hospitalization`. Visits of any status qualify; ties on end time go to the greatest key.
    `stays` must be short stays ending in the period. It is read three times, so materialize it.
    """
    visits = encounters(store, **_PRIOR_VISIT_VALUESETS).where(_may_extend_stay(period))
    return _join_prior_visits(stays, semi_join_cohort(visits, stays))


_PRIOR_VISIT_VALUESETS = {"is_observation": "observation-services", "is_ed": "ed-visit"}


def _may_extend_stay(period: MeasurementPeriod) -> Column:
    """Build a prefilter for visits that could extend a stay.

    ED visits have no lookback limit, since they may precede an observation stay of any length.
    """
    is_recent = get_stay_lookback_period(period).may_hold("visit_period.end")
    return period.starting_earlier().may_hold("visit_period.end") & (
        is_recent | F.col("is_ed")
    )


def _get_stays_and_visits(
    store: ClinicalStore,
    period: MeasurementPeriod,
    prefilter: Column,
    *columns: str,
    **valuesets: str,
) -> DataFrame:
    """Return inpatient stays, flagged `is_stay`, and the visits in any of the given value sets."""
    flagged = encounters(store, inpatient="inpatient", **valuesets).where(prefilter)
    is_stay = F.expr("inpatient AND status = 'finished'") & is_short_stay_ending_in(
        period
    )
    filtered = flagged.withColumn("is_stay", is_stay).where(
        " OR ".join(["is_stay", *valuesets])
    )
    return store.once(filtered, "visit", "is_stay", *valuesets, *columns)


def _join_prior_visits(stays: DataFrame, visits: DataFrame) -> DataFrame:
    """Join each stay to its prior observation and ED visits.

    Both as-of lookups run on distinct admission times, and the result is joined back once.
    """

    def match_prior_visit(
        df: DataFrame, visit_type: str, filter_sql: str, anchor: Column
    ) -> DataFrame:
        return sweep_back(
            df,
            visit_type,
            keep=F.expr(filter_sql),
            anchor=anchor,
            event_time=F.expr(f"IF(is_{visit_type}, ended, NULL)"),
            event=F.col("last"),
            tolerance=MAX_TRANSFER_GAP,
        ).drop(f"is_{visit_type}", f"{visit_type}_count")

    admissions = stays.withColumn("admitted", VISIT.start.value)
    visit_ends = visits.select(
        "subject_key",
        *_PRIOR_VISIT_VALUESETS,
        VISIT.end.value.alias("ended"),
        F.expr("struct(resource_key, resource_id, visit.start) AS last"),
    )
    events = (
        union_all([admissions.select("subject_key", "admitted"), visit_ends])
        .groupBy("subject_key", "admitted", "ended", *_PRIOR_VISIT_VALUESETS)
        .agg(F.max("last").alias("last"))
    )
    with_observation = match_prior_visit(
        events, "observation", "admitted IS NOT NULL OR is_ed", F.col("admitted")
    )
    ed_anchor = F.when(F.isnull("observation"), F.col("admitted")).otherwise(
        Moment.column("observation.start").value
    )
    prior_visits = (
        match_prior_visit(with_observation, "ed", "admitted IS NOT NULL", ed_anchor)
        .where("observation IS NOT NULL OR ed IS NOT NULL")
        .select("subject_key", "admitted", "observation", "ed")
    )
    span_sql = (
        "struct(coalesce(ed.start, observation.start, visit.start) AS start, visit.end)"
    )
    extended = join_aggregate(
        admissions, prior_visits, ["subject_key", "admitted"], "left"
    )
    return extended.selectExpr(
        *stays.columns, "observation", "ed", f"{span_sql} AS hospitalization"
    )


def link_encounter_episodes(store: ClinicalStore) -> DataFrame:
    """Link each hospital encounter to the first encounter of its episode, following all transfers.

    An encounter's predecessor starts strictly earlier and is the last to end in the hour before it.
    Only encounters with exact start and end times are included.
    """
    hospital_encounters = encounters(
        store, "ed-visit", "observation-services", "inpatient", "nonacute-inpatient"
    )
    intervals = store.once(
        hospital_encounters,
        VISIT.start.value.alias("start"),
        VISIT.end.value.alias("end"),
    )
    with_predecessor = look_back(
        intervals.where("start <= end"),
        "before",
        keep=F.lit(True),
        anchor=F.col("start"),
        event_time=F.col("end"),
        event=F.expr(
            "struct(struct(subject_key, resource_key) AS node, resource_id, start)"
        ),
        # Prevent a zero-length encounter from preceding itself or others with the same start.
        known_from=F.expr("greatest(end, start + 1)"),
        tolerance=MAX_TRANSFER_GAP,
    )
    nodes = materialize(
        with_predecessor.selectExpr(
            "struct(subject_key, resource_key) AS node",
            "resource_id",
            "start",
            "before AS parent",
        )
    )
    roots = find_roots(nodes.where("parent IS NOT NULL"))
    return nodes.join(roots, "node", "left").selectExpr(
        "node.subject_key",
        "resource_id",
        "IF(root IS NULL, resource_id, root.resource_id) AS first_id",
        "timestamp_millis(coalesce(root.start, start)) AS chain_start",
        "coalesce(hops, 0) AS hops",
    )
