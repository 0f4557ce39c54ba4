"""Test results and vital signs."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria.encounters import VISIT
from cohortflow.criteria.stays import get_stay_lookback_period, inpatient_stays
from cohortflow.functions.choices import Choice
from cohortflow.functions.concepts import Concept, first_coding
from cohortflow.functions.moments import HOUR, MeasurementPeriod, Moment, Span
from cohortflow.operators.range_join import RangeLookup, aggregate_within
from cohortflow.operators.semi_join import TimeBand, semi_join
from cohortflow.operators.times import with_interval, with_moment
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore
from cohortflow.storage import materialize

EFFECTIVE = Span.column("effective")
ISSUED = Moment.column("issued_time")


def with_issued_time(observations: DataFrame) -> DataFrame:
    return with_moment(observations, "issued_time", "issued")


def get_final_results(store: ClinicalStore, *valuesets: str) -> DataFrame:
    """Return final or amended observations in any of the value sets, with or without a value."""
    return store.retrieve("Observation", *valuesets).where(
        "status IN ('final', 'amended')"
    )


def ldl_results(store: ClinicalStore) -> DataFrame:
    return with_issued_time(get_final_results(store, "ldl"))


def get_numeric_results(store: ClinicalStore) -> DataFrame:
    return store.retrieve("Observation").where(
        "status IN ('final', 'amended', 'corrected') AND value_quantity.value IS NOT NULL"
    )


def normalized_observations(store: ClinicalStore) -> DataFrame:
    """Flatten each observation into one row of typed timestamps, codes and values."""
    observations = with_issued_time(
        with_interval(store.retrieve("Observation"), "effective")
    )
    start = EFFECTIVE.start
    value = Choice.of(observations, "value")
    value_text = value.when(
        concept="get(value_concept.coding, 0).code",
        string="value_string",
        boolean="string(value_boolean)",
        integer="string(value_integer)",
    )
    return store.once(
        observations,
        *first_coding("code").fields(),
        *EFFECTIVE.timestamps(),
        F.when(start.earliest.isNotNull(), F.expr(start.offset)).alias(
            "offset_minutes"
        ),
        ISSUED.earliest.alias("issued_at"),
        value.form.alias("value_kind"),
        F.expr("value_quantity.value AS amount"),
        F.expr("value_quantity.unit AS unit"),
        F.expr(value_text).alias("value_text"),
    )


def get_latest_results(
    store: ClinicalStore, valuesets: tuple[str, ...], as_of: Moment
) -> DataFrame:
    """Return the latest numeric result and the result count per subject and value set.

    Results are ordered by end time, and only those ending at or before `as_of` are considered.
    """
    tagged = store.terminology.tag(
        get_numeric_results(store), "code", *valuesets, may_repeat=True
    )
    results_as_of = with_interval(tagged, "effective").where(EFFECTIVE.end <= as_of)
    candidates = results_as_of.select(
        *IDENTITY_COLUMNS,
        "set_name",
        EFFECTIVE.end.latest.alias("end_at"),
        F.expr("value_quantity.value AS amount"),
        F.expr("value_quantity.unit AS unit"),
    )
    return (
        candidates.distinct()
        .groupBy("subject_key", "set_name")
        .agg(
            F.expr("count(*) AS result_count"),
            F.expr(
                "max(struct(end_at, resource_key, resource_id, amount, unit)) AS latest"
            ),
        )
        .select("subject_key", "set_name", "result_count", "latest.*")
    )


def detect_sudden_changes(
    store: ClinicalStore, hours: int = 72, percent: int = 25
) -> DataFrame:
    """Return numeric results that differ by over `percent` from any result in the preceding `hours`.

    Both results must share a coding and a unit and have full-precision timestamps. Prior values
    within the threshold form a contiguous range, so only the minimum and maximum need checking.
    """
    results = with_moment(get_numeric_results(store), "taken", "effective_date_time")
    result_codings = Concept("code").explode(
        results.where("taken.lo = taken.hi"), "coding"
    )
    candidates = materialize(
        store.once(
            result_codings, "coding.*", "value_quantity.*", F.expr("taken.lo AS taken")
        )
    )

    def exceeds_threshold(current: Column, prior: Column) -> Column:
        return (
            F.abs(current["value"] - prior["value"]) * 100
            > F.abs(prior["value"]) * percent
        )

    effective_time = Moment.at("taken")
    sudden_changes = semi_join(
        candidates,
        candidates.select("subject_key", "system", "code", "unit", "value", "taken"),
        exceeds_threshold,
        same=["system", "code", "unit"],
        band=TimeBand(effective_time, effective_time, -hours * HOUR, -1),
        decided_by="value",
    )
    output_columns = (
        effective_time.earliest.alias("taken_at"),
        F.col("value").alias("amount"),
        "unit",
    )
    return sudden_changes.select(*IDENTITY_COLUMNS, *output_columns).distinct()


def summarize_stay_observations(
    store: ClinicalStore, period: MeasurementPeriod
) -> DataFrame:
    """Return each inpatient stay with the count, earliest start and latest end of its observations."""
    aggregates = {
        "observation_count": (F.sum, F.lit(1)),
        "first_at": (F.min, EFFECTIVE.start.earliest),
        "last_at": (F.max, EFFECTIVE.end.latest),
    }
    start_columns = (
        "effective_date_time",
        "effective_period.start",
        "effective_instant",
    )
    prefilter = reduce(
        operator.or_, map(get_stay_lookback_period(period).may_hold, start_columns)
    )
    observations = with_interval(
        store.retrieve("Observation").where(prefilter), "effective"
    )
    stays = materialize(inpatient_stays(store, period))
    lookup = RangeLookup(observations, EFFECTIVE, VISIT, aggregates)
    stay_summaries = aggregate_within(stays, lookup, identity=["resource_key"])
    return stay_summaries.fillna(0, ["observation_count"])
