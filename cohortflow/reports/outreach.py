"""Patient outreach and chart review lists derived from the screening measure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.criteria.encounters import VISIT, qualifying_visits
from cohortflow.criteria.results import EFFECTIVE
from cohortflow.functions.moments import MeasurementPeriod
from cohortflow.measures import screening
from cohortflow.operators.relational import join_aggregate
from cohortflow.plans.definitions import Aggregate, Exists
from cohortflow.plans.evaluation import evaluate
from cohortflow.sources.store import ClinicalStore
from cohortflow.storage import materialize

_tests_after_period = screening.any_pap_test.where(
    lambda period: EFFECTIVE.start > period.end
)

_LAST_CONTACT_DEFINITIONS = (
    Aggregate("last_pap", screening.pap_before_end, F.max, EFFECTIVE.end.hi),
    Exists("tested_since", _tests_after_period),
    Aggregate(
        "last_visit",
        qualifying_visits,
        F.max,
        f"struct({VISIT.start.lo} AS start, resource_id)",
    ),
)


def find_care_gaps(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Return eligible, unscreened patients with their latest test and latest visit.

    `tested_since` flags patients tested after the period, who therefore need no reminder.
    """
    results = evaluate(store, (*screening.OUTCOME, *_LAST_CONTACT_DEFINITIONS), period)
    return results.where("screening_outcome = 'gap'").selectExpr(
        "subject_key",
        "IF(last_pap IS NULL, 'no_dated_test', 'overdue') AS gap_kind",
        "timestamp_millis(last_pap) AS last_pap_at",
        "tested_since",
        "last_visit.resource_id AS last_visit_id",
        "timestamp_millis(last_visit.start) AS last_visit_at",
    )


def chart_review_sample(
    store: ClinicalStore, period: MeasurementPeriod, per_stratum: int = 30
) -> DataFrame:
    """Return a weighted denominator sample for manual review, stratified by screening outcome.

    Patients are ranked by the SHA-256 of "<year>:<subject_key>", so an auditor can reproduce the
    sample with any tool. Spark applies the rank limit in each task before the shuffle, which
    avoids moving an entire stratum into a single partition.
    """
    eligible = materialize(
        evaluate(store, screening.OUTCOME, period)
        .where("denominator")
        .selectExpr("subject_key", "screening_outcome AS stratum")
    )
    sampling_hash = F.expr(f"sha2(concat('{period.last_day.year}:', subject_key), 256)")
    draw_rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(sampling_hash)
    )
    sampled = eligible.withColumn("draw_rank", draw_rank).where(
        f"draw_rank <= {per_stratum}"
    )
    stratum_sizes = eligible.groupBy("stratum").agg(F.expr("count(*) AS stratum_size"))
    return join_aggregate(sampled, stratum_sizes, ["stratum"]).selectExpr(
        "subject_key",
        "stratum",
        "draw_rank",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
    )
