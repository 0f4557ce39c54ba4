"""Procedures and conditions, whose times may be recorded as the patient's age."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.choices import Choice
from cohortflow.functions.moments import Moment, Span
from cohortflow.operators.times import with_interval, with_moment
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore

PERFORMED = Span.column("performed")
ONSET = Span.column("onset")
ABATEMENT = Span.column("abatement")
PREVALENCE = Span(Moment.at("prevalence.start"), Moment.at("prevalence.end"))


def with_normalized_intervals(
    store: ClinicalStore,
    resources: DataFrame,
    *choices: str,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Deduplicate resources and add an interval per choice element, retaining the `keep` columns."""
    choice_columns = [
        column for choice in choices for column in Choice.of(resources, choice).columns
    ]
    df = store.with_birth_date(store.once(resources, *keep, *choice_columns))
    for choice in choices:
        df = with_interval(df, choice)
    return df


def get_completed_procedures(store: ClinicalStore, *valuesets: str) -> DataFrame:
    """Return completed procedures in any of the value sets, with their interval as `performed`."""
    completed = store.retrieve("Procedure", *valuesets).where("status = 'completed'")
    return with_interval(store.with_birth_date(completed), "performed")


def get_prevalence_periods(store: ClinicalStore) -> DataFrame:
    """Return each condition's onset and abatement timestamps and the last instant it was present.

    A Boolean abatement is placed between the onset and the recorded date. With no abatement the
    end is unknown, which isn't the same as ongoing; `end_state` distinguishes the two.
    `PREVALENCE` is the resulting interval, unbounded on open sides and null if start is after end.
    """
    conditions = with_normalized_intervals(
        store,
        store.retrieve("Condition"),
        "onset",
        "abatement",
        keep=("recorded_date",),
    )
    is_boolean_abatement = Choice.of(conditions, "abatement").form == "boolean"
    before_recorded_date = Moment.column("recorded").plus(-1).earliest
    bounds = with_moment(conditions, "recorded", "recorded_date").select(
        *IDENTITY_COLUMNS,
        *ONSET.timestamps("onset_start", "onset_end"),
        F.when(is_boolean_abatement, ONSET.end.latest)
        .otherwise(ABATEMENT.start.earliest)
        .alias("abatement_start"),
        F.when(is_boolean_abatement, before_recorded_date)
        .otherwise(ABATEMENT.end.latest)
        .alias("abatement_end"),
        "onset",
        "abatement",
    )
    start = ONSET.start.lo
    end = f"coalesce(unix_millis(abatement_end) - 1, {ABATEMENT.end.hi})"
    return bounds.selectExpr(
        "* EXCEPT (onset, abatement)",
        f"IF({start} > {end}, NULL, struct({start} AS start, {end} AS end)) AS prevalence",
        "timestamp_millis(unix_millis(abatement_end) - 1) AS prevalence_end",
        """CASE WHEN abatement_end IS NOT NULL THEN 'known'
            WHEN abatement IS NOT NULL THEN 'unbounded' ELSE 'unknown' END AS end_state""",
    )
