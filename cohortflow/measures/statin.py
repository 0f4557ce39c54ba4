"""Statin therapy at discharge after ischemic stroke.

The measure is evaluated per stay. A stay is in the numerator if a statin was prescribed on any day
of the stay. Comfort care and certain discharge dispositions are denominator exclusions; a
documented reason, an allergy or low LDL are denominator exceptions. The three flags are computed
independently, so a "do not give" order sets both the numerator and the exception.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria import demographics, stroke
from cohortflow.criteria.encounters import VISIT
from cohortflow.criteria.history import ONSET
from cohortflow.criteria.requests import AUTHORED, get_requests
from cohortflow.criteria.results import ISSUED, ldl_results
from cohortflow.criteria.stays import (
    HOSPITALIZATION,
    get_stay_lookback_period,
    extend_stays,
)
from cohortflow.functions.concepts import ConceptList
from cohortflow.functions.moments import DAY, MeasurementPeriod, Span
from cohortflow.functions.quantities import value_in_unit
from cohortflow.operators.range_join import RangeLookup, aggregate_within
from cohortflow.operators.relational import join_aggregate, semi_join_cohort
from cohortflow.operators.times import with_interval
from cohortflow.plans.definitions import (
    Evidence,
    Exists,
    Items,
    Measure,
    Value,
    age_at_start,
)
from cohortflow.session import run_concurrently
from cohortflow.sources.charts import ChartSelection
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore
from cohortflow.storage import materialize

LDL_LOOKBACK = 30 * DAY
LDL_THRESHOLD = 70
LDL_UNIT = "mg/dL"


def filter_discharge_orders(
    store: ClinicalStore, prescriptions: DataFrame
) -> DataFrame:
    """Filter to active or completed orders in the community or discharge category."""
    valid_orders = prescriptions.where(
        "intent = 'order' AND status IN ('active', 'completed')"
    )
    categories = ("request-community", "request-discharge")
    return store.with_code(valid_orders, ConceptList("category"), *categories)


def discharge_orders(store: ClinicalStore) -> DataFrame:
    """Return statin discharge orders; `not_given` flags those withheld for a documented reason."""
    statins = filter_discharge_orders(
        store, get_requests(store, "MedicationRequest", "statin")
    )
    flagged_orders = store.terminology.flag(
        statins,
        ConceptList("reason_code"),
        has_reason=("medical-reason", "patient-refusal"),
    )
    not_given = F.expr("do_not_perform IS TRUE AND status = 'completed' AND has_reason")
    return flagged_orders.withColumn("not_given", not_given)


def statin_allergies(store: ClinicalStore) -> DataFrame:
    """Return active, non-refuted statin allergies with `confirmed` and `onset` columns."""
    has_code = store.terminology.has_code
    is_active = F.expr("clinical_status IS NULL") | has_code(
        "clinical_status", "allergy-active"
    )
    not_refuted = has_code(
        "verification_status", "allergy-confirmed", "allergy-unconfirmed"
    )
    allergies = (
        store.retrieve("AllergyIntolerance", "statin-allergen")
        .where(is_active & not_refuted)
        .withColumn("confirmed", has_code("verification_status", "allergy-confirmed"))
    )
    return with_interval(store.with_birth_date(allergies), "onset")


def compute_max_ldl(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Return denominator stays with `ldl_count`, `max_ldl` and `low_ldl`."""
    cohort = _StrokeCohort(store, period)
    return _with_low_ldl(_look_up(cohort.stays, cohort.ldl_around_stay()))


def compute_exclusions(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Return denominator stays with `denominator_exclusion` and its two reason flags."""
    cohort = _StrokeCohort(store, period)
    return _with_exclusion(
        _look_up(cohort.hospitalized(), cohort.comfort_in_hospital())
    )


def compute_exceptions(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Return denominator stays with `denominator_exception` and its three reason flags."""
    cohort = _StrokeCohort(store, period)
    evidence = _look_up(
        cohort.stays, cohort.orders_during_stay(), cohort.ldl_around_stay()
    )
    return _with_exception(evidence, cohort.allergies())


def evaluate_stays(
    store: ClinicalStore, period: MeasurementPeriod, condition: str = "in_denominator"
) -> DataFrame:
    """Return stroke stays matching `condition`, with exclusion, exception and `numerator` flags."""
    cohort = _StrokeCohort(store, period, condition)
    stays, allergies, *lookups = run_concurrently(
        store.spark,
        [
            cohort.hospitalized,
            cohort.allergies,
            cohort.comfort_in_hospital,
            cohort.orders_during_stay,
            cohort.ldl_around_stay,
        ],
    )
    evidence = _with_exclusion(_look_up(stays, *lookups))
    return _with_exception(evidence, allergies).fillna(False, ["numerator"])


class _StrokeCohort:
    """The cohort of stroke stays, which is small and materialized up front.

    All evidence is filtered to the cohort's subjects and date range before it is shuffled.
    """

    def __init__(
        self,
        store: ClinicalStore,
        period: MeasurementPeriod,
        condition: str = "in_denominator",
    ):
        self.store = store
        self.period = period
        stays = stroke.stroke_stays(store, period, "discharge_disposition").where(
            condition
        )
        self.stays = materialize(
            stays.select(
                *IDENTITY_COLUMNS, "visit", "in_denominator", "discharge_disposition"
            )
        )

    def hospitalized(self) -> DataFrame:
        stays = self.store.terminology.flag(
            self.stays,
            "discharge_disposition",
            by_disposition=stroke.EXCLUDING_DISPOSITIONS,
        ).drop("discharge_disposition")
        extended_stays = extend_stays(self.store, stays, self.period)
        return materialize(extended_stays.select(*stays.columns, "hospitalization"))

    def allergies(self) -> DataFrame:
        return statin_allergies(
            self.store.only_subjects(self.stays.select("subject_key"))
        )

    def comfort_in_hospital(self) -> RangeLookup:
        measures = stroke.comfort_measures(self.store, self.period.starting_earlier())
        aggregates = {"by_comfort": (F.bool_or, F.lit(True))}
        return RangeLookup(
            semi_join_cohort(measures, self.stays),
            stroke.OCCURRED,
            HOSPITALIZATION,
            aggregates,
        )

    def orders_during_stay(self) -> RangeLookup:
        date_filter = get_stay_lookback_period(self.period).may_hold("authored_on")
        orders = semi_join_cohort(
            discharge_orders(self.store).where(date_filter), self.stays
        )
        aggregates = {
            "numerator": (F.bool_or, F.lit(True)),
            "by_not_given": (F.bool_or, F.col("not_given")),
        }
        return RangeLookup(orders, AUTHORED.day, VISIT.days, aggregates)

    def ldl_around_stay(self) -> RangeLookup:
        lookback_period = get_stay_lookback_period(self.period).starting_earlier(
            LDL_LOOKBACK // DAY
        )
        ldl_values = (
            ldl_results(self.store)
            .withColumn("amount", value_in_unit("value_quantity", LDL_UNIT))
            .where(lookback_period.may_hold("issued") & F.isnotnull("amount"))
        )
        return RangeLookup(
            semi_join_cohort(ldl_values, self.stays),
            ISSUED,
            Span(VISIT.start.plus(-LDL_LOOKBACK), VISIT.end),
            {"ldl_count": (F.sum, F.lit(1)), "max_ldl": (F.max, F.col("amount"))},
        )


def _look_up(stays: DataFrame, *lookups: RangeLookup) -> DataFrame:
    pruned_stays = stays.drop("discharge_disposition")
    return aggregate_within(pruned_stays, *lookups, identity=["resource_key"])


def _with_low_ldl(stays: DataFrame) -> DataFrame:
    return stays.withColumns(
        {
            "ldl_count": F.expr("coalesce(ldl_count, 0)"),
            "low_ldl": F.expr(f"coalesce(max_ldl < {LDL_THRESHOLD}, false)"),
        }
    )


def _with_exclusion(stays: DataFrame) -> DataFrame:
    is_excluded = F.expr("by_disposition OR by_comfort")
    return stays.fillna(False, ["by_comfort"]).withColumn(
        "denominator_exclusion", is_excluded
    )


def _with_exception(stays: DataFrame, allergies: DataFrame) -> DataFrame:
    first_onset = F.min(ONSET.start.greatest).alias("allergic_since")
    allergy_onsets = allergies.groupBy("subject_key").agg(first_onset)
    reason_flags = {
        "by_not_given": F.expr("coalesce(by_not_given, false)"),
        "by_allergy": F.expr(f"coalesce(allergic_since <= {VISIT.end.lo}, false)"),
        "by_low_ldl": F.col("low_ldl"),
    }
    return (
        join_aggregate(_with_low_ldl(stays), allergy_onsets, ["subject_key"], "left")
        .withColumns(reason_flags)
        .withColumn("denominator_exception", F.expr(" OR ".join(reason_flags)))
    )


def _evaluate_adult_stroke_stays(
    store: ClinicalStore, period: MeasurementPeriod
) -> DataFrame:
    return evaluate_stays(store, period, condition="adult")


def _define_stay_items(name: str, condition: str, title: str) -> Items:
    return Items(
        name,
        _evaluate_adult_stroke_stays,
        where=f"in_denominator AND {condition}",
        title=title,
    )


def _in_initial_population(_: ClinicalStore, period: MeasurementPeriod) -> Column:
    return (age_at_start(period) >= stroke.ADULT_AGE) | F.col("has_adult_stroke")


_INITIAL_POPULATION = Value(
    "initial_population", _in_initial_population, title="Initial Population"
)
POPULATION = (
    Exists("has_adult_stroke", stroke.stroke_stays, where="adult"),
    _INITIAL_POPULATION,
)

MEASURE = Measure(
    "stroke-statin",
    "1.0.0",
    definitions=(
        Exists("has_adult_stroke", _evaluate_adult_stroke_stays),
        _INITIAL_POPULATION,
        _define_stay_items("denominator", "true", "Denominator"),
        _define_stay_items("numerator", "numerator", "Numerator"),
        _define_stay_items(
            "exclusion", "denominator_exclusion", "Denominator Exclusion"
        ),
        _define_stay_items(
            "exception", "denominator_exception", "Denominator Exception"
        ),
        _define_stay_items(
            "low_ldl", "low_ldl", "Encounter with Max LDL less than 70 mg per dL"
        ),
        Items("order", Evidence(discharge_orders), title="Statin at Discharge"),
        Items(
            "not_given",
            Evidence(discharge_orders),
            where="not_given",
            title="Statin Not Given at Discharge",
        ),
        Items("allergy", Evidence(statin_allergies), title="Statin Allergy"),
        *demographics.DEFINITIONS,
    ),
    valuesets=(
        *stroke.VALUESETS,
        *demographics.VALUESETS,
        "statin",
        "statin-allergen",
        "medical-reason",
        "patient-refusal",
        "ldl",
    ),
    selection=ChartSelection(
        resource_types=(
            "Patient",
            "Encounter",
            "Observation",
            "Condition",
            "AllergyIntolerance",
            "Procedure",
            "ServiceRequest",
            "MedicationRequest",
            "Coverage",
        ),
        observation_sets=("ldl",),
        unread=("abatement", "effective", "locations", "recorded_date"),
        json_types=("Encounter", "AllergyIntolerance", "MedicationRequest", "Coverage"),
    ),
    checks={"several_principal_diagnoses": stroke.undecidable_stays},
)
