"""Predict at the start of a year which eligible patients will have a screening gap at year end."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria.results import EFFECTIVE
from cohortflow.functions.moments import DAY, MeasurementPeriod
from cohortflow.measures import screening
from cohortflow.models.training import ModelRun, fit_and_save
from cohortflow.operators.relational import union_all
from cohortflow.plans.definitions import Aggregate, Value, age_at_start
from cohortflow.plans.evaluation import evaluate_periods
from cohortflow.sources.store import ClinicalStore
from cohortflow.storage import materialize, publish

_RECENCY_YEARS = 4
_JOIN_KEYS = ["subject_key", "period_start"]


def _test_recency_score(_: ClinicalStore, period: MeasurementPeriod) -> Column:
    """Return a score that decays smoothly from 1 (tested at period start) to 0 (no test)."""
    years_since_test = f"({period.start.lo} - last_test) / {365 * DAY}"
    return F.expr(f"coalesce(1 - tanh({years_since_test} / {_RECENCY_YEARS}), 0)")


_HISTORY_DEFINITIONS = (
    *screening.NUMERATOR,
    Aggregate("last_test", screening.pap_before_end, F.max, EFFECTIVE.end.hi),
)
PREDICTORS = (
    Value("already_covered", "double(numerator)"),
    Value("never_tested", "double(pap_count = 0)"),
    Value("no_dated_test", "double(last_test IS NULL)"),
    Value("test_recency", _test_recency_score),
    Value("age", lambda _, period: age_at_start(period).least),
)


def run_gap_model(store: ClinicalStore, year: int, output_path: str) -> ModelRun:
    """Train on the previous year, score this year's cohort, and report the ROC AUC.

    A year's cohort is its eligible patients without an exclusion. Predictors are computed from a
    snapshot of the store as of the start of that year to prevent target leakage.
    """
    examples = materialize(_build_examples(store, [year - 1, year]))
    feature_cols = [predictor.name for predictor in PREDICTORS]
    # One synthetic example per class with near-zero weight keeps the fit defined on any cohort.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS is_gap", "1e-3 AS weight"
    )
    historical = examples.where(f"year(period_start) < {year}").withColumn(
        "weight", F.lit(1.0)
    )
    train_df = (
        union_all([historical, prior])
        .fillna(0, feature_cols)
        .withColumn("label", F.expr("int(is_gap)"))
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.01, maxIter=15, tol=1e-4),
    ]
    model = fit_and_save(Pipeline(stages=stages), train_df, output_path)

    predictions = model.transform(
        examples.where(f"year(period_start) = {year}").fillna(0, feature_cols)
    )
    probability = vector_to_array("probability")[1].alias("gap_probability")
    scores = publish(
        predictions.select("subject_key", "is_gap", probability),
        f"{output_path}/scores",
    )
    return ModelRun(scores, publish(_compute_metrics(scores), f"{output_path}/metrics"))


def _build_examples(store: ClinicalStore, years: list[int]) -> DataFrame:
    periods = [MeasurementPeriod.of_year(year) for year in years]
    cohorts = (
        evaluate_periods(store, screening.OUTCOME, periods)
        .where("screening_outcome IN ('screened', 'gap')")
        .selectExpr(*_JOIN_KEYS, "NOT numerator AS is_gap")
    )
    features = union_all(
        evaluate_periods(
            store.stored_before(period.start),
            (*_HISTORY_DEFINITIONS, *PREDICTORS),
            [period],
        )
        for period in periods
    )
    return cohorts.join(
        features.select(*_JOIN_KEYS, *(predictor.name for predictor in PREDICTORS)),
        _JOIN_KEYS,
    )


def _compute_metrics(scores: DataFrame) -> DataFrame:
    """Return the class counts and the ROC AUC, which is null if either class is empty."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="gap_probability")
    auc = evaluator.evaluate(scores.withColumn("label", F.expr("double(is_gap)")))
    counts = scores.selectExpr(
        "count_if(is_gap) AS gap_count", "count_if(NOT is_gap) AS met_count"
    )
    return counts.withColumn(
        "area_under_roc", F.when(F.least(*counts.columns) > 0, auc)
    )
