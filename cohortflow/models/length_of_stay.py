"""Predict the length of an inpatient stay from features available at admission."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria.diagnoses import principal_reference
from cohortflow.criteria.encounters import ENCOUNTER_TYPE, VISIT
from cohortflow.criteria.stays import MAX_STAY_DAYS, inpatient_stays
from cohortflow.functions.ages import age_in_years
from cohortflow.functions.concepts import Concept
from cohortflow.functions.moments import MeasurementPeriod
from cohortflow.models.training import ModelRun, fit_and_save
from cohortflow.operators.relational import union_all
from cohortflow.operators.times import with_moment
from cohortflow.plans.definitions import BIRTH
from cohortflow.sources.store import IDENTITY_COLUMNS, ClinicalStore
from cohortflow.storage import materialize, publish

_NUM_HASH_FEATURES = 1 << 10
# The loss is quadratic for residuals (in log days) up to this threshold and linear beyond it.
_HUBER_DELTA = 0.25
_IRLS_ITERATIONS = 2


def run_length_of_stay_model(
    store: ClinicalStore, period: MeasurementPeriod, output_path: str
) -> ModelRun:
    """Train on the stays that ended before the period, and score those that end in it.

    The model is fitted on log days with Huber loss. This targets the typical stay, which keeps the
    absolute error low and makes the fit robust to a few very long stays. The metrics report the
    mean absolute error of the model and of a baseline that always predicts the training median.
    """
    stays = materialize(_build_case_mix_features(store, period))
    historical_stays = stays.where("ends_before")
    # One synthetic example with near-zero weight keeps the fit defined without historical stays.
    prior = stays.sparkSession.range(1, numPartitions=1).selectExpr(
        "1 AS length_days",
        "array('age unknown') AS traits",
        "0D AS age",
        "1e-3 AS weight",
    )
    label = F.expr("log1p(greatest(0, length_days))")
    weighted = historical_stays.withColumn("weight", F.lit(1.0))
    train_df = union_all([weighted, prior]).withColumn("label", label)
    stages = [
        HashingTF(
            inputCol="traits", outputCol="has_trait", numFeatures=_NUM_HASH_FEATURES
        ),
        VectorAssembler(inputCols=["has_trait", "age"], outputCol="features"),
        LinearRegression(
            weightCol="weight", regParam=0.01, standardization=False, solver="normal"
        ),
    ]
    pipeline = Pipeline(stages=stages)
    model = fit_and_save(pipeline, _with_huber_weights(pipeline, train_df), output_path)

    predictions = model.transform(stays.where("ends_in_period")).selectExpr(
        "subject_key",
        "resource_id",
        "length_days",
        f"greatest(0, least(expm1(prediction), {MAX_STAY_DAYS})) AS expected_days",
    )
    scores = publish(predictions, f"{output_path}/scores")
    median = F.lit(historical_stays.select(F.median("length_days")).first()[0]).cast(
        "double"
    )
    metrics = scores.select(
        F.expr("count(*) AS stay_count"),
        F.expr("avg(abs(length_days - expected_days)) AS mean_absolute_error"),
        F.avg(F.abs(F.col("length_days") - median)).alias("baseline_error"),
    )
    return ModelRun(scores, publish(metrics, f"{output_path}/metrics"))


def _with_huber_weights(pipeline: Pipeline, examples: DataFrame) -> DataFrame:
    """Reweight examples to approximate Huber loss using iteratively reweighted least squares."""
    factor = F.expr(
        f"{_HUBER_DELTA} / greatest(abs(label - prediction), {_HUBER_DELTA})"
    )
    weighted = examples
    for _ in range(_IRLS_ITERATIONS):
        predictions = pipeline.fit(weighted).transform(examples)
        weighted = predictions.withColumn("weight", F.col("weight") * factor).select(
            examples.columns
        )
    return weighted


def _build_case_mix_features(
    store: ClinicalStore, period: MeasurementPeriod
) -> DataFrame:
    """Build each stay's `age` and `traits` (gender, plus encounter type and diagnosis value sets).

    Age is divided by 100 and bounded with tanh so that an implausible birth date can't dominate.
    """
    history_period = MeasurementPeriod.of_days(date.min, period.last_day)
    type_codings = F.expr(ENCOUNTER_TYPE.codings).alias("type_codings")
    stays = inpatient_stays(store, history_period, type_codings, principal_reference())
    with_diagnosis = store.resolve(
        stays, "principal_reference", store.retrieve("Condition"), "cause", "code"
    )
    patients = store.patients.select("subject_key", "gender", "birth_date")
    diagnosis_codings = f"coalesce({Concept('cause.code').codings}, array())"
    stay_features = materialize(
        with_moment(
            with_diagnosis.join(patients, "subject_key", "left"), "birth", "birth_date"
        ).select(
            *IDENTITY_COLUMNS,
            "gender",
            (age_in_years(BIRTH, VISIT.start).least / 100).alias("age"),
            VISIT.length_days.alias("length_days"),
            (VISIT.end < period.start).alias("ends_before"),
            period.contains(VISIT.end).alias("ends_in_period"),
            F.expr(
                f"struct(concat(type_codings, {diagnosis_codings}) AS coding) AS mix"
            ),
        )
    )
    valuesets = (
        store.terminology.join_sets(stay_features, "mix")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.collect_set("valueset_url").alias("valuesets"))
    )
    demographics = (
        "array(concat('gender ', gender), IF(age IS NULL, 'age unknown', NULL))"
    )
    return stay_features.join(valuesets, list(IDENTITY_COLUMNS), "left").withColumns(
        {
            "traits": F.expr(
                f"array_compact(concat(coalesce(valuesets, array()), {demographics}))"
            ),
            "age": F.expr("coalesce(tanh(age), 0)"),
        }
    )
