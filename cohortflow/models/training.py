"""Shared model training utilities."""

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from cohortflow.storage import OutputTable


class ModelRun(NamedTuple):
    """A model's published `scores` and its single-row `metrics` table."""

    scores: DataFrame
    metrics: DataFrame


def fit_and_save(
    pipeline: Pipeline, train_df: DataFrame, output_path: str
) -> PipelineModel:
    """Fit the pipeline, save it under `model`, and reload it so scoring uses the saved model."""
    model_path = OutputTable(train_df.sparkSession, f"{output_path}/model").next_folder(
        "model"
    )
    pipeline.fit(train_df).save(model_path)
    return PipelineModel.load(model_path)
