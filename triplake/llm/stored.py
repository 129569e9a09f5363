"""Intermediate tables and fitted models in the shared work folder."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from triplake.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder every executor reaches, and read it back.

    Cuts the lineage, so a lost executor costs only its own tasks and later
    steps do not repeat the work.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_model(spark: SparkSession, model: PipelineModel, name: str) -> PipelineModel:
    """Save a fitted model to a new folder every executor reaches, and load it back.

    A freshly fitted classifier keeps a training summary that points to the session,
    and so cannot always be sent to tasks; the loaded one has none.
    """
    folder = fresh_folder(spark, name)
    model.save(folder)
    return PipelineModel.load(folder)
