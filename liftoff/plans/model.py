"""Success-probability model for launches that have not flown yet.

A logistic regression (Spark ML, trained on the executors) over the rocket
family, launch site, mission type, orbit and launch year of flown launches;
label 1 for status 3, 0 for statuses 4 and 7.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions.metrics import is_in
from liftoff.schema import FLOWN_STATUSES, SUCCESS_STATUSES

CATEGORIES = ("rocket_family", "country_code", "type", "orbit_name")


def launch_features(launch: DataFrame, rocket: DataFrame, location: DataFrame, mission: DataFrame) -> DataFrame:
    """Launch rows with their model inputs (missing categories become 'none')."""
    rows = (
        launch.join(rocket.select("rocket_id", "rocket_family"), "rocket_id", "left")
        .join(location.select("location_id", "country_code"), "location_id", "left")
        .join(mission.select("mission_id", "type", "orbit_name"), "mission_id", "left")
    )
    filled = [F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORIES]
    year = F.coalesce(F.year("launch_time"), F.lit(2000)).cast("double").alias("year")
    return rows.select("launch_id", "launch_name", "status_id", "launch_time", *filled, year)


def pipeline(reg: float = 0.01) -> Pipeline:
    index = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORIES]
    onehot = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORIES],
        outputCols=[f"{c}_v" for c in CATEGORIES],
        handleInvalid="keep",
        dropLast=False,
    )
    assemble = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES] + ["year"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[*index, onehot, assemble, model])


def flown_examples(features: DataFrame) -> DataFrame:
    return features.where(is_in(F.col("status_id"), FLOWN_STATUSES)).withColumn(
        "label", is_in(F.col("status_id"), SUCCESS_STATUSES).cast("double")
    )


def fit(features: DataFrame) -> PipelineModel:
    return pipeline().fit(flown_examples(features))


def score_unflown(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Success probability for every launch whose status is not a flown one."""
    pending = features.where(~is_in(F.col("status_id"), FLOWN_STATUSES))
    return model.transform(pending).select(
        "launch_id",
        "launch_name",
        "status_id",
        "launch_time",
        vector_to_array("probability")[1].alias("success_probability"),
    )
