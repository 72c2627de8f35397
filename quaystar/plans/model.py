"""Will a prediction be real-time? A logistic regression over categorical context.

Examples are silver calls (every poll promoted); features are the line, stop,
direction, destination, the hour and weekday of the poll, the prediction lead time
and the line's attributes. Training and scoring are Spark ML stages: categorical
columns are indexed and one-hot encoded, and the model is fitted with distributed
L-BFGS, so nothing is collected to the driver but the coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions.timestamps import seconds_between
from quaystar.operators.load import dimension_keys
from quaystar.plans.silver import lines_state, silver_calls_all
from quaystar.session import work_dir
from quaystar.sources.inputs import read_source

TS = "ResponseTimestamp"
CATEGORICAL = ["LineRef", "StopCode", "DirectionRef", "DestinationName", "hour", "weekday", "RouteType", "LineHidden"]
# Training examples are polls before this wall-clock instant; later polls are scored.
TRAIN_BEFORE = "2026-10-29 00:00:00"


def realtime_examples(silver_calls: DataFrame, lines: DataFrame) -> DataFrame:
    """One example per silver call with its features and label."""
    li = lines.select("LineRef", "RouteType", F.col("LineHidden").cast("string").alias("LineHidden"))
    keyed = dimension_keys(li, "LineRef")  # checks the size before any broadcast
    li = li.join(keyed, "LineRef", "left_semi")
    ex = silver_calls.join(li, "LineRef", "left")
    lead_min = seconds_between(TS, "ExpectedArrivalTime") / 60.0
    return ex.select(
        "id",
        TS,
        F.col("IsRealTime").cast("double").alias("label"),
        "LineRef",
        "StopCode",
        "DirectionRef",
        "DestinationName",
        F.hour(TS).cast("string").alias("hour"),
        F.dayofweek(TS).cast("string").alias("weekday"),
        F.coalesce("RouteType", F.lit("unknown")).alias("RouteType"),
        F.coalesce("LineHidden", F.lit("unknown")).alias("LineHidden"),
        F.least(F.greatest(lead_min, F.lit(-10.0)), F.lit(120.0)).alias("lead_min"),
    )


def realtime_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["lead_min"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[idx, ohe, vec, lr])


def fit_realtime(examples: DataFrame) -> PipelineModel:
    return realtime_pipeline().fit(examples)


def score_realtime(model: PipelineModel, examples: DataFrame) -> DataFrame:
    out = model.transform(examples)
    return out.select("id", vector_to_array("probability")[1].alias("p_realtime"))


def realtime_flag_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on polls before the cut-off and score every later silver call."""
    silver = silver_calls_all(read_source(spark, source_dir, "raw_calls"))
    lines = lines_state(read_source(spark, source_dir, "raw_lines"))
    # The examples feed the indexer pass and every optimiser iteration: write them
    # once to the shared folder rather than recomputing silver each time.
    work_dir(spark)
    ex = realtime_examples(silver, lines).checkpoint(eager=True)
    cut = F.lit(TRAIN_BEFORE).cast("timestamp_ntz")
    train = ex.where(F.col(TS) < cut)
    test = ex.where(F.col(TS) >= cut)
    return score_realtime(fit_realtime(train), test)
