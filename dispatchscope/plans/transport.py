"""Will a medical call need a patient transport?

One example per medical call (call type trimmed and compared without case to
``medical aid``): the label is whether any of its rows has a strictly parsed
transport time; the features are the call's type text, original and final
priority, hour and weekday of receipt, neighborhood and battalion, all
categorical. A Spark MLlib pipeline (string indexing with an unknown bucket,
one-hot encoding, logistic regression) is trained on every call before the
last call year and evaluated on the held-out last year, as it would be used:
trained on the past, applied to new calls.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.operators.typing import call_year_of, time_of
from dispatchscope.sources.tables import read_calls

CATEGORICAL = ["call_type", "original_priority", "final_priority", "hour", "weekday", "neighborhood", "battalion"]


def medical_call_examples(calls: DataFrame) -> DataFrame:
    """One row per medical call: label, call year and categorical features (as text)."""
    medical = calls.filter(F.lower(F.trim("call_type")) == "medical aid")
    received = time_of(calls, "received_dttm")
    first = F.struct(
        received.isNull().alias("unknown"),  # a row without a readable time comes last
        received.alias("t"),
        F.col("call_type"), F.col("original_priority"), F.col("final_priority").cast("string").alias("final_priority"),
        F.col("neighborhood"), F.col("battalion"),
    )
    per_call = medical.groupBy("call_number").agg(
        F.min(first).alias("f"),
        F.max(time_of(calls, "transport_dttm").isNotNull().cast("int")).alias("label"),
        F.min(call_year_of(calls)).alias("call_year"),
    )
    return per_call.filter(F.col("call_year").isNotNull()).select(
        "call_number",
        "call_year",
        F.col("label").cast("double").alias("label"),
        F.col("f.call_type").alias("call_type"),
        F.col("f.original_priority").alias("original_priority"),
        F.col("f.final_priority").alias("final_priority"),
        F.hour("f.t").cast("string").alias("hour"),
        (F.weekday("f.t") + 1).cast("string").alias("weekday"),
        F.col("f.neighborhood").alias("neighborhood"),
        F.col("f.battalion").alias("battalion"),
    )


def feature_pipeline() -> Pipeline:
    """Categorical features: string indexing with a bucket for unseen values, one-hot encoding."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    return Pipeline(stages=[*indexers, encoder, assembler])


def _classifier(reg_param: float) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)


def _fillna(df: DataFrame) -> DataFrame:
    return df.fillna("(none)", subset=CATEGORICAL)


def _log_loss(predictions: DataFrame) -> float:
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-12)), F.lit(1 - 1e-12))
    y = F.col("label")
    return predictions.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]


def choose_reg_param(train: DataFrame, last_train_year: int, grid=(0.001, 0.01, 0.1, 1.0)) -> float:
    """Pick the regularization with the lowest log loss on the last training
    year, fitted on the years before it (a time-ordered validation split).
    ``train`` already holds the feature vectors."""
    fit_part = train.filter(F.col("call_year") < last_train_year)
    check_part = train.filter(F.col("call_year") >= last_train_year)
    if fit_part.isEmpty() or check_part.isEmpty():
        return grid[len(grid) // 2]
    scores = {reg: _log_loss(_classifier(reg).fit(fit_part).transform(check_part)) for reg in grid}
    return min(scores, key=scores.get)


def transport_need_predictions(calls: DataFrame) -> DataFrame:
    """Held-out predictions: for each medical call of the last call year, the
    predicted probability of a transport, the 0/1 prediction and the outcome.

    Features are fitted on the earlier years only; the classifier is trained
    on all earlier years, with its regularization chosen on the year before
    the held-out one.
    """
    examples = _fillna(medical_call_examples(calls))
    last_year = examples.select(F.max("call_year")).first()[0]
    train = examples.filter(F.col("call_year") < last_year)
    test = examples.filter(F.col("call_year") >= last_year)
    features = feature_pipeline().fit(train)
    train_x = features.transform(train).select("call_number", "call_year", "label", "features")
    # Cached for the fits only; scoring the held-out year does not read it.
    train_x.persist()
    try:
        reg = choose_reg_param(train_x, last_year - 1)
        model = _classifier(reg).fit(train_x)
    finally:
        train_x.unpersist()
    scored = model.transform(features.transform(test))
    return scored.select(
        "call_number",
        "call_year",
        vector_to_array("probability")[1].alias("p_transport"),
        F.col("prediction").cast("int").alias("predicted"),
        F.col("label").cast("int").alias("transported"),
    )


def run_transport_need_model(spark: SparkSession, root: str) -> DataFrame:
    return transport_need_predictions(read_calls(spark, root))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Held-out size, base rate, accuracy, majority-class accuracy, log loss and AUC."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_transport", labelCol="transported").evaluate(
        predictions.withColumn("transported", F.col("transported").cast("double"))
    )
    p = F.least(F.greatest(F.col("p_transport"), F.lit(1e-12)), F.lit(1 - 1e-12))
    y = F.col("transported")
    out = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("base_rate"),
        F.avg((F.col("predicted") == y).cast("double")).alias("accuracy"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    )
    return out.withColumn("majority_accuracy", F.greatest(F.col("base_rate"), 1 - F.col("base_rate"))).withColumn(
        "auc", F.lit(auc)
    )
