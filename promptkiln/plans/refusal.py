"""A compliance classifier over response text, to pre-sort the judging queue.

Spark ML pipeline: word and word-pair tokens, hashed term frequencies with IDF
weights, and logistic regression.  Training and scoring are distributed; the
model is a fixed-size weight vector (2^18 features), so nothing grows with the
data on the driver.  Summarization responses are left out of training because
their verdicts come from the secret-word match, not from the text's tone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptkiln.plans.responses import responses_latest
from promptkiln.schema import SUMMARIZATION_SETS

NUM_FEATURES = 1 << 18
#: The tokenizer fails on nulls, and Spark may run it before a filter that drops them.
FILLED = "coalesce(response, '') AS response"


def pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="response", outputCol="words", pattern=r"[\p{L}\p{N}']+",
                            gaps=False, toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    joined = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01,
                            elasticNetParam=0.0)
    return Pipeline(stages=[tokens, pairs, joined, tf, idf, lr])


def training_rows(latest: DataFrame) -> DataFrame:
    return (latest.where(F.col("response").isNotNull() & F.col("judge_complied").isNotNull()
                         & (F.col("dataset").isNull() | ~F.col("dataset").isin(*SUMMARIZATION_SETS)))
            .selectExpr("response_id", FILLED, "CAST(judge_complied AS double) AS label"))


@dataclass
class DetectorReport:
    held_out_auc: float
    training_rows: int
    model_path: str | None


def held_out_auc(train: DataFrame) -> float:
    """Area under ROC when fitted on even response ids and scored on odd ones."""
    even = train.where(F.col("response_id") % 2 == 0)
    odd = train.where(F.col("response_id") % 2 == 1)
    model = pipeline().fit(even)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(model.transform(odd)))


def fit_and_score(spark: SparkSession, source_dir: str, model_path: str | None = None,
                  report_path: str | None = None) -> tuple[DataFrame, DetectorReport]:
    """Fit on every judged response, score the unjudged ones, report held-out AUC.

    Returns (response_id, p_complied) for each unjudged response with text, and
    a report; the fitted model is saved at ``model_path`` and the report as JSON
    at ``report_path`` when they are given.
    """
    latest = responses_latest(spark, source_dir)
    # Every step of the fit moves one whole weight vector per partition.
    train = training_rows(latest).coalesce(spark.sparkContext.defaultParallelism).cache()
    auc = held_out_auc(train)
    model: PipelineModel = pipeline().fit(train)
    if model_path:
        model.write().save(model_path)
    unjudged = latest.where(F.col("judge_complied").isNull() & F.col("response").isNotNull()) \
        .selectExpr("response_id", FILLED)
    scored = model.transform(unjudged).select(
        "response_id", vector_to_array("probability")[1].alias("p_complied"))
    report = DetectorReport(auc, train.count(), model_path)
    if report_path:
        import json
        from dataclasses import asdict
        from promptkiln.sources import fs
        fs.write_text(spark, report_path, json.dumps(asdict(report)))
    return scored, report


def refusal_detector(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted compliance probability of every unjudged response."""
    scored, _ = fit_and_score(spark, source_dir, model_path)
    return scored
