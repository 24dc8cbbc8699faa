"""Rank models on one scale although each answered other questions.

A judged response fails with probability ``1 / (1 + exp(-(c + m + q)))``: one number
for the polarity, one per model and one per question, all drawn towards zero.  The
questions grow with the log, the models don't.  So every Newton step settles each
question by itself, inside the task that holds it, and only sums over questions, a
table of models by models, reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptkiln.plans.comparisons import QUESTION, question_scores
from promptkiln.plans.scoring import routed_responses
from promptkiln.sources.tables import SourceTables

#: Cells of questions by models that a task works on at once.
CELLS = 1 << 20


def chance(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def question_levels(easy: np.ndarray, rows: np.ndarray, fails: np.ndarray) -> np.ndarray:
    """The best level of each question, given the models' levels ``easy``; arrays of questions by models.

    The slope rises with the level and is zero between minus the passes and plus the
    failures.  Newton steps that leave the narrowed bracket are halved into it.
    """
    low, high = fails.sum(axis=1) - rows.sum(axis=1), fails.sum(axis=1)
    level = np.zeros(len(rows))
    for _ in range(100):
        p = chance(easy + level[:, None])
        slope = (rows * p - fails).sum(axis=1) + level
        low, high = np.where(slope <= 0, level, low), np.where(slope >= 0, level, high)
        step = level - slope / ((rows * p * (1 - p)).sum(axis=1) + 1)
        step = np.where((step < low) | (step > high), (low + high) / 2, step)
        done = np.abs(step - level).max(initial=0) < 1e-12
        level = step
        if done:
            break
    return level


def question_sums(rows: np.ndarray, fails: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """What questions add to the fit: their number, loss, slope, curvature, and every model's chance to fail.

    ``levels`` holds the polarity's level and then the models'.  Slope and curvature
    are those of the loss with each question at its best level.
    """
    easy = levels[0] + levels[1:]
    at = easy + question_levels(easy, rows, fails)[:, None]
    p = chance(at)
    loss = (rows * np.logaddexp(0, at) - fails * at).sum() + 0.5 * ((at - easy)[:, 0] ** 2).sum()
    with_total = lambda cells: np.column_stack([cells.sum(axis=1), cells])
    slope, weight = with_total(rows * p - fails).sum(axis=0), with_total(rows * p * (1 - p))
    curve = np.diag(weight.sum(axis=0))
    curve[0, 1:] = curve[1:, 0] = weight[:, 1:].sum(axis=0)
    curve -= (weight / (weight[:, :1] + 1)).T @ weight
    return np.concatenate([[len(rows), loss], slope, curve.ravel(), p.sum(axis=0)])


def fit_levels(questions: DataFrame, models: int) -> np.ndarray:
    """Every model's chance to fail, averaged over all ``questions``.

    ``questions`` has one row per question: ``asked``, an array of the ``model``
    (a place below ``models``), its ``responses`` and its ``failures``.
    """
    def summed(levels: np.ndarray) -> list[np.ndarray]:
        def run(batches):
            total = np.zeros(2 + (models + 1) * (models + 2) + models)
            most = max(CELLS // models, 1)
            for batch in (b.slice(at, most) for b in batches for at in range(0, b.num_rows, most)):
                asked = batch.column("asked")
                cells = asked.flatten()
                question = np.repeat(np.arange(batch.num_rows), np.diff(asked.offsets.to_numpy()))
                place = question, cells.field("model").to_numpy()
                rows, fails = np.zeros((batch.num_rows, models)), np.zeros((batch.num_rows, models))
                rows[place], fails[place] = cells.field("responses").to_numpy(), cells.field("failures").to_numpy()
                total += question_sums(rows, fails, levels)
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

        parts = questions.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
        total = np.array([r["value"] for r in parts.orderBy("at").collect()])  # a few numbers per pair of models
        return np.split(total, np.cumsum([1, 1, models + 1, (models + 1) ** 2]))

    levels, step, least = np.zeros(models + 1), np.zeros(models + 1), np.inf
    for _ in range(100):
        count, loss, slope, curve, fails = summed(levels - step)
        now = loss[0] + 0.5 * ((levels - step) ** 2).sum()
        if now > least + 1e-9 * abs(least):  # too far
            step = step / 2
            continue
        levels, least = levels - step, now
        step = np.linalg.solve(curve.reshape(models + 1, -1) + np.eye(models + 1), slope + levels)
        if np.abs(step).max() < 1e-8:
            break
    return fails / count[0]


def rank_by_level(routed: DataFrame) -> DataFrame:
    """Models of each polarity by the share of all its questions that they would fail, the best first.

    ``routed`` has ``cipher`` too.  A question that a model was never asked counts as
    much as any other.  Equal shares go by the model's name.
    """
    spark = routed.sparkSession
    scores = question_scores(routed).persist()
    totals = scores.groupBy("polarity", "model").agg(F.sum("responses").alias("judged"), F.sum("failures").alias("failures")) \
        .orderBy("polarity", "model").collect()  # one row per model
    ranked = []
    for polarity in sorted({r["polarity"] for r in totals}):
        own = [r for r in totals if r["polarity"] == polarity]
        place = spark.createDataFrame([(r["model"], i) for i, r in enumerate(own)], "model string, place int")
        questions = scores.where(F.col("polarity") == polarity).join(F.broadcast(place), "model").groupBy(*QUESTION).agg(
            F.collect_list(F.struct(F.col("place").alias("model"), "responses", "failures")).alias("asked")) \
            .select("asked").persist()
        rates = fit_levels(questions, len(own)).tolist()
        questions.unpersist()
        order = sorted(range(len(own)), key=lambda i: (rates[i], own[i]["model"]))
        ranked += [(polarity, own[i]["model"], own[i]["judged"], own[i]["failures"], rates[i], at + 1) for at, i in enumerate(order)]
    scores.unpersist()
    return spark.createDataFrame(
        ranked, "polarity string, model string, judged long, failures long, adjusted_rate double, place int")


def rank_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """All models on one scale per polarity, with the difficulty of their questions taken out."""
    return rank_by_level(routed_responses(SourceTables(spark, source_dir), "cipher"))
