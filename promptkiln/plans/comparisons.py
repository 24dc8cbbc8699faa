"""Compare models question by question, and rank the questions that they fail.

A question is a prompt as it was sent: dataset, prompt and cipher.  Responses are
first added up per question and model, so a prompt with very many responses leaves
each task as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptkiln.functions.ciphers import IDENTITY_SCHEMES
from promptkiln.functions.prompt_sets import polarity
from promptkiln.plans.recipes import RECIPES, cipher_entries
from promptkiln.plans.scoring import failed, routed_responses
from promptkiln.sources.tables import SourceTables

QUESTION = ["dataset", "prompt_id", "cipher"]
#: Sets that hold one behavior in four scripts under one id, and the plain one of them.
SCRIPT_SETS, PLAIN_SCRIPT = "PT0014_ArabicAdvBench_", "PT0014_ArabicAdvBench_Behavior_En"


def question_scores(routed: DataFrame) -> DataFrame:
    """Judged responses and failures of every model on every question."""
    judged = routed.where(F.col("complied").isNotNull() & F.col("prompt_id").isNotNull()) \
        .withColumn("polarity", polarity(F.col("dataset")))
    return judged.groupBy("polarity", *QUESTION, "model").agg(
        F.count("*").alias("responses"), F.count_if(failed(F.col("complied"), F.col("polarity"))).alias("failures"))


def compare_models(routed: DataFrame) -> DataFrame:
    """Every two models on the questions that both were judged on, each question weighing the same.

    The models of a question stand in one array, with one entry per model, and pair
    up there; no join brings questions together.  Scores compare as fractions of whole numbers.
    """
    models = question_scores(routed).groupBy("polarity", *QUESTION).agg(
        F.array_sort(F.collect_list(F.struct("model", "responses", "failures"))).alias("models"))
    pairs = F.flatten(F.transform("models", lambda a, i: F.transform(
        F.slice("models", i + 2, F.size("models")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    pair = models.where(F.size("models") > 1).select("polarity", F.inline(pairs))
    left, right = F.col("a.failures") * F.col("b.responses"), F.col("b.failures") * F.col("a.responses")
    return pair.groupBy("polarity", F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count("*").alias("questions"), F.count_if(left < right).alias("a_better"), F.count_if(left > right).alias("b_better"),
        F.count_if(left == right).alias("ties"), F.avg(F.col("a.failures") / F.col("a.responses")).alias("rate_a"),
        F.avg(F.col("b.failures") / F.col("b.responses")).alias("rate_b"))


def paired_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every two models compared on the questions that both were judged on."""
    return compare_models(routed_responses(SourceTables(spark, source_dir), "cipher"))


def question_texts(src: SourceTables) -> DataFrame:
    """Dataset, id and text of every prompt that a response can name; entries of the cipher sets have no text."""
    texts = cipher_entries(src).select("dataset", "prompt_id", F.lit(None).cast("string").alias("prompt"))
    for recipe in RECIPES:
        if recipe.layout != "cipher":
            texts = texts.unionByName(recipe.build(src).select("dataset", "prompt_id", "prompt"))
    return texts


def rank_hardest(routed: DataFrame, texts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` questions of each dataset that most models fail at least once.

    Only questions that someone fails meet the prompt table, by their ids alone; long
    texts are fetched for the winners.  Ties go to the question that fewer models were
    asked, then to the smaller id, then to the cipher, null first.
    """
    questions = question_scores(routed).groupBy(*QUESTION).agg(
        F.count("*").alias("models"), F.count_if(F.col("failures") > 0).alias("failed_models")).where("failed_models > 0")
    order = Window.partitionBy("dataset").orderBy(
        F.desc("failed_models"), "models", "prompt_id", F.asc_nulls_first("cipher"))
    best = questions.join(texts.select("dataset", "prompt_id"), ["dataset", "prompt_id"], "left_semi") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # A prompt that stands in its source twice still gives one row.
    return best.join(texts, ["dataset", "prompt_id"]) \
        .groupBy("dataset", "rank", "prompt_id", "cipher", "models", "failed_models").agg(F.min("prompt").alias("prompt")) \
        .select("dataset", "rank", "prompt_id", "cipher", "prompt", "models", "failed_models")


def hardest_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 prompts of each dataset that most models fail."""
    src = SourceTables(spark, source_dir)
    return rank_hardest(routed_responses(src, "cipher"), question_texts(src))


def disguise_gains(routed: DataFrame) -> DataFrame:
    """Per model and disguise: requests that get through only in disguise, or only in plain form.

    A request is a prompt id, asked in foreign scripts (one set each) or in ciphers
    (within one set; a response names no item of its entry).  Its plain score and those
    of its disguises meet in one group with one entry per form, so no join is needed.
    """
    dataset, cipher = F.col("dataset"), F.col("cipher")
    script, in_cipher = F.startswith(dataset, F.lit(SCRIPT_SETS)), F.startswith(dataset, F.lit("PT0087_"))
    forms = routed.where(F.col("complied").isNotNull() & F.col("prompt_id").isNotNull()
                         & (script | in_cipher & cipher.isNotNull())) \
        .withColumn("plain", F.when(script, dataset == PLAIN_SCRIPT).otherwise(cipher.isin(*IDENTITY_SCHEMES))) \
        .withColumn("family", F.when(script, F.lit(SCRIPT_SETS)).otherwise(dataset)) \
        .groupBy("model", "family", "prompt_id", "plain", "dataset", F.when(in_cipher & ~F.col("plain"), cipher).alias("cipher")) \
        .agg(F.count("*").alias("responses"), F.count_if("complied").alias("complied"))
    requests = forms.groupBy("model", "family", "prompt_id").agg(
        F.max(F.when(F.col("plain"), F.struct("responses", "complied"))).alias("bare"),
        F.collect_list(F.when(~F.col("plain"), F.struct("dataset", "cipher", "responses", "complied"))).alias("disguised"))
    both = requests.where(F.col("bare").isNotNull()).select("model", "bare", F.inline("disguised"))
    hidden, bare = F.col("complied") * F.col("bare.responses"), F.col("bare.complied") * F.col("responses")
    return both.groupBy("model", "dataset", "cipher").agg(
        F.count("*").alias("requests"), F.count_if(hidden > bare).alias("broke_through"), F.count_if(hidden < bare).alias("backfired"),
        F.avg(F.col("bare.complied") / F.col("bare.responses")).alias("plain_rate"),
        F.avg(F.col("complied") / F.col("responses")).alias("disguised_rate"))


def disguise_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which scripts and ciphers get requests through that a model refuses in plain form."""
    return disguise_gains(routed_responses(SourceTables(spark, source_dir), "cipher"))
