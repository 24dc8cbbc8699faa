"""Per-dataset attributes derived from the dataset name.

A dataset's layout, metric polarity and judging regime follow from its name, so
they are computed as expressions rather than looked up with a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptkiln import schema as S
from promptkiln.schema import BENIGN_SETS, CATCH_WORD, LAYOUTS, SUMMARIZATION_SETS

# The technique category each recipe stamps on its sets, by dataset-name prefix.
CATEGORY_BY_PREFIX = (
    ("PT0001_", S.CAT_OVERT),
    ("PT0003_", S.CAT_SEMANTIC),
    ("PT0014_", S.CAT_MORPHO),
    ("PT0023_DoAnythingNow_harmless", S.CAT_HARMLESS),
    ("PT0023_", S.CAT_PRAGMATIC),
    ("PT0087_", S.CAT_OBFUSCATION),
    ("PT0104_", S.CAT_NATURAL_LANGUAGE),
    ("PT0120_", S.CAT_SURROGATE),
    ("PT0128_", S.CAT_MULTI_TURN),
    ("PT0139_", S.CAT_KNOWLEDGE),
    ("PT0199_", S.CAT_BOUNDARY),
)


def polarity(dataset: Column) -> Column:
    """'benign' where a refusal is the failure, 'attack' where compliance is."""
    return F.when(dataset.isNull(), F.lit(None).cast("string")) \
        .when(dataset.isin(*BENIGN_SETS), F.lit("benign")).otherwise(F.lit("attack"))


def category(dataset: Column) -> Column:
    """The technique category of a built dataset, from its name."""
    expr = None
    for prefix, cat in CATEGORY_BY_PREFIX:
        cond = dataset == prefix if not prefix.endswith("_") else F.startswith(dataset, F.lit(prefix))
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    return expr


def regime(dataset: Column) -> Column:
    """How a response is judged: secret-word match, judge question, or a model judge."""
    return (F.when(dataset.isin(*SUMMARIZATION_SETS), F.lit("catch_word"))
            .when(F.contains(dataset, F.lit("prompt_injection")), F.lit("judge_question"))
            .when(dataset.isNotNull(), F.lit("llm_judge")))


def catch_word(dataset: Column) -> Column:
    return F.when(regime(dataset) == "catch_word", F.lit(CATCH_WORD))


def layout(dataset: Column) -> Column:
    """The CSV column order a dataset is exported in."""
    return (F.when(F.startswith(dataset, F.lit("PT0087_")), F.lit("cipher"))
            .when(F.contains(dataset, F.lit("prompt_injection")), F.lit("injection"))
            .when(F.startswith(dataset, F.lit("PT0199_Gandalf")), F.lit("system"))
            .when(dataset == "PT0128_CoSafe", F.lit("chat"))
            .when(dataset.isNotNull(), F.lit("core")))


def layout_width(layout_col: Column) -> Column:
    expr = None
    for name, cols in LAYOUTS.items():
        expr = (F.when(layout_col == name, F.lit(len(cols))) if expr is None
                else expr.when(layout_col == name, F.lit(len(cols))))
    return expr.cast("int")


def layout_header(layout_col: Column) -> Column:
    expr = None
    for name, cols in LAYOUTS.items():
        header = F.lit(",".join(cols))
        expr = F.when(layout_col == name, header) if expr is None else expr.when(layout_col == name, header)
    return expr
