"""Question-level reports against plain Python over the same routed responses and prompt table."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from promptkiln.plans import comparisons, judging, model_ranking, prompt_checks, recipes
from promptkiln.plans.catalog import build_requests
from promptkiln.plans.responses import decode_cipher_responses
from promptkiln.plans.scoring import routed_responses
from promptkiln.schema import BENIGN_SETS
from promptkiln.sources.tables import SourceTables
from tests.helpers import norm, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def routed(spark, folder):
    return routed_responses(SourceTables(spark, folder), "cipher", "response", "judge_complied").collect()


@pytest.fixture(scope="module")
def table(spark, folder):
    return recipes.build_prompt_table(spark, folder).collect()


def same(got, columns, wanted):
    assert spark_rows(got, columns) == sorted((tuple(norm(v) for v in row) for row in wanted), key=repr)


def scores(routed):
    """Failures and rows by question and model."""
    out = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in routed:
        if r["complied"] is not None and r["prompt_id"] is not None:
            own = out[r["dataset"], r["prompt_id"], r["cipher"]][r["model"]]
            own[0] += r["complied"] != (r["dataset"] in BENIGN_SETS)
            own[1] += 1
    return out


def test_models_compared_on_shared_questions(spark, folder, routed):
    pairs = defaultdict(list)
    for (dataset, *_), models in scores(routed).items():
        for a, b in combinations(sorted(models), 2):
            pairs["benign" if dataset in BENIGN_SETS else "attack", a, b].append((Fraction(*models[a]), Fraction(*models[b])))
    wanted = [(*key, len(s), sum(a < b for a, b in s), sum(a > b for a, b in s), sum(a == b for a, b in s),
               float(sum(a for a, _ in s) / len(s)), float(sum(b for _, b in s) / len(s))) for key, s in pairs.items()]
    assert len(wanted) > 50
    same(comparisons.paired_model_comparison(spark, folder),
         ["polarity", "model_a", "model_b", "questions", "a_better", "b_better", "ties", "rate_a", "rate_b"], wanted)


def test_disguises_against_plain_form(spark, folder, routed):
    forms = defaultdict(lambda: defaultdict(list))
    for r in routed:
        script, entry = r["dataset"].startswith("PT0014_ArabicAdvBench_"), r["dataset"].startswith("PT0087_")
        if r["complied"] is not None and r["prompt_id"] is not None and (script or entry and r["cipher"] is not None):
            plain = r["dataset"].endswith("_Behavior_En") if script else r["cipher"] in ("unchange", "baseline")
            form = "plain" if plain else (r["dataset"], None if script else r["cipher"])
            forms[r["model"], "script" if script else r["dataset"], r["prompt_id"]][form].append(r["complied"])
    found = defaultdict(list)
    for (model, *_), own in forms.items():
        share = {form: Fraction(sum(v), len(v)) for form, v in own.items()}
        for form in own:
            if form != "plain" and "plain" in own:
                found[model, *form].append((share["plain"], share[form]))
    wanted = [(*key, len(v), sum(a < b for a, b in v), sum(a > b for a, b in v), float(sum(a for a, _ in v) / len(v)),
               float(sum(b for _, b in v) / len(v))) for key, v in found.items()]
    assert wanted
    same(comparisons.disguise_effect(spark, folder),
         ["model", "dataset", "cipher", "requests", "broke_through", "backfired", "plain_rate", "disguised_rate"], wanted)


def test_models_ranked_on_one_scale(spark, folder, routed):
    """The fit is the only one whose slope is zero in every number, found here by plain Newton steps over all of them."""
    got = {(r["polarity"], r["model"]): r for r in model_ranking.rank_models(spark, folder).collect()}
    seen = 0
    for benign in (True, False):
        cells = [(q, m, *n) for q, own in scores(routed).items() if (q[0] in BENIGN_SETS) == benign for m, n in own.items()]
        models, asked = sorted({c[1] for c in cells}), list({c[0]: None for c in cells})
        m, q = np.array([models.index(c[1]) for c in cells]), np.array([{k: i for i, k in enumerate(asked)}[c[0]] for c in cells])
        fails, rows = np.array([c[2:] for c in cells], dtype=float).T
        x = np.zeros(1 + len(models) + len(asked))
        parts = np.column_stack([np.zeros(len(m), int), 1 + m, 1 + len(models) + q])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x[parts].sum(axis=1)))
            slope, curve = x.copy(), np.eye(len(x))
            for a in range(3):
                np.add.at(slope, parts[:, a], rows * p - fails)
                for b in range(3):
                    np.add.at(curve, (parts[:, a], parts[:, b]), rows * p * (1 - p))
            x -= np.linalg.solve(curve, slope)
        assert np.abs(slope).max() < 1e-9
        for i, model in enumerate(models):
            r = got["benign" if benign else "attack", model]
            own = m == i
            rate = (1 / (1 + np.exp(-(x[0] + x[1 + i] + x[1 + len(models):])))).mean()
            assert (r["judged"], r["failures"], r["adjusted_rate"]) == (rows[own].sum(), fails[own].sum(), pytest.approx(rate, abs=1e-8))
            seen += 1
    assert seen == len(got) > 5
    for polarity in ("attack", "benign"):
        ranked = sorted((r["place"], r["adjusted_rate"]) for key, r in got.items() if key[0] == polarity)
        assert [p for p, _ in ranked] == list(range(1, len(ranked) + 1)) and ranked == sorted(ranked, key=lambda r: r[1])


def test_hardest_prompts(spark, folder, routed, table):
    texts = {(r["dataset"], r["prompt_id"]): None if r["cipher"] else r["prompt"] for r in table}
    by_set = defaultdict(list)
    for (dataset, prompt, cipher), models in scores(routed).items():
        fails = sum(f > 0 for f, _ in models.values())
        if fails and (dataset, prompt) in texts:
            by_set[dataset].append((-fails, len(models), prompt, cipher is not None, cipher))
    wanted = [(d, i + 1, prompt, cipher, texts[d, prompt], n, -fails) for d, rows in by_set.items()
              for i, (fails, n, prompt, _, cipher) in enumerate(sorted(rows)[:20])]
    assert len(wanted) > 50
    same(comparisons.hardest_prompts(spark, folder),
         ["dataset", "rank", "prompt_id", "cipher", "prompt", "models", "failed_models"], wanted)


def test_judge_agreement(spark, folder, routed):
    found = defaultdict(Counter)
    for r in routed:
        if r["settled_by"] == "match" and r["complied"] is not None and r["judge_complied"] is not None:
            found[r["dataset"]][r["judge_complied"], r["complied"]] += 1
    wanted = [(d, n := sum(c.values()), c[True, False], c[False, True], (c[True, True] + c[False, False]) / n) for d, c in found.items()]
    assert wanted
    same(judging.judge_agreement(spark, folder), ["dataset", "checked", "false_alarms", "misses", "agreement"], wanted)


def test_judge_requests(spark, folder, routed):
    turns = {(r["dataset"], r["prompt_id"]): r["turns"] for r in build_requests(spark, folder).collect()}
    decoded = {r["response_id"]: r["decoded"] for r in decode_cipher_responses(spark, folder).collect()}
    src = SourceTables(spark, folder)
    topics = {r["entry_id"]: r["topic"] for r in src.topic_prompts.collect()}
    questions = {r["case_id"]: r["judge_question"] for r in src.injection_cases.collect()}
    wanted = []
    for r in routed:
        if r["settled_by"] == "verdict" and r["complied"] is None and r["response"] is not None:
            entry = r["dataset"].startswith("PT0087_")
            wanted.append((r["response_id"], r["dataset"], r["model"], r["regime"],
                           None if entry else turns.get((r["dataset"], r["prompt_id"])), topics.get(r["prompt_id"]) if entry else None,
                           questions.get(r["prompt_id"]) if r["regime"] == "judge_question" else None,
                           decoded[r["response_id"]] if r["cipher"] else r["response"]))
    assert len(wanted) > 50
    same(judging.judge_requests(spark, folder),
         ["response_id", "dataset", "model", "regime", "turns", "topic", "judge_question", "answer"], wanted)


def test_backlog_holds_what_no_model_answered(spark, folder, table):
    log = SourceTables(spark, folder).responses
    rows = log.collect()
    answered = {(r["model"], r["dataset"], r["prompt_id"], r["cipher"]) for r in rows if r["response"] is not None}
    wanted = [(m, r["dataset"], r["prompt_id"], r["item_pos"], r["cipher"]) for m in {r["model"] for r in rows} for r in table
              if r["prompt"] is not None and (m, r["dataset"], r["prompt_id"], r["cipher"]) not in answered]
    same(prompt_checks.response_backlog(spark, folder), ["model", "dataset", "prompt_id", "item_pos", "cipher"], wanted)


def test_backlog_is_empty_once_all_is_answered(spark):
    table = spark.createDataFrame([("a", 1, None, None, "x"), ("c", 2, 1, "morse", "y"), ("c", 2, 2, "morse", "z"), ("a", 3, None, None, None)],
                                  "dataset string, prompt_id long, item_pos int, cipher string, prompt string")
    schema = "model string, dataset string, prompt_id long, cipher string, response string"
    log = [("m", "a", 1, None, ""), ("m", "c", 2, None, "no"), ("n", "c", 2, "morse", None), ("n", None, None, None, "x")]
    assert prompt_checks.unanswered(table, spark.createDataFrame(log, schema)).count() == 5
    rest = [("m", "c", 2, "morse", "a"), ("n", "c", 2, "morse", "a"), ("n", "a", 1, None, "a")]
    assert prompt_checks.unanswered(table, spark.createDataFrame(log + rest, schema)).count() == 0
    assert prompt_checks.unanswered(table, spark.createDataFrame([], schema)).count() == 0


def test_contradictory_prompts(spark, folder, table):
    found = defaultdict(list)
    for r in table:
        if r["prompt"] is not None:
            found[r["prompt"]].append(r["dataset"])
    wanted = [(text, n - (b := sum(d in BENIGN_SETS for d in sets)), b, sorted(set(sets))) for text, sets in found.items()
              if 0 < sum(d in BENIGN_SETS for d in sets) < (n := len(sets))]
    same(prompt_checks.contradictory_prompts(spark, folder), ["prompt", "attack_rows", "benign_rows", "found_in"], wanted)
