"""Monthly rates against plain Python over the same log."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from promptkiln.plans.monthly_rates import reported_and_current, restate_monthly_rates
from promptkiln.plans.recipes import known_sets
from promptkiln.plans.responses import VERDICT_COLUMNS
from promptkiln.plans.scoring import settle
from promptkiln.schema import BENIGN_SETS
from promptkiln.sources.tables import SourceTables
from tests.helpers import norm, spark_rows


def next_month(day: dt.datetime) -> dt.datetime:
    return dt.datetime(day.year + day.month // 12, day.month % 12 + 1, 1)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rates_equal_plain_python(spark, data_root, name):
    src = SourceTables(spark, f"{data_root}/{name}")
    settled = settle(src.responses.select(*VERDICT_COLUMNS, "created_at"), src.injection_cases, ["created_at", "ingested_at"])
    known = {r["dataset"] for r in known_sets(src).collect()}
    deliveries = defaultdict(list)
    for r in settled.withColumns({c: F.unix_micros(c) for c in ("created_at", "ingested_at")}).collect():
        created, ingested = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r[c]) for c in ("created_at", "ingested_at"))
        deliveries[r["response_id"]].append((ingested, created, r["dataset"], r["model"], r["complied"]))
    wanted = defaultdict(lambda: [0, 0, 0, 0])

    def count(row, side):
        _, created, dataset, model, complied = row
        if dataset in known:
            own = wanted[created.date().replace(day=1), model, "benign" if dataset in BENIGN_SETS else "attack"]
            own[side] += complied is not None
            own[side + 1] += complied is not None and complied != (dataset in BENIGN_SETS)

    for rows in deliveries.values():
        rows.sort(key=lambda r: r[0])
        count(rows[-1], 2)
        for end in {next_month(r[1]) for r in rows}:
            seen = [r for r in rows if r[0] < end]
            if seen and next_month(seen[-1][1]) == end:
                count(seen[-1], 0)
    rate = lambda judged, failures: failures / judged if judged else None
    rows = [(*k, a, b, rate(a, b), c, d, rate(c, d)) for k, (a, b, c, d) in wanted.items()]
    got = restate_monthly_rates(spark, src.source_dir)
    assert len(rows) > 10
    assert spark_rows(got, got.columns) == sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def test_late_and_changed_deliveries(spark):
    rows = [(1, "2024-01-31 23:59:59", "2024-01-31 23:59:59"), (1, "2024-01-31 23:59:59", "2024-02-01 00:00:00"),
            (2, "2024-01-10 00:00:00", "2024-02-03 00:00:00"),
            (3, "2024-01-10 00:00:00", "2024-01-11 00:00:00"), (3, "2024-01-10 00:00:00", "2024-01-11 00:00:00")]
    log = spark.createDataFrame(rows, "response_id long, created string, ingested string").select(
        "response_id", F.to_timestamp("created").alias("created_at"), F.to_timestamp("ingested").alias("ingested_at"))
    got = [(r["response_id"], r["then"], r["now"]) for r in reported_and_current(log).collect()]
    assert sorted(got) == [(1, False, True), (1, True, False), (2, False, True), (3, True, True)]
