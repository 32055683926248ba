"""Failure streaks against a sequential scan, including streaks split across seq chunks."""

import os
import random

import pytest

from lakeledger.operators.monitoring import failure_streaks
from lakeledger.plans import jobs


def scan(rows, min_length=3):
    out = set()
    by = {}
    for ep, ent, seq, st in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by.setdefault((ep, ent), []).append((seq, st))
    for (ep, ent), items in by.items():
        run = []
        for seq, st in items + [(None, "ok")]:
            if st != "ok":
                run.append((seq, st))
            else:
                if len(run) >= min_length:
                    out.add((ep, ent, run[0][0], run[-1][0], len(run), tuple(sorted({s for _, s in run}))))
                run = []
    return out


def _got(df):
    return {(r.endpoint, r.entity, r.first_seq, r.last_seq, r.n_failed, tuple(r.statuses)) for r in df.collect()}


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 7, 2])
def test_streaks_match_sequential_scan(spark, rows_per_chunk):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        ent = "HOT" if i % 3 else rng.choice(["A", "B", "c "])
        st = "ok" if rng.random() < 0.35 else rng.choice(["http_error", "note", "no_response"])
        rows.append(("TIME_SERIES_DAILY", ent, 1000 + i, st))
    df = spark.createDataFrame(rows, "endpoint string, entity string, seq bigint, status string")
    assert _got(failure_streaks(df, rows_per_chunk=rows_per_chunk)) == scan(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streaks_on_landed_statuses(spark, data_root, scale):
    st = jobs.response_status(spark, os.path.join(data_root, scale))
    rows = [tuple(r) for r in st.select("endpoint", "entity", "seq", "status").collect()]
    assert _got(failure_streaks(st, rows_per_chunk=20)) == scan(rows)
