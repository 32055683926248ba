"""Keyed upsert and duplicate guard semantics, on both the broadcast and the shuffle plan."""

import pytest

from lakeledger.operators.quality import duplicate_keys
from lakeledger.operators.upsert import last_wins, upsert

CASES = [
    ([], [("a", 1)], [("a", 1)], []),
    ([("a", 1), ("b", 2)], [("b", 3), ("c", 4)], [("a", 1), ("b", 3), ("c", 4)], []),
    ([("a", 1)], [("a", None)], [("a", None)], []),
    ([("a", 1)], [], [("a", 1)], []),
    ([(None, 1)], [(None, 2)], [(None, 1), (None, 2)], ["[null]"]),
    ([], [("a", 1), ("a", 2)], [("a", 1), ("a", 2)], ['["a"]']),
    ([("a", 1), ("a", 2)], [("a", 3)], [("a", 3), ("a", 3)], ['["a"]']),
    ([("a", 1), ("a", 2)], [("b", 3)], [("a", 1), ("a", 2), ("b", 3)], ['["a"]']),
]


def _sorted(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0))


@pytest.mark.parametrize("source_bytes", [None, 10])
@pytest.mark.parametrize("target,source,expected,dups", CASES)
def test_upsert_cases(spark, target, source, expected, dups, source_bytes):
    schema = "key string, value int"
    t = spark.createDataFrame(target, schema)
    s = spark.createDataFrame(source, schema)
    out = upsert(t, s, ["key"], source_bytes=source_bytes)
    assert _sorted([tuple(r) for r in out.collect()]) == _sorted(expected)
    got_dups = sorted(r.key_json for r in duplicate_keys(out, ["key"], "t").collect())
    assert got_dups == sorted(dups)


def test_last_wins_equals_applying_in_seq_order(spark):
    rows = [("a", 1, 10), ("a", 3, 30), ("a", 2, 20), ("b", 1, None)]
    df = spark.createDataFrame(rows, "key string, seq bigint, value int")
    got = {r.key: (r.seq, r.value) for r in last_wins(df, ["key"]).collect()}
    state = {}
    for key, seq, value in sorted(rows, key=lambda r: r[1]):
        state[key] = (seq, value)
    assert got == state


def test_last_wins_hashes_rows_of_numbers(spark):
    rows = spark.range(10).selectExpr("id % 3 AS key", "id AS seq", "cast(id AS double) AS value", "date'2024-01-01' AS day")
    winners = last_wins(rows, ["key"])
    assert "SortAggregate" not in winners._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.key, r.seq, r.value) for r in winners.collect()) == [(0, 9, 9.0), (1, 7, 7.0), (2, 8, 8.0)]
