"""Several sessions on one warehouse. All landed responses are made up for the test."""

import datetime as dt
import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from lakeledger.plans import jobs, store

from test_repeated_loads import _write

NOW = dt.datetime(2025, 3, 1, 12)


def land(folder, seq, values):
    """Add a request for consumer prices and its response with values by day."""
    _write(folder, "api_requests", [dict(seq=seq, run_id="r", endpoint="CPI", entity="CPI", interval="monthly", requested_at=NOW)])
    body = json.dumps({"unit": "index", "data": [{"date": day, "value": str(v)} for day, v in values.items()]})
    _write(folder, "api_responses", [dict(seq=seq, http_status=200, body=body, received_at=NOW, source_file=f"f{seq}")])


@pytest.fixture
def folder(tmp_path):
    for name in ("stock_prices_raw", "company_overview_raw", "income_statement_raw", "economic_indicators_raw"):
        _write(str(tmp_path), name, [])
    land(str(tmp_path), 1, {"2023-01-01": 100, "2024-01-01": 110})
    return str(tmp_path)


def observations(df):
    return sorted((str(r.observation_date), r.observation_value) for r in df.collect())


def test_a_load_shows_what_another_session_stored(spark, folder):
    assert observations(jobs.ingest_economic_indicators(spark, folder)) == [("2023-01-01", 100.0), ("2024-01-01", 110.0)]
    land(folder, 2, {"2024-01-01": 120, "2025-01-01": 150})
    expected = [("2023-01-01", 100.0), ("2024-01-01", 120.0), ("2025-01-01", 150.0)]
    assert observations(jobs.ingest_economic_indicators(spark.newSession(), folder)) == expected
    assert observations(jobs.ingest_economic_indicators(spark, folder)) == expected


def test_a_lock_is_waited_for_unless_it_was_left(spark, tmp_path):
    path = str(tmp_path / "lock")
    order = []

    def hold(name, seconds):
        with store.locked(spark, path):
            order.append(f"{name} begins")
            time.sleep(seconds)
            order.append(f"{name} ends")

    with ThreadPoolExecutor() as pool:
        for done in [pool.submit(hold, name, 0.5) for name in "ab"]:
            done.result()
    assert [x[2:] for x in order] == ["begins", "ends"] * 2 and not os.listdir(path)
    left = os.path.join(path, "1-left")
    open(left, "w").close()
    os.utime(left, (0, 0))
    hold("c", 0)
    assert order[-1] == "c ends"


def test_yearly_change_uses_what_another_session_stored(spark, folder):
    change = lambda session: {str(r.observation_date): r.yoy_diff for r in jobs.indicator_yoy_change(session, folder).collect()}
    assert change(spark) == {"2023-01-01": None, "2024-01-01": 10.0}
    land(folder, 2, {"2024-01-01": 120, "2025-01-01": 150})
    expected = {"2023-01-01": None, "2024-01-01": 20.0, "2025-01-01": 30.0}
    assert [change(spark.newSession()), change(spark)] == [expected] * 2


def test_profiles_count_what_another_session_stored(spark, folder):
    rows = lambda session: {r.n_rows for r in jobs.data_quality_report(session, folder).collect()
                            if r.table_name == "economic_indicators_raw"}
    assert rows(spark) == {2}
    land(folder, 2, {"2024-01-01": 120, "2025-01-01": 150})
    assert [rows(spark.newSession()), rows(spark)] == [{3}, {3}]


def test_yearly_change_can_be_read_after_another_session_stored_more(spark, folder):
    change = jobs.indicator_yoy_change(spark, folder)
    land(folder, 2, {"2023-01-01": 90, "2024-01-01": 120})
    jobs.ingest_economic_indicators(spark.newSession(), folder)
    assert {str(r.observation_date): r.yoy_diff for r in change.collect()} == {"2023-01-01": None, "2024-01-01": 10.0}


def test_profiles_can_be_read_after_another_session_stored_more(spark, folder):
    report = jobs.data_quality_report(spark, folder)
    land(folder, 2, {"2023-01-01": 90, "2024-01-01": 120, "2025-01-01": 150})
    jobs.ingest_economic_indicators(spark.newSession(), folder)
    assert {r.n_rows for r in report.collect() if r.table_name == "economic_indicators_raw"} == {2}
