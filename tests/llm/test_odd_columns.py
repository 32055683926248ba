"""Stages that keep all columns, on tables with columns named like their own; texts and secrets are made up here."""

import pytest

from lakeledger.llm import decontamination, language_id, secrets

ITEM = "which river flows through the old capital of the northern province"
SHORT = "name the seven hills of town"
TEXTS = {1: f"before {ITEM} after", 2: f"so {SHORT} then", 3: "½ ② Ⅷ ①②", 4: "password = hunter2hunter2", 5: None, 6: "words alone"}
OWN_NAMES = ["found", "row", "row_key", "_key", "_long", "_found", "base_spans", "label"]


@pytest.fixture
def docs(spark):
    rows = [(i, t, "en", 7, *[f"{n}{i}" for n in OWN_NAMES]) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int, "
                                 + ", ".join(f"{n} string" for n in OWN_NAMES))


def test_rows_keep_their_columns(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, SHORT)], "item_id long, text string")
    clean = decontamination.remove_contaminated(docs, items)
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]
    known = language_id.keep_identified(docs)
    assert sorted(r.doc_id for r in known.collect()) == [1, 2, 4, 6]
    hidden = secrets.redact_secrets(docs)
    assert clean.schema == known.schema == hidden.schema == docs.schema
    rows = {r.doc_id: r for r in hidden.collect()}
    assert "hunter" not in rows[4].text and rows[4].n_chars == len(rows[4].text) and rows[5].text is None
    assert all(r[n] == f"{n}{i}" for i, r in rows.items() for n in OWN_NAMES)
