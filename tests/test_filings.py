"""Filing text, chunks, terms and retrieval against brute-force Python versions."""

import html
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lakeledger.operators import filings
from lakeledger.sources.tables import Tables

QUESTIONS = [("q1", "total revenue and net income"), ("q2", "risk factors business"), ("q3", "the"),
             ("q4", "zzzz unmatched words"), ("q5", "")]


def clean_text(doc):
    doc = re.sub(r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "", doc)
    doc = re.sub(r"<[^>]*>", " ", doc)
    doc = html.unescape(doc).replace(" ", " ")
    return re.sub(r"\s+", " ", doc).strip()


def terms(text):
    return [t.lower() for t in re.findall(r"[^\W_]+", text)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    rows = pq.read_table(os.path.join(folder, "sec_filings.parquet")).to_pylist()
    current = {}
    for r in rows:
        k = (r["fetched_at"], r["filing_id"])
        if r["accession_no"] not in current or k > current[r["accession_no"]][0]:
            current[r["accession_no"]] = (k, r)
    texts = {a: clean_text(r["html"]) for a, (_, r) in current.items()}
    cur = filings.current_filings(Tables(spark, folder).sec_filings)
    clean = filings.filing_text_clean(cur).cache()
    chunks = filings.filing_chunks(clean).cache()
    return texts, clean, chunks


def test_clean_text(data):
    texts, clean, _ = data
    assert {r.accession_no: r.text for r in clean.collect()} == texts


def test_chunks_rejoin_to_text(data):
    texts, _, chunks = data
    got = {}
    for r in sorted(chunks.collect(), key=lambda r: (r.accession_no, r.chunk_index)):
        assert r.n_words == len(r.chunk_text.split(" ")) <= 200
        got.setdefault(r.accession_no, []).append(r.chunk_text)
    assert {a: " ".join(c) for a, c in got.items()} == {a: t for a, t in texts.items() if t}


def test_term_stats(data):
    _, _, chunks = data
    total, n_chunks, n_filings = Counter(), Counter(), {}
    for r in chunks.collect():
        ts = terms(r.chunk_text)
        total.update(ts)
        n_chunks.update(set(ts))
        for t in set(ts):
            n_filings.setdefault(t, set()).add(r.accession_no)
    got = {r.term: (r.total_count, r.n_chunks, r.n_filings) for r in filings.filing_term_stats(chunks).collect()}
    assert got == {t: (total[t], n_chunks[t], len(n_filings[t])) for t in total}


def brute_topk(chunks, k=10):
    vecs = [((r.accession_no, r.chunk_index), Counter(terms(r.chunk_text))) for r in chunks.collect()]
    out = {}
    for qid, text in QUESTIONS:
        q = Counter(terms(text))
        if not q:
            continue
        qn = math.sqrt(sum(v * v for v in q.values()))
        scored = []
        for key, c in vecs:
            dot = sum(q[t] * c[t] for t in q)
            if dot > 0:
                scored.append((-dot / (qn * math.sqrt(sum(v * v for v in c.values()))), key))
        if scored:
            out[qid] = [(key, -s) for s, key in sorted(scored)[:k]]
    return out


def test_exact_retrieval(spark, data):
    _, _, chunks = data
    qs = spark.createDataFrame(QUESTIONS, "query_id string, query_text string")
    got = {}
    for r in filings.filing_retrieval_topk(chunks, qs).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(((r.accession_no, r.chunk_index), r.score))
    exp = brute_topk(chunks)
    assert got.keys() == exp.keys()
    for qid in exp:
        assert [k for k, _ in got[qid]] == [k for k, _ in exp[qid]]
        assert all(math.isclose(a, b, rel_tol=1e-9) for (_, a), (_, b) in zip(got[qid], exp[qid]))


def test_approximate_retrieval_recall(spark, data):
    _, _, chunks = data
    qs = spark.createDataFrame(QUESTIONS, "query_id string, query_text string")
    exact = brute_topk(chunks)
    got = {}
    for r in filings.approx_filing_retrieval(chunks, qs, max_chunk_share=0.2, min_pruned_chunks=1).collect():
        got.setdefault(r.query_id, set()).add((r.accession_no, r.chunk_index))
    recalls = []
    for qid, top in exact.items():
        tenth = top[-1][1]
        hits = sum(1 for key, s in top if key in got.get(qid, set()) or math.isclose(s, tenth))
        recalls.append(hits / len(top))
    assert sum(recalls) / len(recalls) >= 0.9
