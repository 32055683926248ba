"""Whitening, radix order, target sampling and licence scans against plain Python, on rows made up here."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from lakeledger.llm import embedding_whitening, license_scan, radix_order, target_sampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


# Whitening -------------------------------------------------------------------

VECTOR_ROWS = "vec_id long, embedding array<float>, x string, key int"


def vector_rows():
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(60, 6)) * [3, 2, 1, .5, .2, .1] @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    rows = [(i, v.astype(np.float32).tolist(), "a", 1) for i, v in enumerate(spread)]
    rows += [(100 + i, rows[3][1], "b", 1) for i in range(40)]  # many copies of one vector
    rows += [(3, rows[3][1], "c", 1), (None, rows[4][1], "c", 1)]
    odd = [(200, None, "d", 1), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0], "d", 1), (202, [float("nan")] * 6, "d", 1),
           (203, [float("inf")] * 6, "d", 1), (204, [], "d", 1), (205, [1.0, 2.0], "d", 1)]
    return rows, odd


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_equals_numpy(spark, by_copies):
    rows, odd = vector_rows()
    found = embedding_whitening.whiten(spark.createDataFrame(rows + odd, VECTOR_ROWS), by_copies=by_copies).collect()
    assert len(found) == 4 * len(rows)
    x = {i: np.floor(256 * np.array(v, np.float64)) for i, (_, v, *_) in enumerate(rows)}
    fitted = np.array(list(x.values()) if by_copies else sorted({tuple(v) for v in x.values()}))
    n, sums = len(fitted), fitted.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = sorted(
        (-1 if rows[i][0] is None else rows[i][0], c + 1, n, int(((n * v - sums) ** 2).sum()),
         round(abs((v - sums / n) @ vectors[:, -1 - c]) / math.sqrt(values[-1 - c]), 6), round(values[-1 - c] / values.sum(), 9))
        for i, v in x.items() for c in range(4))
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.component, r.n, r.deviation, round(abs(r.whitened), 6),
                   round(r.explained, 9)) for r in found) == expected
    assert {r.identity_error for r in found} == {found[0].identity_error} and found[0].identity_error < 1e-9


def test_whitening_without_spread(spark):
    assert embedding_whitening.whiten(spark.createDataFrame([], VECTOR_ROWS)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], "", 0) for i in range(3)], VECTOR_ROWS)
    found = embedding_whitening.whiten(same).collect()
    assert len(found) == 6 and {(r.n, r.deviation, r.whitened, r.identity_error) for r in found} == {(1, 0, None, None)}
    huge = spark.createDataFrame([(0, [3e38, 0.0], "", 0), (1, [-3e38, 0.0], "", 0)], VECTOR_ROWS)
    assert {r.deviation for r in embedding_whitening.whiten(huge).collect()} == {None}


# Radix order -----------------------------------------------------------------

@pytest.mark.parametrize("reach", [5, 10**6, 2**63 - 1])
def test_radix_order_is_key_order(spark, reach, monkeypatch):
    monkeypatch.setattr(radix_order, "BLOCK", 64)
    rng = random.Random(reach)
    rows = [(rng.choice([rng.randint(-reach - 1, reach), 1]), rng.randint(-reach - 1, reach)) for _ in range(700)]
    rows += [(None, 4), (3, None)]
    made = spark.createDataFrame(rows, "a long, b long").repartition(5)
    found = radix_order.number_in_order(made, [("a", True), ("b", False)]).orderBy("place").collect()
    assert [r.place for r in found] == list(range(len(rows)))
    low_a, low_b = min(a for a, _ in rows if a is not None), min(b for _, b in rows if b is not None)
    key = lambda a, b: (-(low_a if a is None else a), low_b if b is None else b)
    assert [key(r.a, r.b) for r in found] == sorted(key(a, b) for a, b in rows)


# Target sampling ---------------------------------------------------------------

def sampled_in_python(docs, target):
    """The same draw from its definition, over lists."""
    def features(text):
        words = words_of(text)
        return [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]
    counts = [np.bincount(sum(map(features, texts), []) or [0], minlength=10000) * bool(sum(map(features, texts), []))
              for texts in ([t for _, t in docs], target)]
    (s, t), (all_s, all_t) = counts, [int(c.sum()) for c in counts]
    gain = [math.floor(1000 * math.log((b + 1) * (all_s + 10000) / ((a + 1) * (all_t + 10000)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, len(words_of(text)) >= 20])
    best = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(best[:len(best) * 25 // 100])}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


def sample_rows():
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "GAMMA", "ünder", "x1", "foo-bar", "日本", "q"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 19, 20, 60])))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, " .,; "), (None, "beta " * 30), (7, "alpha " * 25), (7, "alpha " * 25)]
    return docs, ["Alpha beta Alpha beta.", "", None, "日本 日本 x1"]


@pytest.mark.parametrize("part", [1 << 20, 11])
def test_sample_equals_its_definition(spark, part, monkeypatch):
    monkeypatch.setattr(target_sampling, "PART", part)
    docs, target = sample_rows()
    assert [target_sampling.hash_runs(t)[0] for _, t in docs] == [len(words_of(t)) for _, t in docs]
    made = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int")
    found = target_sampling.resample(made, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    order = lambda row: tuple((v is not None, v) for v in row)
    assert sorted((tuple(r)[:5] for r in found), key=order) == sorted(sampled_in_python(docs, target), key=order)


def test_drawn_documents_and_empty_tables(spark):
    docs, target = sample_rows()
    made = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int")
    target = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = target_sampling.drawn_documents(made, target)
    ranked = target_sampling.resample(made, target).where("rank is not null")
    assert drawn.columns == made.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in ranked.collect()}
    assert target_sampling.resample(made.limit(0), target).count() == 0
    assert target_sampling.resample(made, target.limit(0)).count() == len(docs)


# Licences ----------------------------------------------------------------------

@pytest.mark.parametrize("expression, labels, freedom", [
    ("MIT", "mit", .9),
    ("GPL-2.0-only OR MIT", "gpl,mit", .9),
    ("GPL-2.0-only AND MIT", "gpl,mit", .3),
    ("MIT OR GPL-3.0 AND CC-BY-NC-4.0", "cc-by-nc,gpl,mit", .9),
    ("(MIT OR GPL-3.0) AND CC-BY-NC-4.0", "cc-by-nc,gpl,mit", .1),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND Apache-2.0", "apache,gpl", .6),
    ("((BSD-3-Clause))", "bsd", .9),
    ("(MIT OR", "mit", .9),
    ("MIT and so on", "mit", 0.0),
])
def test_expressions(expression, labels, freedom):
    found = license_scan.evaluate(license_scan.read_tokens(expression.encode(), 0))
    assert (",".join(sorted(found.labels)), found.freedom) == (labels, freedom)


@pytest.mark.parametrize("text", ["", ")", "OR MIT", "see LICENSE", "( (", "LicenseRef-Own"])
def test_no_expression(text):
    assert license_scan.evaluate(license_scan.read_tokens(text.encode(), 0)) is None


def test_license_scan(spark):
    rng = random.Random(4)
    parts = ["MIT", "license", "License,", "apache", "general public", "GENERAL", "public-license", "Öl", ".", "mit license"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)]
    texts += [None, "", "mit licenses; submit license", "x " * 300_000 + "Apache-License"]
    made = spark.createDataFrame([(i % 250, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    expected = []
    for i, text in enumerate(texts):
        words = words_of(text)
        places = [(w, label) for w in range(len(words)) for name, label in license_scan.NAMES.items()
                  if words[w:w + len(name.split())] == name.split()]
        starts = [w for w, _ in places]
        expected.append((i % 250, len(words), len(places), min(starts, default=-1), max(starts, default=-1),
                         ",".join(sorted({label for _, label in places}))))
    found = license_scan.find_licenses(made).na.fill(-1).collect()
    assert sorted(tuple(r)[:6] for r in found) == sorted(expected)


@pytest.mark.parametrize("text, labels, score", [
    ("# SPDX-License-Identifier: (MIT OR Apache-2.0)\ncode", "apache,mit", .9),
    ('{"name": "a", "license": "GPL-3.0-or-later"}', "gpl", .3),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc", .1),
    ("the GNU Lesser General Public License", "gpl,lgpl", .6),
    ("Released under the MIT License. All rights reserved.", "mit,reserved", 0.0),
    ("a license to drive: none", "", 0.0),
])
def test_labels_and_freedom(spark, text, labels, score):
    row = license_scan.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.score) == (labels, score)
