"""The corpus pipeline over a small corpus made up here: what each stage must keep, drop and change."""

import random

import corpus_pipeline

LETTERS = {"en": "the of and to in that is was for it with as his on be at by".split(),
           "de": "der die und in den von zu das mit sich des auf für ist im dem nicht".split()}


def made_up_corpus(seed=6):
    """Prose of two invented vocabularies, a near copy, an exact copy, a benchmark passage and a secret."""
    rng = random.Random(seed)
    stems = {lang: [word + rng.choice(["", "er", "ung" if lang == "de" else "ing", "en"]) + rng.choice("abdeg")
                    for word in words for _ in range(9)] + words for lang, words in LETTERS.items()}
    prose = lambda lang, n: [rng.choice(stems[lang]) for _ in range(n)]
    docs = {i: (" ".join(prose(lang, 150)), lang) for i, lang in enumerate(["en", "de"] * 15)}
    item = " ".join(prose("en", 25))
    copy = docs[0][0].split()
    copy[70] = "changed"
    docs |= {100: (" ".join(copy), "en"), 101: docs[1], 102: (" ".join(prose("en", 60)) + " " + item + " end", "en"),
             103: (" ".join(prose("de", 80)) + " password = q7Zp3xWv9Lk2", "de"), 104: ("12 34 56", "en")}
    return [(i, text, lang, "ab"[i % 2], len(text)) for i, (text, lang) in docs.items()], item


def test_stages(spark, tmp_path):
    rows, item = made_up_corpus()
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, str(tmp_path))
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    everything = {r[0] for r in rows}
    identified, single, clean, hidden = kept.values()
    assert everything - identified.keys() == {104}
    assert identified.keys() - single.keys() == {100, 101}
    assert single.keys() - clean.keys() == {102}
    assert clean.keys() == hidden.keys() and {i for i in clean if clean[i] != hidden[i]} == {103}
    assert "q7Zp3xWv9Lk2" not in hidden[103]
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= hidden.keys() and {r.source for r in mixed} == {"a", "b"}
    assert all(r.text in " ".join(hidden[r.doc_id].split()) for r in mixed)
