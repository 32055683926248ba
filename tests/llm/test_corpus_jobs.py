import random

import numpy as np

from lakeledger.llm.decontamination import find_overlaps, remove_contaminated
from lakeledger.llm.language_id import Identifier, keep_identified, language_report, letters_only
from lakeledger.llm.main_text import extract_main_text, fit, main_text
from lakeledger.llm.mixing import mix, mix_report
from lakeledger.llm.page_examples import LABELLED_PAGES
from lakeledger.llm.preference_chat import format_preferences
from lakeledger.llm.repeated_passages import remove_repeats
from lakeledger.llm.vector_search import search

RNG = random.Random(7)


def prose(words, letters="abcdefghijklmnop"):
    """Invented words, a full stop after every eighth."""
    own = ["".join(RNG.choices(letters, k=6)) for _ in range(words)]
    return " ".join(w + "." * (i % 8 == 7) for i, w in enumerate(own))


def test_mix_meets_targets_and_renders_what_it_counts(spark):
    rows = [(i, prose(RNG.randrange(90)) if i % 9 else None, f"s{i % 4}" if i % 5 else None) for i in range(150)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, source string")
    got = mix_report(docs, block_words=8).collect()
    assert len(got) == 151 and all(r["taken"] <= 3 * r["size"] for r in got)
    total = sum(r["size"] for r in got)
    assert abs(sum({r["source"]: r["target"] for r in got}.values()) - total) < 1e-6 * total
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.05 * own[0]["target"] + 8
    pieces = mix(docs, block_words=8).collect()
    assert sum(len(r["text"].split()) for r in pieces) == sum(r["taken"] for r in got)
    assert sorted(got) == sorted(mix_report(docs.repartition(3), block_words=8).collect())


def test_repeated_passages_stay_once(spark):
    passage, own = prose(60), [prose(40) for _ in range(4)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", own[2], f"{own[3]}\n{passage}", None, "", "Same. " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    assert [got[i]["text"] for i in (0, 1, 3, 4)] == [texts[0], own[2], None, ""]
    assert passage.split()[10] not in got[2]["text"] and got[2]["text"].startswith(own[3])
    assert 20 <= got[5]["text"].count("Same.") < 60


def test_repeats_without_sentence_marks_are_found_at_any_offset(spark):
    passage = prose(70).replace(".", "")
    own = [prose(30 + i).replace(".", "") for i in range(8)]
    docs = spark.createDataFrame([(i, f"{o} {passage} {o[::-1]}") for i, o in enumerate(own)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in remove_repeats(docs).collect()}
    assert passage in got[0]
    for i in range(1, 8):
        left = set(got[i].split())
        assert len(left & set(passage.split())) < 45 and set(f"{own[i]} {own[i][::-1]}".split()) <= left


def test_benchmark_items_are_found_with_changed_words(spark):
    item = prose(30)
    changed = item.split()
    changed[9] = changed[21] = "other"
    texts = [prose(50), f"{prose(50)} {item} {prose(5)}", f"{prose(3)} {' '.join(changed)}", None, "", prose(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, item), (2, prose(25)), (3, None), (4, "short one")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_overlaps(docs, items).collect()} == {(1, 1), (2, 1)}
    assert sorted(r["doc_id"] for r in remove_contaminated(docs, items).collect()) == [0, 3, 4, 5]


def test_language_of_held_out_texts(spark):
    vocabularies = {k: prose(80, letters).split() for k, letters in (("aa", "abcdefgh"), ("bb", "efghijkl"), ("cc", "ijklmnop"))}
    rows = [(i, " ".join(RNG.choices(vocabularies[k], k=40)), k) for i, k in enumerate(list(vocabularies) * 60)]
    odd = [(900, None, "aa"), (901, "12 !!", "aa"), (902, rows[0][1].upper(), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_report(docs).collect()}
    held = [(got[i]["lang_pred"], k) for i, _, k in rows if got[i]["held_out"]]
    assert len(held) > 20 and all(a == b for a, b in held)
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "aa"]
    assert keep_identified(docs).count() == len(rows) + 1


def test_language_of_a_very_long_text():
    vocabularies = {k: prose(80, letters).split() for k, letters in (("aa", "abcdefgh"), ("bb", "efghijkl"))}
    text = {k: " ".join(RNG.choices(own, k=150_000)) for k, own in vocabularies.items()}
    model = Identifier([(k, [letters_only(t[-20_000:]).encode()]) for k, t in text.items()])
    short, long = model.identify(text["aa"][:15_000]), model.identify(text["aa"])
    assert short[0] == long[0] == "aa" and not long[2]
    assert long[1] > 0.5 * short[1]


def test_nearest_vectors_against_brute_force(spark):
    made = np.random.default_rng(5).normal(size=(600, 16))
    made[40:60] = made[39]
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = search(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = (made * made[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10].tolist()
        own = sorted((r["rank"], r["vec_id"]) for r in got if r["query_id"] == query)
        assert [r for r, _ in own] == list(range(1, 11))
        hits += len({v for _, v in own} & set(best))
    assert hits >= 0.9 * 300
    few = vectors.where("vec_id < 5")
    assert search(few, few.where("vec_id = 0")).count() == 4


def test_main_text_of_an_unseen_layout(spark):
    """The page is made up, with an unclosed tag and character references."""
    page = ("<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><a href=/>Home</a></nav>"
            "<main><h1>Cats &amp; dogs</h1><p>They  get\nalong, <b>mostly</b>.<p>Not always.</main>"
            "<div class='comments'><p>I agree, of course.</p></div><footer>Imprint</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert got == {1: "Cats & dogs\nThey get along, mostly.\nNot always.", 2: "", 3: ""}


def test_formulas_stay_in_the_text():
    """The page is made up."""
    page = ("<body><main><p>The area is <math><semantics><mrow><mi>a</mi><mo>=</mo><mn>4</mn></mrow>"
            "<annotation>a{=}4</annotation></semantics></math>, as shown before, and it never changes.</p></main></body>")
    assert main_text(fit(LABELLED_PAGES), page) == "The area is a=4, as shown before, and it never changes."


def test_preferences_share_their_prompt(spark):
    """Chat turns are made up for the test."""
    start = [("user", "Hi"), ("assistant", "Hello <|end|>")]
    rows = [(1, [*start, ("user", "Sum?"), ("assistant", "Four")], [*start, ("user", "Sum?"), ("assistant", "Five é")]),
            (2, start, start), (3, None, start)]
    turns = "array<struct<role:string,text:string>>"
    got = {r["id"]: r for r in format_preferences(
        spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}")).collect()}
    assert got[1]["prompt_turns"] == 3 and got[1]["prompt"].endswith("Sum?<|end|>\n") and "< |end|>" in got[1]["prompt"]
    (mask,) = got[1]["rejected_mask"]
    assert got[1]["rejected"][mask["start"]:mask["end"]] == "Five é<|end|>\n"
    assert got[2]["chosen"] == got[2]["rejected"] == "" and got[3]["prompt"] == "" and got[3]["chosen_mask"] == []
