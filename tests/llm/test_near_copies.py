import random

from lakeledger.llm.near_copies import group_near_copies, keep_one_of_each


def made_up_documents(seed=3):
    """Invented word sequences: originals, edited copies, a shared first line, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    line = " ".join(words[:9])
    docs = []
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([6, 30, 120]))]
        for copy in range(rng.choice([1, 2, 14])):
            own = list(text)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = rng.choice(words)
            docs.append(f"{line if base % 2 else ''}\n" + " ".join(own))
    docs += [None, "", " \t", None, "one", "ONE", "one two", "One\ttwo ", "a b c d", "a b c d", "ünicode É é",
             "x " * 3000]
    rng.shuffle(docs)
    return [(i, t) for i, t in enumerate(docs)] + [(5, docs[5])]


def expected(rows, n, percent):
    def shingles(text):
        own = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        return {tuple(own[i:i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return sorted((rows[k][0], len(sets[k]), first[group[k]]) for k in range(len(rows)))


def test_groups_equal_all_pairs(spark):
    for seed in (3,):
        rows = made_up_documents(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = sorted(tuple(r) for r in group_near_copies(docs).collect())
        assert got == expected(rows, 4, 85)


def test_family_around_the_threshold(spark):
    """A large family of texts that share most n-grams, many pairs of them just under or over the threshold."""
    rng = random.Random(8)
    original = [f"w{rng.randrange(5000)}" for _ in range(160)]
    rows = []
    for i in range(150):
        own = list(original)
        for place in rng.sample(range(len(own)), rng.choice([1, 2, 3, 4])):
            own[place] = f"new{rng.randrange(60)}"
        rows.append((i, " ".join(own)))
    wanted = expected(rows, 4, 90)
    assert 20 < len({group for *_, group in wanted}) < 140
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in group_near_copies(docs, percent=90).collect()) == wanted


def test_empty_table_and_one_of_each(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, size int")
    assert group_near_copies(empty).count() == 0
    rows = [(1, "a b c d e f", 9), (2, "A b c d e f", 8), (3, None, 7), (4, "z", 6)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, size int"))
    assert kept.columns == ["doc_id", "text", "size"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]
