"""Personal data: three kinds of labelers vote, and a classifier learns from their agreement.

Patterns propose candidate spans: e-mail addresses, IP addresses, card numbers,
international phone numbers, and two looser shapes (national phone numbers and
identity numbers). For each candidate

* the *rule* labeler checks what the pattern can't (octets, check digits, length),
* the *gazetteer* labeler looks up prefixes, domains and mailbox names,
* the *context* labeler reads the words just before it.

Each votes yes, no, or abstains. Nobody labels spans by hand: expectation
maximisation estimates how reliable each labeler is from how often they agree over
the whole corpus, and a logistic classifier over votes and kind is fitted to the
resulting probabilities. Both work on the counts of vote combinations, of which
there are at most ``len(KINDS) * 27``, whatever the corpus.

Spans whose rule holds are always reported. The classifier adds the others that it
finds likely, under the kind's name with ``_like``. A null text counts as empty.
Repeated rows give repeated rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm import spans
from lakeledger.plans.store import stage

NO, YES, ABSTAIN = 0, 1, 2

#: Patterns by kind. ``\G`` is where the last match ended. Possessive quantifiers
#: keep very long runs linear and off the stack.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "national_phone": r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    "identity_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Kinds that the rule labeler alone can settle.
RULED = ("email", "ip", "card", "phone")

OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
ROLE_MAILBOX = r"^(?i:no-?reply|info|support|admin|postmaster|webmaster|sales|abuse)@"
PRIVATE_ADDRESS = r"^(?:0|10|127|192\.168|169\.254|172\.(?:1[6-9]|2[0-9]|3[01]))\."
ISSUER = r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))"
CLUES = (r"(?i)(?:e-?mail|contact|phone|tel|call|mobile|fax|card|visa|iban|ssn|social security|address|"
         r"kontakt|telefon|karte|correo|tarjeta|courriel|carte)[^\p{L}]*$")
COUNTER_CLUES = r"(?i)(?:version|release|order|invoice|isbn|issn|section|part|item|ticket|build|no\.)[^\p{L}]*$"
CONTEXT = 30


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def rule_holds(kind: str, value: Column) -> Column:
    """What makes a match of ``kind`` count besides its pattern."""
    n = F.length(digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(OCTETS),
        "card": n.between(12, 19) & F.call_function("luhn_check", digits(value)),
        "phone": n.between(9, 15),
        "national_phone": F.lit(None).cast("boolean"),
        "identity_number": ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
    }[kind]


def listed_as_personal(kind: str, value: Column) -> Column:
    """The gazetteer's answer; null where it has none."""
    return {
        "email": F.when(value.rlike(ROLE_MAILBOX), False).otherwise(True),
        "ip": ~value.rlike(PRIVATE_ADDRESS),
        "card": digits(value).rlike(ISSUER),
        "phone": ~value.rlike(r"^\+0"),
        "national_phone": ~digits(value).rlike("^[01]"),
        "identity_number": F.lit(None).cast("boolean"),
    }[kind]


def _vote(answer: Column) -> Column:
    return F.when(answer.isNull(), ABSTAIN).when(answer, YES).otherwise(NO)


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``candidates``: spans with the three votes and their combination's ``key``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.drop("candidates").withColumns({f"_{k}": spans.matches(whole, p) for k, p in KINDS.items()})

    def voted(rank: int, kind: str, pattern: str) -> Column:
        def vote(s: Column) -> Column:
            before = F.substring(whole, F.greatest(s["start"] + 1 - CONTEXT, F.lit(1)).cast("int"),
                                 F.least(s["start"], F.lit(CONTEXT)).cast("int"))
            said = F.when(before.rlike(COUNTER_CLUES), False).when(before.rlike(CLUES), True)
            votes = [_vote(rule_holds(kind, s["text"])), _vote(listed_as_personal(kind, s["text"])), _vote(said)]
            return F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
                            F.lit(kind).alias("kind"), votes[0].alias("rule"),
                            F.concat_ws("/", F.lit(kind), *[v.cast("string") for v in votes]).alias("key"))

        return F.transform(spans.located(whole, F.col(f"_{kind}"), pattern, kind, rank), vote)

    placed = [voted(rank, kind, pattern) for rank, (kind, pattern) in enumerate(KINDS.items())]
    return found.withColumn("candidates", F.concat(*placed)).drop(*[f"_{k}" for k in KINDS])


def estimate_truth(counts: dict[tuple[str, tuple[int, ...]], int], rounds: int = 50) -> dict:
    """Probability that a span is personal data for each (kind, votes), by expectation maximisation.

    One confusion table per labeler (chance of each vote for true and for false
    spans), one prior per kind. Labelers start out as 80% reliable; one pseudo-count
    keeps rare votes off the extremes.
    """
    labelers = range(3)
    prior = {kind: 0.5 for kind, _ in counts}
    table = [{True: [0.1, 0.7, 0.2], False: [0.7, 0.1, 0.2]} for _ in labelers]
    truth: dict = {}
    for _ in range(rounds):
        for kind, votes in counts:
            yes = prior[kind] * math.prod(table[j][True][votes[j]] for j in labelers)
            no = (1 - prior[kind]) * math.prod(table[j][False][votes[j]] for j in labelers)
            truth[kind, votes] = yes / (yes + no)
        for kind in prior:
            own = [(truth[k], n) for k, n in counts.items() if k[0] == kind]
            prior[kind] = (1 + sum(p * n for p, n in own)) / (2 + sum(n for _, n in own))
        for j in labelers:
            for side in (True, False):
                seen = [0.2, 1.4, 0.4] if side else [1.4, 0.2, 0.4]
                for key, n in counts.items():
                    seen[key[1][j]] += n * (truth[key] if side else 1 - truth[key])
                table[j][side] = [x / sum(seen) for x in seen]
    return truth


def fit_classifier(counts: dict, truth: dict, steps: int = 300, decay: float = 1e-3) -> dict[str, float]:
    """Logistic regression on votes and kind against ``truth``; the score of every combination.

    Batch gradient descent on the weighted vote combinations.
    """
    kinds = sorted({kind for kind, _ in counts})
    size = 1 + len(kinds) + 9
    active = {key: [0, 1 + kinds.index(key[0]), *[1 + len(kinds) + 3 * j + v for j, v in enumerate(key[1])]]
              for key in counts}
    weights, total = [0.0] * size, sum(counts.values()) or 1
    score = lambda key: 1 / (1 + math.exp(-sum(weights[i] for i in active[key])))
    for _ in range(steps):
        slope = [decay * w for w in weights]
        for key, n in counts.items():
            error = (score(key) - truth[key]) * n / total
            for i in active[key]:
                slope[i] += error
        weights = [w - 2.0 * g for w, g in zip(weights, slope)]
    return {"/".join([kind, *map(str, votes)]): score((kind, votes)) for kind, votes in counts}


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id`` with ``base_spans`` (rule holds) and ``personal_spans`` (those and the classifier's)."""
    found = stage(find_candidates(docs.select("doc_id", "text")).select("doc_id", "candidates"), "personal-data")
    rows = found.select(F.explode("candidates.key").alias("key")).groupBy("key").count().collect()
    counts = {(kind, tuple(map(int, votes))): n
              for (kind, *votes), n in ((r["key"].split("/"), r["count"]) for r in rows)}
    scores = fit_classifier(counts, estimate_truth(counts))
    likely = [key for key, p in scores.items() if p >= threshold]
    ruled = lambda c: c["kind"].isin(*RULED) & (c["rule"] == YES)
    span = lambda c, kind: F.struct(c["start"].alias("start"), c["rank"].alias("rank"), c["end"].alias("end"),
                                    kind.alias("kind"))
    base = F.transform(F.filter("candidates", ruled), lambda c: span(c, c["kind"]))
    added = F.transform(F.filter("candidates", lambda c: ~ruled(c) & c["key"].isin(*likely)),
                        lambda c: span(c, F.concat(c["kind"], F.lit("_like"))))
    return found.select("doc_id", base.alias("base_spans"), F.concat(base, added).alias("personal_spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, a digest of the rule-checked spans, and all spans as text."""
    base, every = F.col("base_spans"), F.col("personal_spans")
    return find_personal_data(docs).select(
        "doc_id", *[spans.count_of(base, kind).alias(f"n_{kind}") for kind in RULED],
        F.sha2(spans.listed(base), 256).alias("base_sha256"), spans.listed(every).alias("spans"))
