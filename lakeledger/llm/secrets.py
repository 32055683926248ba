"""Secret scan: credential patterns plus sliding-window entropy of random-looking strings.

Three patterns find secrets by shape: an assignment to a password-like name, an
access key id, and a long hexadecimal run. Secrets without a known shape are
found by entropy. Every long run of key characters is a candidate, unless the
allow-list explains it; a window slides over it, and the counts of the characters
inside are kept up to date by one decrement and one increment for each step. A
candidate whose best window reaches its character class's threshold becomes an
``entropy`` span.

A null text counts as empty and has no spans. Repeated rows give repeated rows.
Columns of the input other than the text never take part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm import spans

ASSIGNMENT = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

#: Strings that look random and are not secret: words, numbers, UUIDs, paths of
#: words, rows of one repeated character, and keys that say they are examples.
ALLOWED = (
    r"[A-Za-z/_=+-]+",
    r"[0-9/_=+-]+",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(.)\1+",
    r"(?i).*(example|placeholder|xxxxxx).*",
)

#: Character class: its alphabet and the least bits a character of a full window.
CLASSES = {
    "hex": ("0123456789abcdefABCDEF", 3.0),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.9),
}
WINDOW = 20


def best_window_entropy(candidate: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits a character, of any window of ``candidate``.

    The entropy of a window with counts c is log2(window) - sum(c log2 c) / window,
    so each step changes two terms of the sum.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    slots = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(alphabet), c))
    event = lambda slot, by, full: F.struct(slot.alias("slot"), F.lit(by).alias("by"), full.alias("full"))
    events = F.flatten(F.transform(F.sequence(F.lit(1), F.size(slots)), lambda i: F.when(
        i > window, F.array(event(F.element_at(slots, F.greatest(i - window, F.lit(1))), -1, F.lit(False)),
                            event(F.element_at(slots, i), 1, F.lit(True))))
        .otherwise(F.array(event(F.element_at(slots, i), 1, i == window)))))
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
                     F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def step(state: Column, e: Column) -> Column:
        count = F.get(state["counts"], e["slot"])
        total = state["sum"] + F.get(weights, count + e["by"]) - F.get(weights, count)
        return F.struct(
            F.transform(state["counts"], lambda n, k: F.when(k == e["slot"], n + e["by"]).otherwise(n))
            .alias("counts"),
            total.alias("sum"),
            F.when(e["full"], F.greatest(state["best"], F.lit(math.log2(window)) - total / window))
            .otherwise(state["best"]).alias("best"))

    return F.aggregate(events, start, step, lambda state: state["best"])


def looks_random(candidate: Column, allowed: tuple[str, ...] = ALLOWED, window: int = WINDOW) -> Column:
    """Whether a candidate passes the threshold of its class and no allow-list pattern."""
    known = F.lit(False)
    for pattern in allowed:
        known = known | candidate.rlike(f"^(?:{pattern})$")
    (hex_letters, hex_bits), (letters, bits) = CLASSES["hex"], CLASSES["base64"]
    return F.when(known, F.lit(False)).when(
        candidate.rlike("^[0-9a-fA-F]+$"), best_window_entropy(candidate, hex_letters, window) >= hex_bits
    ).otherwise(best_window_entropy(candidate, letters, window) >= bits)


def find_secrets(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``base_spans`` (by pattern) and ``secret_spans`` (those and by entropy).

    Existing columns of these two names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    value = lambda s: F.regexp_extract(s["text"], ASSIGNMENT, 2)
    names = ["_assign", "_access", "_hex", "_long"]
    patterns = [ASSIGNMENT, ACCESS_KEY, HEX_RUN, CANDIDATE]
    found = docs.drop("base_spans", "secret_spans").withColumns(
        {n: spans.matches(whole, p) for n, p in zip(names, patterns)})
    placed = [spans.located(whole, F.col(n), p, kind, rank) for rank, (n, p, kind) in enumerate(
        zip(names, patterns, ["assign", "access", "hex", "entropy"]))]
    placed[0] = F.filter(placed[0], lambda s: F.length(value(s)) >= 6)
    placed[3] = F.filter(placed[3], lambda s: looks_random(s["text"], allowed))
    return (found.withColumn("base_spans", F.concat(*placed[:3])).withColumn("_random", placed[3])
            .withColumn("secret_spans", F.concat("base_spans", "_random")).drop(*names, "_random"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; null texts stay null.

    ``n_chars``, where the table has it, follows the new text.
    """
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"))
    clean = spans.masked(F.col("text"), F.col("secret_spans"), mark)
    new = {"text": clean, "n_chars": F.length(clean)}
    return found.select(*[new.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema.fields])


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by pattern, a digest of the pattern spans, and all spans as text."""
    found = find_secrets(docs.select("doc_id", "text"))
    base, every = F.col("base_spans"), F.col("secret_spans")
    return found.select(
        "doc_id",
        *[spans.count_of(base, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(spans.listed(base), 256).alias("base_sha256"),
        spans.listed(every).alias("spans"),
        spans.count_of(every, "entropy").alias("n_entropy"))
