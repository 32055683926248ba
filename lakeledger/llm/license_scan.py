"""Find the licences that texts name, and how freely these let the text be used.

One Aho-Corasick automaton runs over the words of each whole text and finds licence names, notice
phrases and identifier tags (``SPDX-License-Identifier:``, ``license =``). The licence expression
behind a tag, such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``, is
evaluated by a shunting-yard parser: ``or`` leaves the reader the freer choice, ``and`` binds to
the stricter, ``with`` loosens a licence by an exception.

Words are runs of letters A-Z, digits and characters beyond ASCII; A-Z count as a-z. A null or empty
text names no licence. Rows that repeat a doc_id each get their own result. Extra columns of
the input are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeledger.llm.target_sampling import WORD_BYTES
from lakeledger.llm.wordhash import column, small_batches

#: Names that always count, wherever their words stand, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further names and sentences of licence notices. Within a longer one, a shorter one doesn't count.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by 4 0": "cc-by",
    "cc by 3 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "all rights reserved": "reserved",
}
#: Words that announce a licence expression when a colon or equals sign follows.
TAGS = ("spdx license identifier", "license")
#: How freely a text under each licence may be used, from 0 to 1.
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "bsl": 0.9, "zlib": 0.9, "apache": 0.9, "cc-by": 0.9,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nd": 0.1, "cc-by-nc": 0.1,
    "reserved": 0.0,
}
#: An exception lifts a licence to this freedom at least.
EXCEPTION = 0.6
#: Identifiers begin with these, longest first; a version may follow.
FAMILIES = sorted(FREEDOM, key=len, reverse=True)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
ASSIGNED = re.compile(rb"[\"']?[ \t]*[:=][ \t]*[\"']?")
TOKEN = re.compile(rb"[ \t]*(?:([()])|([A-Za-z0-9][A-Za-z0-9.+-]*))")
OUTPUT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


class Terms(NamedTuple):
    """What an expression, or a part of it, names and allows."""

    labels: frozenset[str]
    freedom: float


def identified(name: str) -> Terms:
    """The terms behind an identifier such as ``gpl-2.0-only``; an unknown one has no label and allows nothing."""
    for family in FAMILIES:
        if name == family or name.startswith(family + "-"):
            return Terms(frozenset([family]), FREEDOM[family])
    return Terms(frozenset(), 0.0)


def combine(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":
        return Terms(left.labels, max(left.freedom, EXCEPTION) if left.labels else 0.0)
    choose = max if operator == "or" else min
    return Terms(left.labels | right.labels, choose(left.freedom, right.freedom))


def evaluate(tokens: Iterable[str]) -> Terms | None:
    """The terms of a licence expression, by the shunting-yard method.

    Reading ends at the first token that can't continue the expression. An operator without a right
    side and brackets that stay open are ignored. None: no licence stands there.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def apply_while(precedence: int) -> None:
        while waiting and PRECEDENCE.get(waiting[-1], 0) >= precedence:
            right, left = values.pop(), values.pop()
            values.append(combine(waiting.pop(), left, right))

    operand_next = True
    for token in tokens:
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and token != ")" and token not in PRECEDENCE:
            values.append(identified(token))
            operand_next = False
        elif not operand_next and token == ")" and "(" in waiting:
            apply_while(1)
            waiting.pop()
        elif not operand_next and token in PRECEDENCE:
            apply_while(PRECEDENCE[token])
            waiting.append(token)
            operand_next = True
        else:
            break
    while operand_next and waiting:
        operand_next = waiting.pop() == "("
    waiting[:] = [w for w in waiting if w != "("]
    apply_while(1)
    return values[-1] if values and values[-1].labels else None


def read_tokens(data: bytes, at: int) -> Iterator[str]:
    """The tokens of an expression from ``at`` on, up to the first character that can't belong to one."""
    while found := TOKEN.match(data, at):
        yield (found[1] or found[2]).decode().lower().rstrip(".")
        at = found.end()


def build_automaton() -> ahocorasick.Automaton:
    """All phrases with a space at either end, so that only whole words match; each with its number of words."""
    automaton = ahocorasick.Automaton()
    for phrase in {**NAMES, **NOTICES, **dict.fromkeys(TAGS)}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


class Scan(NamedTuple):
    """The licences of one text: number of words, (first word, label) of each name, and all terms found."""

    n_words: int
    names: list[tuple[int, str]]
    terms: list[Terms]


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> Scan:
    """Scan one whole text."""
    raw = (text or "").encode()
    clean = np.frombuffer(raw.translate(WORD_BYTES), np.uint8)
    inside = clean != 32
    after_word = np.r_[False, inside[:-1]] if len(inside) else inside
    starts = np.flatnonzero(inside & ~after_word)
    spaced = b" " + clean[inside | after_word].tobytes() + b" "
    # One character for each byte, so that places in the string are places in the bytes.
    places = [(end - len(phrase) - 1, end, phrase) for end, phrase in automaton.iter(spaced.decode("latin-1"))]
    if not places:
        return Scan(len(starts), [], [])
    spaces = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32)
    names, terms, covered = [], [], -1
    # Longer phrases first where several begin together, so that what one covers is known.
    for begin, end, phrase in sorted(places, key=lambda p: (p[0], -p[1])):
        word = int(np.searchsorted(spaces, begin))
        if phrase in NAMES:
            names.append((word, NAMES[phrase]))
        if phrase in TAGS:
            last = word + phrase.count(" ")
            assigned = ASSIGNED.match(raw, int(starts[last]) + len(phrase.split()[-1]))
            found = assigned and evaluate(read_tokens(raw, assigned.end()))
            if found:
                terms.append(found)
        elif end > covered:
            covered = end
            label = NAMES.get(phrase) or NOTICES[phrase]
            terms.append(Terms(frozenset([label]), FREEDOM[label]))
    return Scan(len(starts), names, terms)


def _scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = build_automaton()
    schema = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                        ("score", pa.float64())])
    for batch in small_batches(batches):
        rows = []
        for text in column(batch, "text"):
            scan = scan_text(text.as_py(), automaton)
            words, base = [w for w, _ in scan.names], {label for _, label in scan.names}
            labels = base.union(*(t.labels for t in scan.terms))
            rows.append({"n_words": scan.n_words, "n_base": len(words), "first_word": min(words, default=None),
                         "last_word": max(words, default=None), "base_labels": ",".join(sorted(base)),
                         "labels": ",".join(sorted(labels)), "score": min((t.freedom for t in scan.terms), default=0.0)})
        found = pa.RecordBatch.from_pylist(rows, schema)
        yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), *found.columns], ["doc_id", *schema.names])


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row for each document.

    n_words; n_base: places of the three best-known names, first_word and last_word where the first and last
    begin (words from 0), base_labels their labels; labels: those and all others found; score: how freely
    the document may be used, by its strictest licence (0 also when it names none).
    """
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(_scan_partition, OUTPUT)
