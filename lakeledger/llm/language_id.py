"""Language identification by compression.

A text compresses best next to text of its own language. Every language gets
raw-content zstandard dictionaries, made of snippets of labelled texts; a text is
encoded with each, and the language with the smallest output wins. Case and
everything but letters are levelled first, so capitals, tables and noise characters
don't count.

A dictionary saves about the same number of bytes on any text, so long texts are encoded
in pieces, each with fresh dictionaries. The sizes of all pieces are added up; the
margin between languages then doesn't shrink with the length of the text.

A quick pass with one dictionary a language settles most texts. Short texts and
those with a small margin are measured again with stronger compression, over all
dictionaries. What is still narrow then is rejected.

Defined results: a text that is null or has no letter is ``und``, with score 0, and
rejected. Texts of fewer than ``LEAST_LETTERS`` letters hold too little to compress:
they get their likeliest language and are never rejected. Languages that tie rank by
number of labelled rows. Without any labelled text every text is ``und``. Repeated rows
each get the same result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: The model is fitted on at most DICTIONARIES * SNIPPETS labelled rows a language, of
#: which SNIPPET_CHARS characters each are used, whatever the size of the corpus.
DICTIONARIES = 3
SNIPPETS = 130
SNIPPET_CHARS = 500
QUICK_LEVEL, STRONG_LEVEL = 5, 12
#: Bytes encoded at a time.
PIECE = 1 << 14
#: Texts under so many bytes, or with a quick margin under this, are measured again.
SHORT_BYTES, SURE = 400, 0.06
NARROW = 0.01
LEAST_LETTERS = 40

NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    return NOT_LETTERS.sub(" ", f" {text.lower()} ")


def fit_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> list[tuple[str, list[bytes]]]:
    """(language, dictionaries) from the most to the least frequent language.

    The snippets are those of the texts with the smallest hashes, each text once, so the
    same rows give the same model in any order and partitioning, and copies don't fill it.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("key")).dropna()
    wanted = DICTIONARIES * SNIPPETS
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("key").alias("texts"))
    # Hashes are spread evenly, so a bound on them leaves about twice the texts wanted, however many a language has.
    bound = F.lit(float(-(1 << 63))) + float(1 << 64) * F.least(F.lit(1.0), 2.0 * wanted / F.col("texts"))
    few = (rows.join(F.broadcast(sizes), "lang").where(F.col("key") <= bound)
           .groupBy("lang", "key").agg(F.min(F.substring("text", 1, SNIPPET_CHARS)).alias("snippet")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = few.withColumn("place", place).where(F.col("place") <= wanted)
    snippets: dict[str, list[str]] = {r["lang"]: [] for r in sizes.orderBy(F.desc("n"), "lang").collect()}
    for r in chosen.orderBy("lang", "place").collect():
        snippets[r["lang"]].append(letters_only(r["snippet"]))
    return [(k, ["".join(own[i::DICTIONARIES]).encode() for i in range(DICTIONARIES)]) for k, own in snippets.items()]


class Identifier:
    """Encodes texts with every language's dictionaries and compares the sizes."""

    def __init__(self, dictionaries: list[tuple[str, list[bytes]]]):
        self.names = [name for name, _ in dictionaries]
        self.quick = [self._encoders(own[:1], QUICK_LEVEL) for _, own in dictionaries]
        self.strong = [self._encoders(own, STRONG_LEVEL) for _, own in dictionaries]

    @staticmethod
    def _encoders(contents: list[bytes], level: int) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in contents:
            words = zstandard.ZstdCompressionDict(content or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            out.append(zstandard.ZstdCompressor(level=level, dict_data=words, write_content_size=False,
                                                write_checksum=False, write_dict_id=False))
        return out

    def _compare(self, content: bytes, encoders: list) -> tuple[str, float]:
        """The language with the smallest output, and by what share it beats the next."""
        pieces = [content[at:at + PIECE] for at in range(0, len(content), PIECE)]
        sizes = [sum(len(e.compress(piece)) for e in own for piece in pieces) for own in encoders]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = sizes[:best] + sizes[best + 1:]
        return self.names[best], 1 - sizes[best] / min(others) if others else 1.0

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """(language, margin from 0 to 1, rejected)."""
        letters = letters_only(text or "")
        if not self.names or not any(map(str.isalpha, letters)):
            return UNKNOWN, 0.0, True
        content = letters.encode("utf-8", "replace")
        name, margin = self._compare(content, self.quick)
        if len(content) < SHORT_BYTES or margin < SURE:
            name, margin = self._compare(content, self.strong)
        return name, margin, margin < NARROW and len(letters) >= LEAST_LETTERS


def identifier(dictionaries: list[tuple[str, list[bytes]]]):
    """A column function: text to struct<lang, score, rejected>."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = Identifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame([model.identify(t) for t in texts], columns=["lang", "score", "rejected"])

    return identify


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept out of the fit."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: its predicted language and score, learned from documents that aren't held out."""
    model = fit_dictionaries(docs.where(~is_held_out(F.col("doc_id"))))
    named = docs.select("doc_id", identifier(model)("text").alias("found"))
    return named.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.rejected")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose language is rejected; columns stay as they are."""
    found = identifier(fit_dictionaries(docs))("text")
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.where(~F.col("found.rejected")).select("row.*")
