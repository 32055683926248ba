"""Removal of passages that repeat across documents.

Texts are cut into sentences (after ``. ! ?`` and at line breaks). Those of more than
``LONGEST`` words are cut again, before words whose hash is the smallest among their
neighbours: a passage is then cut at the same words wherever it stands. From every
sentence on, the shortest run of whole sentences with at least ``LEAST_WORDS`` words is
hashed, and runs with the same hash are joined over the whole corpus. The first one stays: that of the smallest
doc_id, then the earliest in the text. Sentences that any other one covers go. A run
that overlaps its own first occurrence stays too, or a text that repeats one phrase
would lose all of it.

Case and white space don't count. Null texts stay null and empty ones empty. Rows that
repeat both doc_id and text count as one document, and all of them get its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.llm.wordhash import BASE, Words, column, hash_words, scramble, small_batches
from lakeledger.plans.store import stage

LEAST_WORDS = 20
LONGEST = 16
#: Words on either side that decide whether an overlong sentence is cut before a word.
NEIGHBOURS = 4


def sentence_starts(words: Words) -> np.ndarray:
    """Indexes of the words that begin a sentence, over all rows."""
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64)
    begins = np.zeros(n, bool)
    begins[1:] = np.isin(words.data[words.ends[:-1] - 1], np.frombuffer(b".!?", np.uint8))
    line = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
    begins[1:] |= line[1:] > line[:-1]
    begins[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    index = np.arange(n)
    edges = np.r_[np.flatnonzero(begins), n]
    sizes = np.diff(edges)
    since, size = index - np.repeat(edges[:-1], sizes), np.repeat(sizes, sizes)
    least = (size > LONGEST) & (since >= NEIGHBOURS) & (since < size - NEIGHBOURS)
    for k in range(1, NEIGHBOURS + 1):
        least[k:] &= words.hashes[k:] < words.hashes[:-k]
        least[:-k] &= words.hashes[:-k] <= words.hashes[k:]
    since = index - np.maximum.accumulate(np.where(begins | least, index, 0))
    return np.flatnonzero(since % LONGEST == 0)


def runs(words: Words) -> tuple[np.ndarray, ...]:
    """(row, first sentence in the row, sentences, hash) of every run."""
    starts = sentence_starts(words)
    bounds = np.searchsorted(starts, words.bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    edges = np.r_[starts, len(words.hashes)]
    first = np.arange(len(starts))
    end = np.searchsorted(edges, starts + LEAST_WORDS)
    whole = end <= bounds[row + 1]
    row, first, end = row[whole], first[whole], end[whole]
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(words.hashes) + 1, BASE, np.uint64))
        inverse = np.cumprod(np.full(len(words.hashes) + 1, pow(BASE, -1, 1 << 64), np.uint64))
        sums = np.r_[np.uint64(0), np.cumsum(words.hashes * powers[:-1])]
        value = scramble((sums[edges[end]] - sums[edges[first]]) * inverse[edges[first]])
    return row, first - bounds[row], end - first, value


def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, doc_id, row_key, first, length) of every run of sentences."""
    for batch in small_batches(batches):
        row, first, length, value = runs(hash_words(column(batch, "text")))
        rows = pa.array(row)
        yield pa.RecordBatch.from_arrays([
            pa.array(value.view(np.int64)), column(batch, "doc_id").take(rows), column(batch, "row_key").take(rows),
            pa.array(first.astype(np.int32)), pa.array(length.astype(np.int32))],
            ["run", "doc_id", "row_key", "first", "length"])


@F.pandas_udf(T.StructType().add("text", "string").add("removed", T.ArrayType(T.StringType())))
def cut_sentences(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    """Each text without the sentences in ``repeats`` ((first, length) pairs), and the passages taken out."""
    out = []
    for text, spans in zip(texts, repeats):
        words = hash_words(pa.array([text], pa.large_string()))
        edges = np.r_[words.starts[sentence_starts(words)], len(words.data)]
        gone = np.zeros(len(edges) + 1, np.int64)
        for span in spans:
            gone[span["first"]] += 1
            gone[span["first"] + span["length"]] -= 1
        gone = np.r_[False, np.cumsum(gone[:-2]) > 0, False]
        turns = np.flatnonzero(gone[1:] != gone[:-1])
        raw, at, kept, removed = words.data.tobytes(), 0, [], []
        for begin, end in zip(edges[turns[::2]], edges[turns[1::2]]):
            kept.append(raw[at:begin])
            removed.append(raw[begin:end].decode().strip())
            at = end
        out.append((b"".join([*kept, raw[at:]]).decode().strip(), removed))
    return pd.DataFrame(out, columns=["text", "removed"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """(row_key, repeats): the runs of each row that are not the first of their kind."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = stage(texts.mapInArrow(
        hash_runs, f"run long, doc_id {doc_type}, row_key long, first int, length int"), "sentence-runs")
    place = F.struct("doc_id", "row_key", "first")
    firsts = found.groupBy("run").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept <> last")
    later = found.join(firsts.select("run", "kept"), "run").where(
        (F.col("row_key") != F.col("kept.row_key")) | (F.col("first") >= F.col("kept.first") + F.col("length")))
    return later.groupBy("row_key").agg(F.collect_set(F.struct("first", "length")).alias("repeats"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and the passages in ``removed``."""
    repeats = find_repeats(docs).withColumnRenamed("row_key", "_key")
    joined = docs.drop("removed").join(repeats, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_key"), "left")
    same = joined.where("repeats is null").withColumn("removed", F.array().cast("array<string>"))
    cut = joined.where("repeats is not null").withColumn("_cut", cut_sentences("text", "repeats"))
    cut = cut.withColumn("text", F.col("_cut.text")).withColumn("removed", F.col("_cut.removed")).drop("_cut")
    return same.unionByName(cut).drop("_key", "repeats")
