"""Draw documents that look like a target text: importance resampling on hashed word runs.

1. Every run of one to ``RUN`` words falls into one of ``BUCKETS`` buckets. Counted over all
   documents and all target texts, a bucket's gain says how much likelier the target has it.
2. A document's weight is the mean gain of its runs, looked up in one array of gains.
3. Random noise of Gumbel's distribution, taken from doc_id, is added; the highest sums are then a
   draw without replacement in proportion to the likelihood ratios.
4. The sums are ranked by a distributed radix sort.

Words are runs of letters A-Z, digits and characters beyond ASCII; A-Z count as a-z. A null or empty text has no
words and weight 0. Texts shorter than ``LEAST_WORDS`` are scored but never drawn. Rows
that repeat a doc_id are separate documents with equal noise; a null doc_id counts as an
empty one and as the smallest in ties. Reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.radix_order import number_in_order
from lakeledger.llm.wordhash import column, small_batches
from lakeledger.plans.store import stage

BUCKETS = 10_000
RUN = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
#: Bytes of text taken at a time.
PART = 1 << 20

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
#: Byte by byte: A-Z to a-z, what is in no word to a space.
WORD_BYTES = bytes(b if b in _KEPT else 32 for b in bytes(range(256)).lower())


def hash_runs(text: str | None, run: int = RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the buckets of all its runs of one to ``run`` words.

    The checksum of a longer run goes on from that of the run without its last word. A long text
    is taken in parts, each with the last words of the part before.
    """
    data = (text or "").encode().translate(WORD_BYTES)
    n_words, found, last, at = 0, [np.zeros(0, np.int64)], [], 0
    while at < len(data):
        end = data.find(b" ", at + PART)
        end = len(data) if end < 0 else end
        words = last + data[at:end].split()
        n_words += len(words) - len(last)
        sums = list(map(crc32, words))
        spaced = [b" " + word for word in words]
        for length in range(1, run + 1):
            if length > 1:
                sums = list(map(crc32, spaced[length - 1:], sums[:-1]))
            found.append(np.array(sums[max(0, len(last) - length + 1):], np.int64) % buckets)
        at, last = end, words[max(0, len(words) - run + 1):]
    return n_words, np.concatenate(found)


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts each bucket has. Tasks send one number a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            found = [hash_runs(text.as_py())[1] for text in column(batch, "text")]
            counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": counts[some]})

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket 1000 times the log of how much likelier the target has it, one count added to each bucket."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigher(gain: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A partition function: each document's runs, words and mean gain, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, sizes, sums = [], [], []
            for text in column(batch, "text"):
                n_words, found = hash_runs(text.as_py())
                words.append(n_words)
                sizes.append(len(found))
                sums.append(int(gain[found].sum()))
            weights = [s // max(n, 1) for s, n in zip(sums, sizes)]
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), column(batch, "row_key"), *map(pa.array, (sizes, words, weights))],
                ["doc_id", "row_key", "n_features", "n_words", "weight"])

    return run


def _row_key() -> F.Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """One row for each document: doc_id, n_features, weight, score, rank and row_key.

    ``percent`` of the documents with at least ``LEAST_WORDS`` words are drawn; these have a rank, from 1.
    """
    gain = gains(count_buckets(docs), count_buckets(target))
    weighed = docs.select(F.col("doc_id").cast("long"), "text", _row_key()).mapInArrow(
        weigher(gain), "doc_id long, row_key long, n_features long, n_words long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    scored = stage(weighed.withColumn("score", F.col("weight") + noise), "scored-documents")
    long_enough = F.col("n_words") >= LEAST_WORDS
    eligible = scored.where(long_enough)
    drawn = eligible.count() * percent // 100
    ranked = number_in_order(eligible, [("score", True), ("doc_id", False)]).withColumn(
        "rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")
    ranked = ranked.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "row_key")


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that are drawn, all columns as they were. Equal rows are drawn together."""
    kept = resample(docs, target, percent, seed).where("rank is not null").select(F.col("row_key").alias("drawn_key"))
    return docs.join(kept, F.xxhash64(docs["doc_id"], docs["text"]) == kept["drawn_key"], "left_semi")
