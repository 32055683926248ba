"""Benchmark decontamination with spaced seeds.

A mask such as ``1101`` looks at some words of a window and ignores the rest, so two
texts that differ in the ignored places still give the same hash. The windows of
benchmark items and of documents are hashed under a few masks and joined; around
each hit the two texts are laid over one another and the best-matching stretch is
scored, one point for an equal word and ``MISMATCH`` for another.

A bit field of fixed size holds the benchmark's hashes. Tasks test their windows
against it, so only the few that can match leave them, with the words around.

Items of fewer than 6 words, the shortest mask, match nothing; those of fewer than
``LEAST_SCORE`` must match whole. Null and empty texts match nothing. Repeated rows
count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.bitfield import broadcast_field, may_hold
from lakeledger.llm.wordhash import BASE, Words, column, hash_words, scramble, small_batches
from lakeledger.plans.store import stage

MASKS = ("1110010111", "1101101011", "1011100111", "111111")
#: Words kept on either side of a hit.
AROUND = 40
MISMATCH = -2
LEAST_SCORE = 8


def seed_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask (hashes, first words) of the windows that lie in one row."""
    row = words.rows()
    for number, mask in enumerate(MASKS):
        n = max(0, len(row) - len(mask) + 1)
        out = np.full(n, number + 1, np.uint64)
        with np.errstate(over="ignore"):
            for i, used in enumerate(mask):
                if used == "1":
                    out = (out ^ (out >> np.uint64(29))) * np.uint64(BASE) + words.hashes[i:i + n]
        whole = np.flatnonzero(row[:n] == row[len(mask) - 1:len(mask) - 1 + n])
        yield scramble(out[whole]), whole


def seed_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_key, at, seed) of benchmark items."""
    for batch in small_batches(batches):
        words, keys = hash_words(column(batch, "text")), column(batch, "item_key")
        row = words.rows()
        for seeds, at in seed_hashes(words):
            yield pa.RecordBatch.from_arrays([
                keys.take(pa.array(row[at])), pa.array((at - words.bounds[row[at]]).astype(np.int32)),
                pa.array(seeds.view(np.int64))], ["item_key", "at", "seed"])


def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_key, item_words): the word hashes of benchmark items."""
    for batch in small_batches(batches):
        words = hash_words(column(batch, "text"))
        lists = pa.ListArray.from_arrays(pa.array(words.bounds.astype(np.int32)), pa.array(words.hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([column(batch, "item_key"), lists], ["item_key", "item_words"])


def near_hits(field: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A batch function: stretches of documents around windows whose bits are set in the broadcast field."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = hash_words(column(batch, "text"))
            found, places = [], []
            for seeds, at in seed_hashes(words):
                likely = may_hold(field, seeds)
                found.append(seeds[likely])
                places.append(at[likely])
            places = np.concatenate(places)
            order = np.argsort(places, kind="stable")
            places, seeds = places[order], np.concatenate(found)[order].view(np.int64)
            if not len(places):
                continue
            row = np.searchsorted(words.bounds, places, "right") - 1
            cut = np.flatnonzero((np.diff(row) > 0) | (np.diff(places) > 2 * AROUND)) + 1
            first, last = np.r_[0, cut], np.r_[cut, len(places)]
            begin = np.maximum(places[first] - AROUND, words.bounds[row[first]])
            end = np.minimum(places[last - 1] + AROUND, words.bounds[row[first] + 1])
            yield pa.RecordBatch.from_arrays([
                *(column(batch, name).take(pa.array(row[first])) for name in ("doc_id", "row_key")),
                pa.array(begin - words.bounds[row[first]]),
                pa.array([words.hashes[b:e].view(np.int64) for b, e in zip(begin, end)], pa.list_(pa.int64())),
                pa.array([seeds[f:e] for f, e in zip(first, last)], pa.list_(pa.int64())),
                pa.array([(places[f:e] - b).astype(np.int32) for f, e, b in zip(first, last, begin)],
                         pa.list_(pa.int32())),
            ], ["doc_id", "row_key", "begin", "words", "seeds", "places"])

    return find


def best_stretch(equal: Column) -> Column:
    """The stretch of an array of booleans with the highest score: its score, first and end place."""
    zero, score = F.lit(0), lambda e: F.when(e["equal"], 1).otherwise(MISMATCH)
    state = F.struct(zero.alias("place"), zero.alias("run"), zero.alias("since"),
                     zero.alias("score"), zero.alias("first"), zero.alias("end"))

    def step(s: Column, e: Column) -> Column:
        run = F.greatest(s["run"], F.lit(0)) + score(e)
        since = F.when(s["run"] > 0, s["since"]).otherwise(s["place"])
        better = run > s["score"]
        return F.struct((s["place"] + 1).alias("place"), run.alias("run"), since.alias("since"),
                        F.when(better, run).otherwise(s["score"]).alias("score"),
                        F.when(better, since).otherwise(s["first"]).alias("first"),
                        F.when(better, s["place"] + 1).otherwise(s["end"]).alias("end"))

    return F.aggregate(F.transform(equal, lambda x: F.struct(x.alias("equal"))), state, step)


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that overlap, with the best stretch.

    Columns: doc_id, item_id, row_key (of the document's row), first_word, words, score.
    """
    items = benchmark.select("item_id", "text", F.xxhash64("item_id", "text").alias("item_key"))
    keyed = items.select("item_key", "text")
    seeds = stage(keyed.mapInArrow(seed_items, "item_key long, at int, seed long").distinct(), "benchmark-seeds")
    field = broadcast_field(seeds, "seed")
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    near = stage(texts.mapInArrow(near_hits(field), f"doc_id {doc_type}, row_key long, begin long, words array<long>, "
                                                    "seeds array<long>, places array<int>"), "near-benchmark")
    hits = near.select("row_key", "begin", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
    hits = hits.select("row_key", "begin", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    # Where the item's first word would lie in the stretch.
    laid = hits.join(seeds, "seed").select("row_key", "begin", "item_key", (F.col("place") - F.col("at")).alias("shift"))
    words = keyed.mapInArrow(item_words, "item_key long, item_words array<long>").join(
        items.select("item_key", "item_id"), "item_key").dropDuplicates(["item_key"])
    both = (laid.distinct().join(near.select("doc_id", "row_key", "begin", "words"), ["row_key", "begin"])
            .join(words, "item_key"))
    first = F.greatest(F.col("shift"), F.lit(0))
    length = F.least(F.size("words"), F.col("shift") + F.size("item_words")) - first
    equal = F.zip_with(F.slice("words", first + 1, length), F.slice("item_words", first - F.col("shift") + 1, length),
                       lambda a, b: a == b)
    best = both.withColumn("best", best_stretch(equal)).where(
        F.col("best.score") >= F.least(F.lit(LEAST_SCORE), F.size("item_words")))
    return (best.withColumn("found", F.struct(
        F.col("best.score").alias("score"), (F.col("best.end") - F.col("best.first")).alias("words"),
        (-(F.col("begin") + first + F.col("best.first"))).alias("first")))
        .groupBy("doc_id", "item_id", "row_key").agg(F.max("found").alias("found"))
        .select("doc_id", "item_id", "row_key", (-F.col("found.first")).alias("first_word"), "found.words", "found.score"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that overlap with a benchmark item; columns stay as they are."""
    found = find_overlaps(docs, benchmark).select("row_key").distinct()
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["row_key"], "left_anti")
