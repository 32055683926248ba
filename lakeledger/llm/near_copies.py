"""Exact Jaccard join of documents on word n-grams, with adaptive multi-match prefixes.

Two documents link when their sets of n-grams (distinct runs of ``WORDS`` words, as
64-bit hashes) have at least ``PERCENT`` percent of their union in common.

*Prefixes.* All sets are put in one order, common n-grams last. Sets that link must
then share an n-gram among their first few, and at least k of them when both prefixes
are k - 1 longer. A set whose prefix holds common n-grams would meet many
candidates, so it gets a longer prefix and asks for as many more matches.

*Copies.* Rows with the same set are one node. Most nodes of a large group of near
copies are joined early: in a few rounds each node tries only some partners, the most
central ones at its n-grams. After that only candidates from different
components are left to check, and all of them are checked, so no link between
components is lost. Such sets often share most of their prefixes. They become candidates at
the first n-gram that they share, not at each one, and only if enough follows it.

*Checks.* Every set has a profile: how many of its n-grams fall into each of ``BINS``
bins. Two sets share at most the sum of the smaller counts, which rules out most
candidates before any whole set is read. Even before that, each set's parity tells for
``2 * BINS`` bins whether their count is odd: sets differ in at least as many n-grams as
their parities differ in bits. So documents of one family that are too different to
link are ruled out while candidates are joined.

Results: a document with fewer than ``WORDS`` words has its whole word sequence as one
n-gram. One without words (or a null text) has none, and is linked with nothing. A row
that repeats another is linked with it. Only the column for text and doc_id take part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.bitfield import broadcast_field, may_hold
from lakeledger.llm.components import connected_components, merge_components
from lakeledger.llm.wordhash import BASE, column, hash_words, run_hashes, scramble, small_batches
from lakeledger.plans.store import stage

WORDS = 4
PERCENT = 85
#: Common n-grams are counted over all documents. The list that orders them has a fixed size.
COMMON = 1 << 17
COUNTED_AT_ONCE = 1 << 21
MOST_EXTRA = 3
EARLY_ROUNDS = 2
#: So many partners each set tries in an early round, those first that it shares most n-grams with.
PARTNERS = 2
#: How many n-grams before a shared one are compared to see whether it is the first.
LOOK_BACK = 4
BINS = 256

DESCRIBED = ["doc_id", "set_id", "size", "profile", "parity", "gram", "times"]

PARITY = pa.list_(pa.int64())

Batches = Iterator[pa.RecordBatch]


def document_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(set id, sorted distinct n-grams) of each row of a batch; the id is that of the set, 0 if empty."""
    text = hash_words(column(batch, "text"))
    grams = run_hashes(text.hashes, words)
    for begin, end in zip(text.bounds[:-1].tolist(), text.bounds[1:].tolist()):
        if end - begin >= words:
            own = np.unique(grams[begin:end - words + 1])
        else:
            own = run_hashes(text.hashes[begin:end], max(1, end - begin))
        with np.errstate(over="ignore"):
            sums = np.array([own.sum(), np.bitwise_xor.reduce(own)], np.uint64)
            key = scramble(scramble(sums[:1]) * np.uint64(BASE) + sums[1:] + np.uint64(len(own)))[0]
        yield int(key.view(np.int64)) if len(own) else 0, own


def describe(words: int) -> Callable[[Batches], Batches]:
    """A batch function: (doc_id, set_id, size, profile, parity) of each row, and (gram, times) of n-grams that repeat.

    N-grams are counted in lots of bounded size, and those met once in a lot are left
    out; a lot's copies of one set count once.
    """

    def repeated(lot: list[np.ndarray], ids: pa.DataType) -> pa.RecordBatch:
        grams, times = np.unique(np.concatenate(lot), return_counts=True)
        grams, times = grams[times > 1].view(np.int64), times[times > 1]
        none = lambda kind: pa.nulls(len(grams), kind)
        return pa.RecordBatch.from_arrays(
            [none(ids), none(pa.int64()), none(pa.int32()), none(pa.binary()), none(PARITY), pa.array(grams),
             pa.array(times.astype(np.int64))], DESCRIBED)

    def run(batches: Batches) -> Batches:
        lot, seen, held, ids = [], set(), 0, None
        for batch in small_batches(batches):
            ids = column(batch, "doc_id").type
            keys, sizes, profiles, parities = [], [], [], []
            for key, own in document_sets(batch, words):
                keys.append(key)
                sizes.append(len(own))
                counts = np.bincount((own >> np.uint64(40)).astype(np.int64) % (2 * BINS), minlength=2 * BINS)
                parities.append(np.packbits((counts & 1).astype(np.uint8)).view(np.int64))
                profiles.append(np.minimum(counts[:BINS] + counts[BINS:], 255).astype(np.uint8).tobytes())
                if key not in seen:
                    seen.add(key)
                    lot.append(own)
                    held += len(own)
            none = pa.nulls(len(keys), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(profiles, pa.binary()), pa.array(parities, PARITY), none, none], DESCRIBED)
            if held >= COUNTED_AT_ONCE:
                yield repeated(lot, ids)
                lot, seen, held = [], set(), 0
        if lot:
            yield repeated(lot, ids)

    return run


def prefixes(common: Broadcast, words: int, percent: int) -> Callable[[Batches], Batches]:
    """A batch function: (gram, set_id, size, need, rest) for the n-grams in each set's prefix.

    ``rest`` is how many n-grams of the set are left from this one on.
    """

    def run(batches: Batches) -> Batches:
        grams, places = common.value
        for batch in small_batches(batches):
            seen, out = set(), []
            for key, own in document_sets(batch, words):
                if not key or key in seen:
                    continue
                seen.add(key)
                place = np.zeros(len(own), np.int32)
                if len(grams):
                    at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                    place = np.where(grams[at] == own, places[at], 0)
                shared = -(-percent * len(own) // 100)
                length = len(own) - shared + 1
                order = np.argsort(place, kind="stable")
                costly = np.count_nonzero(place[order[:length]])
                extra = min(MOST_EXTRA, int(costly).bit_length(), shared - 1)
                out.append((key, len(own), 1 + extra, own[order[:length + extra]]))
            if out:
                keys, sizes, needs, kept = zip(*out)
                times = [len(k) for k in kept]
                rests = [np.arange(size, size - n, -1, dtype=np.int32) for size, n in zip(sizes, times)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(kept).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), times)),
                    pa.array(np.repeat(np.array(sizes, np.int32), times)),
                    pa.array(np.repeat(np.array(needs, np.int32), times)), pa.array(np.concatenate(rests))],
                    ["gram", "set_id", "size", "need", "rest"])

    return run


def may_link(percent: int) -> Callable[[Batches], Batches]:
    """A batch function: the pairs (a, b) whose profiles don't rule out a link.

    A count of 255 stands for any higher one; bins that are so full in both sets rule out nothing.
    """

    def run(batches: Batches) -> Batches:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(column(batch, c).to_pylist()), np.uint8).reshape(-1, BINS)
                           for c in ("a_profile", "b_profile"))
            most = np.minimum(left, right).sum(1, dtype=np.int64)
            sizes = sum(column(batch, c).to_numpy().astype(np.int64) for c in ("a_size", "b_size"))
            keep = (100 * most >= percent * (sizes - most)) | ((left == 255) & (right == 255)).any(1)
            yield pa.RecordBatch.from_arrays([column(batch, c).filter(pa.array(keep)) for c in "ab"], ["a", "b"])

    return run


def whole_sets(wanted: Broadcast, words: int) -> Callable[[Batches], Batches]:
    """A batch function: (set_id, grams) of rows whose ``doc_key`` may be in the field ``wanted``."""

    def run(batches: Batches) -> Batches:
        for batch in small_batches(batches):
            rows = may_hold(wanted, column(batch, "doc_key").to_numpy().view(np.uint64))
            own = dict(document_sets(batch.take(pa.array(rows)), words))
            if own:
                yield pa.RecordBatch.from_arrays([
                    pa.array(own, pa.int64()), pa.array([g.view(np.int64) for g in own.values()], pa.list_(pa.int64()))],
                    ["set_id", "grams"])

    return run


def common_grams(described: DataFrame) -> Broadcast:
    """The most frequent n-grams, sorted, each with its place from rare to frequent (from 1)."""
    top = (described.where("gram is not null").groupBy("gram").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "gram").limit(COMMON).toPandas())
    grams = top["gram"].to_numpy(np.int64).view(np.uint64)
    places = np.arange(len(grams), 0, -1, dtype=np.int32)
    order = np.argsort(grams)
    return described.sparkSession.sparkContext.broadcast((grams[order], places[order]))


def join_ends(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the other columns of ``sets`` for both, named a_... and b_..."""
    for end in "ba":
        own = sets.select(F.col("set_id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in sets.columns if c != "set_id"])
        pairs = pairs.join(own, end)
    return pairs


def check_pairs(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that link. Only sets in pairs that may link are read, each from its first document."""
    likely = stage(join_ends(pairs, nodes.select("set_id", "size", "profile"))
                   .mapInArrow(may_link(percent), "a long, b long"), "likely-links")
    ends = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = broadcast_field(ends.join(nodes, "set_id").select(F.xxhash64("first").alias("doc_key")), "doc_key")
    sets = docs.select("text", F.xxhash64("doc_id").alias("doc_key")).mapInArrow(
        whole_sets(wanted, words), "set_id long, grams array<long>")
    joined = join_ends(likely, stage(sets, "gram-sets").dropDuplicates(["set_id"]))
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    found = joined.where(100 * shared >= percent * (F.size("a_grams") + F.size("b_grams") - shared))
    return stage(found.select("a", "b"), "near-links")


def candidates(labelled: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets in different components that share as much of their prefixes as they need to."""
    mixed = labelled.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    before = Window.partitionBy("set_id").orderBy(F.desc("rest")).rowsBetween(-LOOK_BACK, -1)
    left = (labelled.join(mixed.select("gram"), "gram").withColumn("earlier", F.collect_list("gram").over(before))
            .join(nodes.select("set_id", "parity"), "set_id"))
    right = left.select("gram", *[F.col(c).alias(f"{c}_b") for c in ("set_id", "size", "rest", "label", "parity", "earlier")])
    both = F.col("size") + F.col("size_b")
    differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(2 * BINS // 64))
    # Where two sets meet first, they share at most what is left in the shorter one.
    near = ((F.col("set_id") < F.col("set_id_b")) & (F.col("label") != F.col("label_b"))
            & ((100 + percent) * F.least("rest", "rest_b") >= percent * both)
            & ((100 + percent) * differ <= (100 - percent) * both) & ~F.arrays_overlap("earlier", "earlier_b"))
    pairs = stage(left.join(right, "gram").where(near).select(F.col("set_id").alias("a"), F.col("set_id_b").alias("b"))
                  .distinct(), "near-candidates")
    prefix = labelled.groupBy("set_id").agg(F.collect_list("gram").alias("grams"), F.first("need").alias("need"))
    met = F.size(F.array_intersect("a_grams", "b_grams"))
    return join_ends(pairs, prefix).where(met >= F.least("a_need", "b_need")).select("a", "b")


def link_sets(docs: DataFrame, nodes: DataFrame, common: Broadcast, words: int, percent: int) -> DataFrame:
    """(node, component) of all sets that link with another set."""
    index = stage(docs.select("text").mapInArrow(prefixes(common, words, percent),
                                                 "gram long, set_id long, size int, need int, rest int"), "gram-prefixes")
    met = index.groupBy("gram").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    index = index.join(met.select("gram"), "gram").distinct()
    # The text that a family was made from has hardly an n-gram of its own, and most others are nearest to it.
    shared = F.count("*").over(Window.partitionBy("set_id")) / (F.col("size") * (100 - percent) / 100 + F.col("need"))
    index = stage(index.withColumn("central", shared), "shared-grams")
    sizes = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)

    components = None
    labelled = index.withColumn("label", F.col("set_id"))
    for number in range(EARLY_ROUNDS):
        turn = [F.xxhash64("label", F.lit(number)).alias("turn")] if number else []
        first = labelled.groupBy("gram").agg(F.max(F.struct(*turn, "central", "set_id", "label", "size")).alias("first"))
        tries = (labelled.join(first, "gram").where((F.col("label") != F.col("first.label"))
                                                    & sizes(F.col("size"), F.col("first.size")))
                 .groupBy(F.col("set_id").alias("b"), F.col("first.set_id").alias("a")).count()
                 .groupBy("b").agg(F.sort_array(F.collect_list(F.struct("count", "a")), False).alias("best"))
                 .select(F.explode(F.slice("best", 1, PARTNERS)).alias("best"), "b").select("best.a", "b"))
        found = check_pairs(tries, docs, nodes, words, percent)
        components = merge_components(components, found) if components else connected_components(found)
        labelled = stage(_label(index, components), "labelled-grams")

    return merge_components(components, check_pairs(candidates(labelled, nodes, percent), docs, nodes, words, percent))


def _label(index: DataFrame, components: DataFrame) -> DataFrame:
    return (index.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("label", F.coalesce("component", "set_id")).drop("component"))


def group_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles (its set's size) and component_id.

    component_id is the smallest doc_id that links lead to, its own included.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    described = stage(docs.mapInArrow(describe(words), f"doc_id {ids}, set_id long, size int, profile binary, "
                                                      "parity array<long>, gram long, times long"), "gram-sizes")
    rows = described.where("set_id is not null").select("doc_id", "set_id", "size")
    nodes = stage(described.where("size > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.first("size").alias("size"), F.first("profile").alias("profile"),
        F.first("parity").alias("parity")), "gram-nodes")
    linked = link_sets(docs, nodes, common_grams(described), words, percent).withColumnRenamed("node", "set_id")
    firsts = nodes.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = firsts.join(smallest, "component").select("set_id", "component_id")
    return rows.join(groups, "set_id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Columns stay as they are. Of rows that repeat a doc_id one stays; rows without a
    doc_id all stay.
    """
    kept = group_near_copies(docs, words, percent).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns).union(
        docs.where("doc_id is null"))
