"""Mix sources to target weights by drawing fixed-length blocks of words.

1. The words of each source are laid end to end and packed into blocks of
   ``block_words`` words (the last one may be shorter).
2. Each source gets as many slots as its target needs. Every slot falls into an
   output shard at random, so the source counts of a shard are a multinomial draw,
   while each source's total over all shards is exactly what its target asks for.
3. Slot numbers run through a pseudorandom permutation of the source's blocks: one
   permutation for each pass over the source, so no block is taken a (k+1)th time
   before all have been taken k times.
4. Slots and the pieces of documents join on (source, block).

Everything follows from the rows and the seed, so reruns agree. Documents without
words take no slot. Rows that repeat a document are packed like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.plans.store import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 14
#: Documents of a source are numbered in so many pieces, each summed apart.
PIECES = 256
SLOT_RUN = 10_000
#: Odd multipliers of the permutation's mixing steps.
MULTIPLIERS = (1_181_783, 1_911_521, 1_475_297, 1_052_083)


def measure(docs: DataFrame) -> DataFrame:
    """Each row's size in words and where its words begin in its source.

    The running sum is taken within hash pieces of the source and the pieces' own
    sums are added, so that a source with most rows isn't one task.
    """
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("row_key"))
    sized = stage(sized.withColumn("piece", F.pmod("row_key", F.lit(PIECES)).cast("int")), "mixing-sizes")
    sums = sized.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    earlier = Window.partitionBy("source").orderBy("piece")
    sums = sums.select(F.col("source").alias("s"), F.col("piece").alias("p"),
                       (F.sum("piece_size").over(earlier) - F.col("piece_size")).alias("piece_begin"))
    within = Window.partitionBy("source", "piece").orderBy("doc_id", "row_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (sized.withColumn("upto", F.sum("size").over(within))
            .join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("piece") == F.col("p")))
            .select("doc_id", "source", "row_key", "size",
                    (F.col("piece_begin") + F.col("upto") - F.col("size")).alias("begin")))


def plan_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Each source's ``source_size`` and ``target``, one row a source.

    Sources in code point order, null last, take the weights in turn and share all
    words by weight. No target goes over ``most`` times its source: with sources
    ordered by how soon they reach that, the common level of words for a unit of
    weight is the largest that any prefix of full sources leaves to the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.pmod(turn - 1, F.lit(len(weights))) + 1).cast("int")))
    everyone = Window.partitionBy()
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everyone)
             - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everyone))
            .select("source", "source_size",
                    F.least(most * F.col("source_size").cast("double"), F.col("level") * F.col("weight"))
                    .alias("target")))


def permute(rows: DataFrame, index: str, n: str, key: str) -> DataFrame:
    """``rows`` with column ``index`` (0..n-1, n under 2^40) permuted pseudorandomly, by ``key``.

    Each round mixes the largest power of two of indexes that fits into n among
    itself (an odd multiplier, then a shifted exclusive-or) and turns the whole range.
    """
    bits = F.floor(F.log2(F.col(n) + F.lit(0.5))).cast("int")
    rows = rows.withColumn("_power", F.call_function("shiftleft", F.lit(1).cast("long"), bits))
    shift = F.greatest(F.lit(1), F.floor((F.log2("_power") + 1) / 2)).cast("int")
    for number, multiplier in enumerate(MULTIPLIERS):
        rows = rows.withColumn("_salt", F.pmod(F.xxhash64(key, F.lit(number)), F.col(n)))
        rows = rows.withColumn("_mixed", (F.col(index) * multiplier + F.col("_salt")).bitwiseAND(F.col("_power") - 1))
        mixed = F.col("_mixed").bitwiseXOR(F.call_function("shiftright", F.col("_mixed"), shift))
        rows = rows.withColumn(index, F.pmod(
            F.when(F.col(index) < F.col("_power"), mixed).otherwise(F.col(index)) + F.col("_salt"), F.col(n)))
    return rows.drop("_power", "_salt", "_mixed")


def draw_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """One row for each block drawn: source, slot, output shard and block.

    The slots of a source are its target in blocks of its mean length.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    counted = (sources.where("source_size > 0").withColumn("blocks", blocks.cast("long"))
               .withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_SLOTS))
    runs = (counted.withColumn("shards", shards.cast("long")).where("slots > 0")
            .withColumn("first", F.explode(F.expr(f"sequence(0L, slots - 1, {SLOT_RUN}L)"))))
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(tasks, "source", "first").withColumn("slot", F.explode(F.expr(
        f"sequence(first, least(first + {SLOT_RUN}L, slots) - 1)")))
    turn = F.floor(F.col("slot") / F.col("blocks")).cast("long")
    slots = (slots.withColumn("block", F.pmod("slot", "blocks"))
             .withColumn("pass_key", F.xxhash64(F.lit(seed), "source", turn)))
    shard = F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "source", "slot"), F.col("shards"))
    drawn = permute(slots, "block", "blocks", "pass_key").select("source", "slot", shard.alias("shard"), "block")
    return stage(drawn, "mixing-slots")


def cut_pieces(measured: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The part of each row that lies in each block: first word (from 0) and number of words."""
    upto = F.col("begin") + F.col("size")
    blocks = F.sequence(F.floor(F.col("begin") / block_words), F.floor((upto - 1) / block_words))
    pieces = measured.where("size > 0").withColumn("block", F.explode(blocks))
    first = F.greatest(F.col("begin"), F.col("block") * block_words)
    last = F.least(upto, (F.col("block") + 1) * block_words)
    return pieces.select(*measured.columns, "block", (first - F.col("begin")).alias("first_word"),
                         (last - first).alias("words"))


def draw_pieces(measured: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """The mix: every piece with each slot and shard that takes it, or with nulls where none does."""
    slots = draw_slots(sources, block_words, seed).withColumnsRenamed({"source": "s", "block": "b"})
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))
    return cut_pieces(measured, block_words).join(slots, same, "left").drop("s", "b")


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """The mixed corpus as text: one row for each piece of a document in a slot of a shard.

    Columns: shard, slot, doc_id, source, first_word, words and text (words joined by a
    space). Ordering a shard by source, slot and place gives its blocks.
    """
    measured = stage(measure(docs), "mixing-places")
    taken = (draw_pieces(measured, plan_sources(measured), block_words, seed).where("slot is not null")
             .groupBy("row_key").agg(F.collect_list(F.struct(
                 "shard", "slot", "first_word", "words")).alias("taken")))
    texts = docs.select("doc_id", "source", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    rows = (texts.dropDuplicates(["row_key"]).join(taken, "row_key")
            .withColumn("all_words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))))
    cut = lambda t: F.struct(t["shard"].alias("shard"), t["slot"].alias("slot"),
                             t["first_word"].alias("first_word"), t["words"].alias("words"),
                             F.array_join(F.slice("all_words", (t["first_word"] + 1).cast("int"),
                                                  t["words"].cast("int")), " ").alias("text"))
    rows = rows.select("doc_id", "source", F.explode(F.transform("taken", cut)).alias("piece"))
    return rows.select("piece.shard", "piece.slot", "doc_id", "source", "piece.first_word", "piece.words",
                       "piece.text")


def mix_report(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """Per row: its size, its source's size and target, and the words that the mix takes of it."""
    measured = stage(measure(docs), "mixing-places")
    sources = stage(plan_sources(measured), "mixing-sources")
    taken = F.sum(F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0))
    counted = (draw_pieces(measured, sources, block_words, seed)
               .groupBy(*measured.columns).agg(taken.alias("taken")))
    rows = counted.unionByName(measured.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
    sources = sources.withColumnRenamed("source", "s")
    return (rows.join(sources, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))
