"""The document vector store: one vector for each filing chunk, kept up to date by what changed.

A refresh compares the stored chunks with the current ones. Only texts that the store has nowhere, in
any filing, are embedded, each once; all others take a stored vector. Texts are matched by
their SHA-256, so whole texts are not shuffled to find one vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.filings import Embed, embed_chunks

KEY = ("accession_no", "chunk_index")


def _identified(chunks: DataFrame) -> DataFrame:
    return chunks.select(*KEY, "chunk_text", F.sha2("chunk_text", 256).alias("text_id"))


def text_vectors(chunks: DataFrame, embed: Embed | None = None) -> DataFrame:
    """(text_id, embedding) of each distinct text of ``chunks``."""
    return embed_chunks(chunks.select("chunk_text").distinct(), embed).select(
        F.sha2("chunk_text", 256).alias("text_id"), "embedding")


def new_store(chunks: DataFrame, embed: Embed | None = None) -> DataFrame:
    """``chunks`` with their vectors, as the store holds them."""
    return _identified(chunks).join(text_vectors(chunks, embed), "text_id").select(*KEY, "chunk_text", "text_id", "embedding")


def store_changes(store: DataFrame, chunks: DataFrame) -> DataFrame:
    """What turns the store's chunks into ``chunks``: one row for each chunk that differs.

    ``action`` is insert, update or delete; ``needs_vector`` says that no stored chunk has the new text.
    """
    side = lambda df, new: df.select(*KEY, *[F.when(F.lit(new == own), F.col(c)).alias(f"{name}_{c}")
                                            for name, own in (("new", True), ("old", False)) for c in ("chunk_text", "text_id")])
    both = side(_identified(chunks), True).unionByName(side(store, False)).groupBy(*KEY).agg(
        *[F.max(c).alias(c) for c in ("new_chunk_text", "new_text_id", "old_text_id")])
    changed = both.where(~F.col("new_text_id").eqNullSafe(F.col("old_text_id")))
    action = (F.when(F.col("old_text_id").isNull(), "insert").when(F.col("new_text_id").isNull(), "delete")
              .otherwise("update"))
    known = store.select(F.col("text_id").alias("new_text_id"), F.lit(True).alias("known")).distinct()
    return changed.join(known, "new_text_id", "left").select(
        *KEY, action.alias("action"), F.col("new_chunk_text").alias("chunk_text"),
        (F.col("new_text_id").isNotNull() & F.col("known").isNull()).alias("needs_vector"))


def apply_changes(affected: DataFrame, store: DataFrame, changes: DataFrame, embed: Embed | None = None) -> DataFrame:
    """The rows of ``affected``, a part of the store that holds every changed chunk, after ``changes``.

    Rows of unchanged chunks stay as they are.
    """
    written = _identified(changes.where("action != 'delete'"))
    reused = (store.select("text_id", "embedding").join(written.select("text_id"), "text_id", "left_semi")
              .dropDuplicates(["text_id"]))
    vectors = reused.unionByName(text_vectors(changes.where("needs_vector"), embed))
    gone = changes.select(*[F.col(c).alias(f"_{c}") for c in KEY])
    same = F.col("accession_no").eqNullSafe(F.col("_accession_no")) & (F.col("chunk_index") == F.col("_chunk_index"))
    return affected.join(gone, same, "left_anti").unionByName(written.join(vectors, "text_id"))
