"""The corpus pipeline: from raw documents to a mixed training corpus, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` is what its predecessor kept
and ``folder`` holds the other tables, and returns a DataFrame. ``run`` writes each
stage's result to the checkpoint folder and reads it again for the next, so a lost
executor repeats a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.llm import decontamination, language_id, mixing, near_copies, secrets
from lakeledger.plans.store import stage
from lakeledger.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language can be told."""
    return language_id.keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with its secrets replaced by a mark."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents as the output shards take them, sources at their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("language ID", identify_language),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", decontaminate),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
