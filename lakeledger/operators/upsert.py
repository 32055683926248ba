"""Keyed upsert of a batch into a table, and resolution of overlapping batches.

``upsert`` has MERGE semantics on equality of the key columns:

* a target row whose key no source row has is kept as it is (null keys never
  match, so rows with a null key part are always kept);
* a target row whose key a source row has is replaced by that source row, once
  per matching target row, so a key already stored twice stays visible to the
  duplicate-key guard;
* a source row whose key no target row has is inserted.

The source must hold at most one row per key (``last_wins`` gives that).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sources up to this many bytes (as stored, Parquet) are broadcast, so the
# target is streamed once through a hash lookup and never shuffled. Larger
# sources use one full outer sort-merge join.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def last_wins(rows: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    A key repeated across many responses is reduced before the shuffle, and one hot
    entity is spread over its many keys. Each column has its own ``max_by``: where
    all are numbers or dates, rows are then hashed; a struct of them would have all rows sorted.
    All columns compare the same ``order`` values, so they come from one row.
    """
    keys = list(keys)
    return rows.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in rows.columns if c not in keys])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           source_bytes: int | None = None) -> DataFrame:
    """Apply ``source`` to ``target`` by key (see module doc).

    Both inputs carry the target's columns. ``source_bytes`` is the measured
    size of the (materialized) source; when given and at most
    ``BROADCAST_MAX_BYTES`` it selects the broadcast plan: each target row
    probes the broadcast source once, and the inserted keys come from an anti
    join of the source against the target keys that matched (themselves
    bounded by the source size). Without a measured size the full outer join
    is used.
    """
    keys = list(keys)
    cols = target.columns
    src = source.select(*cols)
    tgt = target.select(*cols)
    if source_bytes is not None and source_bytes <= BROADCAST_MAX_BYTES:
        marked = src.withColumn("_hit", F.lit(True))
        probed = tgt.alias("t").join(F.broadcast(marked.alias("s")), keys, "left")
        merged = probed.select(*[
            F.col(c) if c in keys else F.when(F.col("s._hit"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            for c in cols
        ])
        matched = (tgt.select(*keys).join(F.broadcast(src.select(*keys)), keys, "left_semi").distinct())
        inserted = src.join(F.broadcast(matched), keys, "left_anti")
        return merged.unionByName(inserted)
    joined = tgt.alias("t").join(src.withColumn("_hit", F.lit(True)).alias("s"),
                                 [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    return joined.select(*[
        F.when(F.col("s._hit"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols
    ])
