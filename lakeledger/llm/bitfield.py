"""A bit field of fixed size that tells tasks which keys can matter.

Keys set two bits each. A task that holds the field keeps all rows whose keys were set
and, as long as the field isn't full, few others; an exact join follows. Its size
never depends on the data, so it can be broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The field takes BITS / 8 bytes (4 MiB) in each task.
BITS = 1 << 25


def broadcast_field(keys: DataFrame, name: str) -> Broadcast:
    """The field of the bigint column ``name``. Spark builds it in pieces of 32,768 bits."""
    bit = lambda shift: F.shiftrightunsigned(name, shift).bitwiseAND(BITS - 1) + 1
    pieces = (keys.select(F.explode(F.array(bit(0), bit(32))).alias("bit"))
              .groupBy(F.call_function("bitmap_bucket_number", F.col("bit")).alias("piece"))
              .agg(F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", F.col("bit")))
                   .alias("bits")).collect())
    field = np.zeros(BITS // 8, np.uint8)
    for r in pieces:
        field[(r["piece"] - 1) * 4096:r["piece"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(field)


def may_hold(field: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Indexes of the uint64 ``keys`` that may be in the field."""

    def has(values: np.ndarray) -> np.ndarray:
        bits = values & np.uint64(BITS - 1)
        return (field.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1

    likely = np.flatnonzero(has(keys))
    return likely[has(keys[likely] >> np.uint64(32))]
