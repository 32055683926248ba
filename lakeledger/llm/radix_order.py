"""Number all rows of a table in key order by a distributed radix sort, least significant digit first.

A global sort by range needs good range bounds, and rows in many ties land in one range. Here each
pass is a stable counting sort by one digit of the composite key: rows are numbered within their
(block, digit), the sizes of these groups are summed to where each group starts, and start plus
number is the row's new place. Blocks are runs of ``BLOCK`` places, so no task
depends on how the keys are spread. Each pass is written out, so a lost executor repeats a
part of one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.plans.store import stage

DIGIT_BITS = 11
BLOCK = 1 << 14


def key_digits(rows: DataFrame, keys: list[tuple[str, bool]]) -> list[Column]:
    """The digits of the composite key, least significant first; only as many as the keys' ranges need.

    ``keys`` are integer columns, most significant first, each with True for falling order. Nulls
    count as the smallest value.
    """
    ends = rows.agg(*[f(name) for name, _ in keys for f in (F.min, F.max)]).first()
    digits = []
    for i, (name, falling) in reversed(list(enumerate(keys))):
        low, high = ends[2 * i], ends[2 * i + 1]
        if low is None:
            continue
        value, reach = F.coalesce(name, F.lit(low)).cast("long"), high - low
        if reach < 1 << 63:
            place = F.lit(high) - value if falling else value - F.lit(low)
        else:  # a difference would not fit: the bits in unsigned order
            place = value.bitwiseXOR(F.lit((1 << 63) - 1 if falling else -(1 << 63)))
        digits += [F.shiftrightunsigned(place, bit).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
                   for bit in range(0, reach.bit_length(), DIGIT_BITS)]
    return digits


def counting_sort(rows: DataFrame, digit: Column) -> DataFrame:
    """One pass: ``rows`` with new values of ``place``, ordered by ``digit``, ties as they were."""
    group = Window.partitionBy("block", "digit")
    dealt = rows.withColumn("digit", digit).withColumn("block", F.floor(F.col("place") / BLOCK))
    dealt = stage(dealt.withColumn("number", F.row_number().over(group.orderBy("place")) - 1), "radix-pass")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    sizes = dealt.groupBy("digit", "block").agg(F.count("*").alias("size"))
    in_digit = sizes.withColumn("earlier_blocks", F.coalesce(
        F.sum("size").over(before(Window.partitionBy("digit").orderBy("block"))), none))
    # One row for each value of a digit, so this window is small whatever the table.
    digits = (sizes.groupBy("digit").agg(F.sum("size").alias("size"))
              .select("digit", F.coalesce(F.sum("size").over(before(Window.orderBy("digit"))), none).alias("lower_digits")))
    starts = in_digit.join(F.broadcast(digits), "digit").select(
        "digit", "block", (F.col("lower_digits") + F.col("earlier_blocks")).alias("start"))
    return (dealt.join(starts, ["digit", "block"]).withColumn("place", F.col("start") + F.col("number"))
            .drop("digit", "block", "number", "start"))


def number_in_order(rows: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2... in the order of ``keys`` (see ``key_digits``), ties in any order.

    ``rows`` should be read from a written table, as it is read more than once.
    """
    digits = key_digits(rows, keys) or [F.lit(0)]
    placed = rows.withColumn("place", F.monotonically_increasing_id())
    for digit in digits:
        placed = counting_sort(placed, digit)
    return placed
