"""Preference pairs as training text: one prompt, two completions, and what to train on.

The turns that a chosen and a rejected conversation have in common from the start on
are rendered once, as the prompt. What follows becomes the two completions. Masks list
the stretches of a completion that the assistant says (code points from 0, ends
exclusive, the closing mark included); nothing else is to be trained on.

A turn is rendered as ``<|role|>``, its text and ``<|end|>``. ``<|`` inside a text gets a
space in between, so no text can start a turn. A null text counts as empty and a null
role as ``user``. Equal conversations give empty completions. A null conversation has no
turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def gather_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows of (conv_id, turn, role, text). Repeated rows count once."""
    ordered = F.array_sort(F.collect_set(F.struct(F.col("turn"), F.col("role"), F.col("text"))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns the two conversations share from the start on."""
    both = F.least(F.size(chosen), F.size(rejected))
    same = F.zip_with(F.slice(chosen, 1, both), F.slice(rejected, 1, both), lambda a, b: a.eqNullSafe(b))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(both).cast("int")


def opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("user")), F.lit("|>\n"))


def said(turn: Column) -> Column:
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(opening(t), said(t))), "")


def trained(turns: Column) -> Column:
    """The stretches of ``rendered(turns)`` that the assistant says."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("out"))

    def step(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(opening(turn))
        end = begin + F.length(said(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(done["out"], span))
                        .otherwise(done["out"]).alias("out"))

    return F.aggregate(turns, start, step, lambda done: done["out"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs`` (chosen, rejected: arrays of role and text) as prompt, two completions and their masks."""
    turns = lambda c: F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.size(c))
    out = pairs.withColumn("chosen", turns("chosen")).withColumn("rejected", turns("rejected"))
    out = out.withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    out = out.withColumn("prompt", rendered(F.slice("chosen", 1, F.col("prompt_turns"))))
    for side in ("chosen", "rejected"):
        out = out.withColumn(side, rest(side))
        out = out.withColumn(f"{side}_mask", trained(F.col(side))).withColumn(side, rendered(F.col(side)))
    return out
