"""Character spans found by regular expressions, with Spark's own functions only.

``regexp_extract_all`` gives the matches of a pattern and ``split`` the text
between them; both walk the text the same way, so laying gaps and matches end
to end gives every match's position. Positions are code points from 0, ends
exclusive.

Patterns must never match the empty string. They should not be able to start
inside a run that they have already failed on (use a look-behind), or a long run
costs the square of its length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,text:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` as strings."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def located(text: Column, found: Column, pattern: str, kind: str, rank: int) -> Column:
    """Spans of ``found``, which must be ``matches(text, pattern)``.

    ``rank`` orders kinds that start at the same place.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("out"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["hit"].alias("text"))
        return F.struct(end.alias("at"),
                        F.when(pair["hit"].isNull(), done["out"])
                        .otherwise(F.concat(done["out"], F.array(span))).alias("out"))

    placed = F.aggregate(pairs, empty, step, lambda done: done["out"])
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(SPAN))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then rank, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every stretch that spans cover replaced by ``mark``."""
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["out"])
            .otherwise(F.concat(done["out"], before, F.lit(mark))).alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), empty, step, rest)).otherwise(text)
