"""Filings by their Items: sections of the clean text, and how much an Item changed since the last filing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.text import terms

# A heading such as "Item 1A. " in text with single spaces.
HEADING = r"(?i:item) ([0-9]+[A-Za-z]?)\.(?: |\z)"
BEFORE_HEADING = rf"(?<![^ ])(?={HEADING})"


def filing_sections(clean: DataFrame) -> DataFrame:
    """The sections of each filing's text in order; ``item`` is null for text before the first heading."""
    parts = F.filter(F.split("text", BEFORE_HEADING), lambda part: part != "")
    item = F.upper(F.regexp_extract("part", "^" + HEADING, 1))
    return clean.select("accession_no", F.posexplode(parts).alias("section_index", "part")).select(
        "accession_no", "section_index", F.nullif(item, F.lit("")).alias("item"), F.trim("part").alias("section_text"))


def previous_filings(filings: DataFrame) -> DataFrame:
    """(accession_no, prev_accession_no): the company's filing of the same form for the period before, or null.

    Of several filings for one period, the one fetched last stands for it.
    """
    same = ["cik", "form_type", "period_of_report"]
    dated = filings.where(F.col("period_of_report").isNotNull()).select("accession_no", *same, "fetched_at")
    periods = dated.groupBy(*same).agg(F.max_by("accession_no", F.struct("fetched_at", "accession_no")).alias("last"))
    order = Window.partitionBy("cik", "form_type").orderBy("period_of_report")
    periods = periods.withColumn("prev_accession_no", F.lag("last").over(order))
    return dated.join(periods, same).select("accession_no", "prev_accession_no")


def filing_section_changes(sections: DataFrame, filings: DataFrame) -> DataFrame:
    """Cosine similarity of each Item's term counts with those of the same Item in the previous filing."""
    counts = (sections.where(F.col("item").isNotNull())
              .select("accession_no", "item", F.explode(terms(F.col("section_text"))).alias("term"))
              .groupBy("accession_no", "item", "term").agg(F.count("*").alias("n")))
    squares = counts.groupBy("accession_no", "item").agg(F.sum(F.col("n") * F.col("n")).alias("square"))
    items = squares.join(previous_filings(filings), "accession_no")
    earlier = lambda df, **names: df.withColumnsRenamed({"accession_no": "prev_accession_no", **names})
    pairs = items.join(earlier(squares, square="prev_square"), ["prev_accession_no", "item"], "left")
    shared = (counts.join(pairs.where(F.col("prev_square").isNotNull()), ["accession_no", "item"])
              .join(earlier(counts, n="prev_n"), ["prev_accession_no", "item", "term"])
              .groupBy("accession_no", "item").agg(F.sum(F.col("n") * F.col("prev_n")).alias("shared")))
    product = F.sqrt(F.col("square").cast("double") * F.col("prev_square"))
    alike = F.least(F.lit(1.0), F.coalesce("shared", F.lit(0)) / product)
    return pairs.join(shared, ["accession_no", "item"], "left").select(
        "accession_no", "item", "prev_accession_no", alike_or_null(alike))


def alike_or_null(alike: F.Column) -> F.Column:
    """Null where there is nothing to compare with; ``least`` alone would skip the null."""
    return F.when(F.col("prev_square").isNotNull(), alike).alias("similarity")
