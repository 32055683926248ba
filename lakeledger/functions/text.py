"""Text helpers for filing documents: markup stripping, character references,
white space, words and terms.

Everything except character-reference decoding is a built-in regular
expression running inside the JVM. Decoding named and numeric references
needs the HTML5 entity table, so it is a vectorized pandas UDF over Arrow
batches calling the standard library's ``html.unescape``.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCRIPT_OR_STYLE = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
TAG = r"<[^>]*>"
WHITE_SPACE = r"(?U)\s+"
# A term: a maximal run of Unicode letters or digits.
TERM = r"[\p{L}\p{N}]+"


@F.pandas_udf(T.StringType())
def unescape_references(s: pd.Series) -> pd.Series:
    """Decode named (``&amp;``) and numeric (``&#8217;``) character references."""
    return s.map(lambda t: html.unescape(t) if isinstance(t, str) and "&" in t else t)


def collapse_space(c: Column) -> Column:
    """No-break spaces to spaces, runs of white space to one space, trimmed."""
    return F.trim(F.regexp_replace(F.translate(c, "\u00a0", " "), WHITE_SPACE, " "))


def strip_markup(c: Column) -> Column:
    """Script and style elements removed with their content; other tags become a space."""
    return F.regexp_replace(F.regexp_replace(c, SCRIPT_OR_STYLE, ""), TAG, " ")


def html_to_text(c: Column) -> Column:
    """Readable plain text of an HTML document or fragment."""
    return collapse_space(unescape_references(strip_markup(c)))


def terms(c: Column) -> Column:
    """Lower-cased terms of a text, in order."""
    return F.transform(F.regexp_extract_all(c, F.lit(TERM), 0), lambda t: F.lower(t))
