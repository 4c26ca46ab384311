"""Text helpers as column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_split_tokens(text: Column, sep: str) -> Column:
    """Split like Java's ``String.split(sep)``: trailing empty tokens are dropped,
    other empty tokens stay; an empty string gives one empty token, and a string of
    only separators gives none."""
    quoted = re.escape(sep)
    stripped = F.regexp_replace(text, rf"(?:{quoted})+\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def append_length(text: Column) -> Column:
    """``text`` followed by its length in Unicode code points; null stays null."""
    return F.concat(text, F.char_length(text).cast("string"))
