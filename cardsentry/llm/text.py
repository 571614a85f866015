"""Column expressions that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case; other letters keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, pattern: str) -> Column:
    """All matches of the pattern in the lower-cased text; a null text has none."""
    found = F.regexp_extract_all(lower_ascii(text), F.lit(pattern), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def unused_name(frame: DataFrame, name: str) -> str:
    """The name, with underscores after it until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name
