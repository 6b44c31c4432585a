"""Column expressions over the words of a text: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def word_array(text: Column) -> Column:
    """The words of a text; an empty array for null, empty and blank texts."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(
        F.array().cast("array<string>"))


def window_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of each run of ``size`` words; fewer words are one run, none give none."""
    whole = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                        lambda i: F.xxhash64(*(words[i + k] for k in range(size))))
    return (F.when(F.size(words) >= size, whole)
            .when(F.size(words) > 0, F.array(F.xxhash64(words)))
            .otherwise(F.array().cast("array<bigint>")))
