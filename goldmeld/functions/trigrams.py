"""Trigram sets for similarity matching.

The trigram set of a text: lower-case it, split it into maximal runs of Unicode
letters and digits, pad each run with two spaces before and one after, and take
the distinct three-character substrings.  Similarity of two texts is the size of
the intersection of their sets over the size of the union.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{N}]+"


def trigram_set(col: Column) -> Column:
    """Distinct trigrams of a text as ``array<string>``; empty for text without words,
    NULL for NULL."""
    words = F.regexp_extract_all(F.lower(col), F.lit(_WORD), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.flatten(
        F.transform(
            padded,
            lambda p: F.transform(
                F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)
            ),
        )
    )
    return F.array_distinct(grams)
