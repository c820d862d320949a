"""Text column expressions: word splitting and tokenising, kept JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six white-space characters that separate words: space, tab, LF, vertical tab,
# form feed, CR. Java's \s is exactly this set.
WHITESPACE_RUN = r"[ \t\n\u000B\f\r]+"


def words(text: Column, lower: bool = True) -> Column:
    """Array of words: (Unicode) lower-cased, split on runs of white space, empty pieces dropped."""
    src = F.lower(text) if lower else text
    # array_remove (not a lambda filter) keeps the split inside generated code.
    return F.array_remove(F.split(src, WHITESPACE_RUN, -1), "")


def space_tokens(text: Column, lower: bool = True, keep_empty: bool = False) -> Column:
    """Array of tokens split on each single space; empty tokens kept only on request."""
    src = F.lower(text) if lower else text
    parts = F.split(src, " ", -1)
    return parts if keep_empty else F.array_remove(parts, "")


def utf8(binary: Column) -> Column:
    """Bytes as UTF-8 text; what is not UTF-8 becomes the replacement character."""
    return F.make_valid_utf8(binary.cast("string"))
