"""Text expressions with the character classes the jobs agree on.

Java regular expressions, DuckDB and Python disagree on ``\\s``, ``\\b`` and ``\\w`` for
non-ASCII text, so every job uses the explicit classes below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.split() and str.strip() treat as white space:
# Unicode separators plus the ASCII controls \t \n \v \f \r, the file, group, record and
# unit separators and NEXT LINE.
WS_CLASS = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"
WS_CHARS = "".join(map(chr, [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A "word run": a maximal run of letters, digits and underscores of any script.
WORD_RUN = r"[\p{L}\p{N}_]+"

# Anything that is not a letter or digit of any script.
NON_ALNUM = r"[^\p{L}\p{N}]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any script (Python ``str.strip()``)."""
    return F.btrim(col, F.lit(WS_CHARS))


def word_runs(col: Column) -> Column:
    """All maximal word runs of the text, in order."""
    return F.regexp_extract_all(col, F.lit(f"({WORD_RUN})"), 1)


def count_char(col: Column, ch: str) -> Column:
    """How many times one character occurs in the text."""
    return F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))


def join_nonempty(*parts: Column) -> Column:
    """Join parts with one space, leaving out null and empty ones ('' when none is left)."""
    return F.concat_ws(" ", *[F.nullif(p, F.lit("")) for p in parts])


def join_nonempty_array(arr: Column) -> Column:
    """Join the non-null, non-empty elements of a string array with single spaces."""
    return F.array_join(F.filter(arr, lambda x: x.isNotNull() & (x != F.lit(""))), " ")
