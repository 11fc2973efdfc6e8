"""Decoding of list columns that were stored as Python list literals in CSV snapshots.

The snapshots hold text such as ``['a', "it's", 'tab\\there']``. Spark's JSON reader
accepts single quotes and the common escapes, so a literal becomes JSON after two
rewrites: ``\\xNN`` becomes ``\\u00NN`` and ``\\UNNNNNNNN`` becomes a ``\\u`` escape (a
surrogate pair above the Basic Multilingual Plane). Escaped backslashes are set aside
first so that ``\\\\x41`` stays a backslash followed by ``x41``.

Rule for every list column: null, '' and '[]' give an empty list; a list literal gives
its elements in order; any other text gives a one-element list holding the text
unchanged, and marks the row as a fallback.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import parse_double

# Private-use character that stands in for an escaped backslash during the rewrites.
_HOLD = "\ue000"


def _unicode_escape(hex8: Column) -> Column:
    """The JSON ``\\u`` escape (or surrogate pair) for an 8-digit hex code point."""
    cp = F.conv(hex8, 16, 10).cast("long")
    low = F.lpad(F.hex(cp), 4, "0")
    hi = F.hex(F.lit(0xD800) + F.shiftright(cp - F.lit(0x10000), 10))
    lo = F.hex(F.lit(0xDC00) + (cp - F.lit(0x10000)).bitwiseAND(F.lit(0x3FF)))
    return F.when(cp < F.lit(0x10000), F.concat(F.lit("\\u"), low)).otherwise(
        F.concat(F.lit("\\u"), hi, F.lit("\\u"), lo)
    )


def literal_to_json(col: Column) -> Column:
    """Rewrite Python-only escapes of a list literal into JSON escapes."""
    own = F.replace(col, F.lit(_HOLD), F.lit("\\ue000"))
    held = F.replace(own, F.lit("\\\\"), F.lit(_HOLD))
    hexed = F.regexp_replace(held, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    pieces = F.split(hexed, r"(?=\\U[0-9a-fA-F]{8})")
    wide = F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(
                p.rlike(r"^\\U[0-9a-fA-F]{8}"),
                F.concat(_unicode_escape(F.substring(p, 3, 8)), F.substring(p, 11, 1 << 30)),
            ).otherwise(p),
        ),
        "",
    )
    unwide = F.when(hexed.contains("\\U"), wide).otherwise(hexed)
    return F.replace(unwide, F.lit(_HOLD), F.lit("\\\\"))


# A whole list of quoted strings, with or without a comma after the last.
_STRING_LIST = (
    r"""^\s*+\[(?:\s*+(?:'(?:[^'\\]|\\[\s\S])*+'|"(?:[^"\\]|\\[\s\S])*+")\s*+(?:,|(?=\])))*+\s*+\]\s*+$"""
)


def _is_empty(col: Column) -> Column:
    return col.isNull() | (col == F.lit("")) | (col == F.lit("[]"))


def decode_string_list(col: Column, literal: str = _STRING_LIST) -> Column:
    """``struct<values: array<string>, fallback: boolean>`` for a list-literal column.

    Text that does not match ``literal`` as a whole is not a list of strings.
    """
    closed = F.regexp_replace(literal_to_json(col), r",\s*\]\s*$", "]")
    parsed = F.when(col.rlike(literal), F.from_json(closed, "array<string>", {"allowUnquotedControlChars": "true"}))
    values = (
        F.when(_is_empty(col), F.array().cast("array<string>"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.array(col))
    )
    fallback = ~_is_empty(col) & parsed.isNull()
    return F.struct(values.alias("values"), fallback.alias("fallback"))


def decode_double_list(col: Column) -> Column:
    """``struct<values: array<double>, fallback: boolean>``; non-number elements are null."""
    # Bare nan / inf names are not JSON; quote them so they decode as non-numbers.
    quoted = F.regexp_replace(col, r"(?<=[\[,\s])([+-]?(?:nan|inf))(?=\s*[\],])", "'$1'")
    strings = decode_string_list(quoted, r"^\s*\[[\s\S]*\]\s*$")
    values = F.when(_is_empty(col), F.array().cast("array<double>")).otherwise(
        F.transform(strings["values"], lambda x: parse_double(x))
    )
    return F.struct(values.alias("values"), strings["fallback"].alias("fallback"))


def string_list(col: Column) -> Column:
    """Just the decoded strings of a list-literal column."""
    return decode_string_list(col)["values"]
