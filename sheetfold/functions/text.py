"""Cell text rules: white space, read-time null markers and placeholder tokens.

Every rule is a Spark Column expression so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space code points removed at both ends of headers and cells (the set Python's
# str.strip() uses): U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Read-time missing-value markers, matched on the untrimmed cell, case-sensitive
# (the default marker list of the pandas CSV and Excel readers).
READ_NULL_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Placeholder tokens that become null after trimming, case-sensitive.
CLEAN_NULL_TOKENS = ("", "nan", "NaN", "NULL", "null", "N/A", "n/a", "#N/A", "-")

# The same token list without the padded "n/a" rule some deployments use.
CLEAN_NULL_TOKENS_WITHOUT_NA_LOWER = ("", "nan", "NaN", "NULL", "null", "N/A", "#N/A", "-")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim the 29 white-space code points from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_null(c: Column | str, markers: tuple[str, ...] = READ_NULL_MARKERS) -> Column:
    """Null when the untrimmed cell equals a read-time marker; other values unchanged."""
    c = _col(c)
    return F.when(~c.isin(*markers), c)


def clean_cell(
    c: Column | str,
    read_markers: tuple[str, ...] = READ_NULL_MARKERS,
    tokens: tuple[str, ...] = CLEAN_NULL_TOKENS,
) -> Column:
    """parse_null, then trim, then null out placeholder tokens."""
    t = strip_ws(parse_null(c, read_markers))
    return F.when(~t.isin(*tokens), t)


def strip_ws_if_padded(c: Column) -> Column:
    """strip_ws, skipped when neither end is white space (the common case is one cheap lookup)."""
    ends = list(WHITESPACE)
    return F.when(F.substring(c, 1, 1).isin(*ends) | F.substring(c, -1, 1).isin(*ends), strip_ws(c)).otherwise(c)


def parse_null_cells(cells: Column | str, markers: tuple[str, ...] = READ_NULL_MARKERS) -> Column:
    """Array version of parse_null."""
    return F.transform(_col(cells), lambda c: parse_null(c, markers))


def clean_parsed_cells(parsed: Column, tokens: tuple[str, ...] = CLEAN_NULL_TOKENS) -> Column:
    """Trim every element, then null out placeholder tokens (input: parse_null_cells output).

    Done as two array passes so each element is trimmed exactly once.
    """
    stripped = F.transform(parsed, strip_ws_if_padded)
    return F.transform(stripped, lambda t: F.when(~t.isin(*tokens), t))


def clean_cells(
    cells: Column | str,
    read_markers: tuple[str, ...] = READ_NULL_MARKERS,
    tokens: tuple[str, ...] = CLEAN_NULL_TOKENS,
) -> Column:
    """Array version of clean_cell: parse_null, trim, placeholder tokens."""
    return clean_parsed_cells(parse_null_cells(cells, read_markers), tokens)


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (Spark's length counts code points, like Python)."""
    return F.length(_col(c)).cast("long")
