"""Header rules: turn the raw header cells of a sheet into usable column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfold.functions.text import strip_ws

# Column names the consolidated table reserves for lineage (file name and sheet name).
LINEAGE_COLUMNS = ("__archivo__", "__hoja__")


def normalize_header(header: Column | str) -> Column:
    """Raw header cells -> names, keeping length and order.

    By 0-based position i: a null or empty cell becomes ``Unnamed: i``; a name equal to an
    earlier one gets the suffix ``.k`` (k = its earlier occurrences: a, a.1, a.2); then every
    name is trimmed of white space. Case and inner spaces are kept.
    """
    h = F.col(header) if isinstance(header, str) else header
    named = F.transform(
        h,
        lambda x, i: F.when(x.isNull() | (x == ""), F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(x),
    )

    def suffixed(x: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(named, 1, i), lambda y: y == x))
        return F.when(earlier > 0, F.concat(x, F.lit("."), earlier.cast("string"))).otherwise(x)

    return F.transform(F.transform(named, suffixed), lambda x: strip_ws(x))


def header_is_valid(names: Column | str) -> Column:
    """False when two names are equal or a name is reserved for lineage."""
    n = F.col(names) if isinstance(names, str) else names
    reserved = F.array(*[F.lit(x) for x in LINEAGE_COLUMNS])
    return (F.size(F.array_distinct(n)) == F.size(n)) & ~F.arrays_overlap(n, reserved)


def name_set(names: Column | str) -> Column:
    """Distinct names sorted by code point: the set a header is compared by."""
    n = F.col(names) if isinstance(names, str) else names
    return F.array_sort(F.array_distinct(n))


def missing_names(reference: Column, names: Column) -> Column:
    """Reference names absent from ``names``, sorted, without repeats."""
    return F.array_sort(F.array_except(reference, names))


def extra_names(reference: Column, names: Column) -> Column:
    """Names absent from the reference, sorted, without repeats."""
    return F.array_sort(F.array_except(names, reference))


def _quoted_list(names: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(F.transform(names, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", "), F.lit("]"))


def mismatch_detail(missing: Column, extra: Column) -> Column:
    """Ledger detail for a schema mismatch, e.g. ``Faltan: ['priority']; Sobran: ['clerk']``.

    ``Faltan`` lists the missing names and ``Sobran`` the extra ones; empty parts are omitted.
    """
    return F.concat_ws(
        "; ",
        F.when(F.size(missing) > 0, F.concat(F.lit("Faltan: "), _quoted_list(missing))),
        F.when(F.size(extra) > 0, F.concat(F.lit("Sobran: "), _quoted_list(extra))),
    )
