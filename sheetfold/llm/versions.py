"""Fingerprints of document versions that tell which paragraphs differ: invertible Bloom lookup sketches.

Each paragraph's digest is added to three cells of a small table that keeps counts and exclusive-or sums. The
difference of two versions' tables holds only the paragraphs that differ. Cells with a single one give its digest,
which is taken out of its other cells, and so on until all are known. The counts also tell how many paragraphs differ.
When they are too many for one table, digests are dealt to groups of a few differences each, with a table for every
group, so the work grows little faster than the text. Everything is built from SQL functions, so it runs inside the
scan or shuffle that delivers the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cells of the table in a fingerprint, and of those tried one after another for a group; each a multiple of three.
SIZE = 30
GROUP_SIZES = (15, 30, 60, 120)
ROUNDS = 10
# Differences that a group should have, and the most that are left to the fingerprints' tables alone.
GROUP = 4
FEW = 15
# A paragraph is one sentence of a line. From its hundredth character on, a sentence is cut after each word of five
# characters, or after a character from the first part of the CJK ideographs: places that an edit elsewhere leaves alone.
SENTENCE_ENDS = r"[\n.!?。！？]+"
LONGEST = 100
PARAGRAPH = r"\S.{0,99}(?:$|.*?(?:(?<=\s\S{5}\s)|(?<=[\u4e00-\u51ff])|$))"

# The cells of a digest d, one in each third of a table: cell i of the third r is number 3 * i + r.
_ROWS = "array(pmod(xxhash64(d, 0L), {size} div 3), pmod(xxhash64(d, 1L), {size} div 3), pmod(xxhash64(d, 2L), {size} div 3))"

# Digests of one version, each hashed once whatever the number of cells; {n} is 1, or -1 to subtract them.
_ITEMS = "transform({digests}, d -> named_struct('n', {n}, 'key', d, 'check', xxhash64(d), 'rows', {rows}))"

# Rows outside, thirds inside, gives the cells in order and leaves only one comparison for each digest and cell.
_CELLS = """
transform(
  array({items}),
  items -> flatten(transform(sequence(0L, {size} div 3 - 1), row -> transform(array(0, 1, 2), third -> aggregate(
    filter(items, i -> i.rows[third] = row),
    named_struct('n', 0L, 'key', 0L, 'check', 0L),
    (cell, i) -> named_struct('n', cell.n + i.n, 'key', cell.key ^ i.key, 'check', cell.check ^ i.check))))))[0]"""

_SUBTRACTED = "zip_with({mine}, {theirs}, (a, b) -> named_struct('n', a.n - b.n, 'key', a.key ^ b.key, 'check', a.check ^ b.check))"

# One round: take every paragraph that is alone in a cell out of all its cells, and count it for its version. Each is in
# three cells, so all cells' keys together give the exclusive-or of all paragraphs left: when those found give the same,
# none remain, and no cells are kept. When none is alone, no further round helps, and the cells become null.
_PEEL = """
transform(
  array(transform(
    array(filter(state.cells, c -> abs(c.n) = 1 AND c.check = xxhash64(c.key))),
    alone -> named_struct(
      'mine', array_distinct(transform(filter(alone, c -> c.n = 1), c -> c.key)),
      'theirs', array_distinct(transform(filter(alone, c -> c.n = -1), c -> c.key))))[0]),
  new -> named_struct(
    'cells', CASE
      WHEN size(new.mine) + size(new.theirs) = 0 THEN NULL
      WHEN aggregate(state.cells, 0L, (keys, c) -> keys ^ c.key) = aggregate(new.mine || new.theirs, 0L, (keys, key) -> keys ^ key)
        THEN filter(state.cells, c -> false)
      ELSE {rest} END,
    'mine', state.mine || new.mine, 'theirs', state.theirs || new.theirs))[0]"""

_EMPTY = "forall(state.cells, c -> c.n = 0 AND c.key = 0)"

# The paragraphs that a difference of two tables holds; null when it doesn't give them all.
_RECOVERED = """
aggregate(
  sequence(1, {rounds}),
  named_struct('cells', {cells}, 'mine', CAST(array() AS ARRAY<BIGINT>), 'theirs', CAST(array() AS ARRAY<BIGINT>)),
  (state, i) -> IF(coalesce({empty}, true), state, {peel}),
  state -> IF({empty}, named_struct('mine', state.mine, 'theirs', state.theirs), NULL))"""

# A differing paragraph changes a cell's count by one in {row} cases; the spread of the counts shows how many did.
_ESTIMATE = """
aggregate({cells}, 0.0D, (sum, c) -> sum + pow(c.n - (size({mine}) - size({theirs})) / {row}D, 2),
  sum -> sum / (3 * (1 - 1 / {row}D)))"""

# Deal both versions' digests to {ways} groups by some of their bits.
_DEALT = """
transform(sequence(0, {ways} - 1), g -> named_struct(
  'mine', filter({pair}.mine, d -> pmod({bits}, {ways}) = g), 'theirs', filter({pair}.theirs, d -> pmod({bits}, {ways}) = g)))"""


def paragraph_digests(text: Column) -> Column:
    """Digests of a text's distinct paragraphs, in order; none for a null or empty text."""

    def cut(sentence: Column) -> Column:
        long = F.regexp_extract_all(sentence, F.lit(f"(?s){PARAGRAPH}"), F.lit(0))
        return F.when(F.length(sentence) > LONGEST, long).otherwise(F.array(sentence))

    found = F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), SENTENCE_ENDS), cut))
    whole = F.transform(found, lambda p: F.trim(p, F.lit(" \t\r\f\v")))
    return F.array_distinct(F.transform(F.filter(whole, lambda p: p != ""), lambda p: F.xxhash64(p)))


def _items(digests: str, size: int, sign: str = "1L") -> str:
    return _ITEMS.format(digests=digests, n=sign, rows=_ROWS.format(size=size))


def _difference_of(pair: str, size: int) -> str:
    """The digests of ``pair.mine`` added and those of ``pair.theirs`` subtracted."""
    return f"{_items(f'{pair}.mine', size)} || {_items(f'{pair}.theirs', size, '-1L')}"


def cells(digests: str, size: int = SIZE) -> Column:
    """The lookup table of ``size`` cells for a column of paragraph digests."""
    return F.expr(_CELLS.format(items=_items(digests, size), size=size))


def fingerprint(table: str) -> Column:
    """A lookup table as text: count, digests and checks of every cell in hexadecimal."""
    return F.expr(f"array_join(transform({table}, c -> concat(hex(c.n), '.', hex(c.key), '.', hex(c.check))), ' ')")


def _recovered(cells: str, size: int) -> str:
    found = _CELLS.format(items=_difference_of("new", size), size=size)
    peel = _PEEL.format(rest=_SUBTRACTED.format(mine="state.cells", theirs=found))
    return _RECOVERED.format(cells=cells, rounds=ROUNDS, empty=_EMPTY, peel=peel)


def _group_difference() -> str:
    """The differing digests of the group ``part``: larger tables are tried until one gives them all.

    Digests that even the largest can't tell apart are compared as they are.
    """
    tries = [_recovered(_CELLS.format(items=_difference_of("part", size), size=size), size) for size in GROUP_SIZES]
    tries.append("named_struct('mine', array_except(part.mine, part.theirs), 'theirs', array_except(part.theirs, part.mine))")
    return f"coalesce({', '.join(tries)})"


def differing(mine: str, theirs: str, my_cells: str, their_cells: str) -> Column:
    """The digests that only one of two columns of digests has: a struct of ``mine`` and ``theirs``.

    ``my_cells`` and ``their_cells`` are the columns' tables of the first size. They settle a few differences, whatever
    the number of paragraphs. Otherwise digests are dealt to groups in two steps, each into as many ways as the square
    root of the groups needed.
    """
    table = _SUBTRACTED.format(mine=my_cells, theirs=their_cells)
    estimate = _ESTIMATE.format(cells="table", mine=mine, theirs=theirs, row=SIZE // 3)
    first = _DEALT.format(pair="whole", bits="d", ways="ways")
    second = _DEALT.format(pair="half", bits="shiftrightunsigned(d, 32)", ways="ways")
    groups = f"transform(flatten(transform({first}, half -> {second})), part -> {_group_difference()})"
    joined = f"transform(array({groups}), found -> named_struct('mine', flatten(found.mine), 'theirs', flatten(found.theirs)))[0]"
    whole = f"named_struct('mine', {mine}, 'theirs', {theirs}, 'ways', CAST(greatest(1, round(sqrt(estimate / {GROUP}))) AS INT))"
    dealt = f"transform(array({whole}), whole -> {joined.replace('ways', 'whole.ways')})[0]"
    small = f"IF(estimate <= {FEW}, {_recovered('table', SIZE)}, NULL)"
    return F.expr(f"transform(array({table}), table -> transform(array({estimate}), estimate -> coalesce({small}, {dealt}))[0])[0]")


def likeness(mine: str, difference: str) -> Column:
    """The share of two versions' paragraphs that both have; 1 for two versions without any."""
    union = f"(size({mine}) + size({difference}.theirs))"
    return F.expr(f"IF({union} = 0, 1.0D, CAST(size({mine}) - size({difference}.mine) AS DOUBLE) / {union})")


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` from the following row by ``key``; the last row is followed by the first.

    Null keys come first, and rows with one key follow each other by their columns' digest. Keys are dealt into
    ranges, one for each shuffle partition, so no task sees more than its range; the first row of each range is
    found from the keys alone.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 1000)).first()[0] or []
    bucket = F.size(F.filter(F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<long>"), lambda cut: cut <= F.col(key)))
    rows = docs.withColumn("bucket", F.when(F.col(key).isNull(), 0).otherwise(bucket)).withColumn("tie", F.xxhash64(*columns))
    order = [F.col(key).asc_nulls_first(), F.col("tie")]
    # The least key of each range, then the row that has it: at most one per range, so this stays small.
    ranked = F.struct(F.col(key).isNotNull().alias("known"), F.col(key).alias("key"), F.col("tie"))
    heads = rows.groupBy("bucket").agg(F.min(ranked).alias("head")).select("bucket", "head.key", "head.tie")
    after = Window.orderBy("bucket")
    heads = heads.withColumn("before", F.lag("bucket").over(after))
    last = rows.agg(F.max("bucket").alias("last"))
    heads = heads.crossJoin(F.broadcast(last)).select(F.coalesce("before", "last").alias("bucket"), "key", "tie")
    heads = rows.select(F.col(key).alias("key"), "tie", *columns).join(
        F.broadcast(heads.withColumnsRenamed({"key": "head_key", "tie": "head_tie"})),
        F.col("key").eqNullSafe(F.col("head_key")) & (F.col("tie") == F.col("head_tie")),
    ).dropDuplicates(["bucket"]).select("bucket", *[F.col(c).alias(f"head_{c}") for c in columns])
    within = Window.partitionBy("bucket").orderBy(*order)
    rows = rows.select("*", *[F.lead(c).over(within).alias(f"next_{c}") for c in columns], F.lead("tie").over(within).isNull().alias("ends"))
    rows = rows.join(heads, "bucket")
    return rows.select(*docs.columns, *[F.when(F.col("ends"), F.col(f"head_{c}")).otherwise(F.col(f"next_{c}")).alias(f"next_{c}") for c in columns])


def compare_versions(docs: DataFrame, others: list[str], text: str = "text") -> DataFrame:
    """Add fingerprints of ``text`` and of every column in ``others``, and how alike they are to ``text``.

    Columns: ``text_fingerprint``, and for each other column x ``x_fingerprint``, ``x_likeness`` (the share of common
    paragraphs) and ``x_difference`` (digests of the paragraphs that only one of them has). Null texts count as empty.
    """
    columns = {"text": text} | {name: name for name in others}
    rows = docs.withColumns({f"{name} digests": paragraph_digests(F.col(column)) for name, column in columns.items()})
    rows = rows.withColumns({f"{name} cells": cells(f"`{name} digests`") for name in columns})
    rows = rows.withColumns({
        f"{name}_difference": differing("`text digests`", f"`{name} digests`", "`text cells`", f"`{name} cells`") for name in others
    })
    return rows.select(
        *docs.columns, *[fingerprint(f"`{name} cells`").alias(f"{name}_fingerprint") for name in columns],
        *[likeness("`text digests`", f"{name}_difference").alias(f"{name}_likeness") for name in others],
        *[f"{name}_difference" for name in others],
    )
