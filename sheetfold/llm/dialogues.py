"""Repair of damaged conversations at the least cost, so that user and assistant take turns.

A conversation's rows are kept, given another role or deleted, and empty turns may be inserted, until its roles read
"system (once, or not at all), then user and assistant in turn", or nothing is left. Each row is a step of a shortest
path over four states (nothing yet, after system, after user, after assistant). Every path has one integer as its
weight: the high digits are its cost, and below them each row has a fixed place for the letters of its edits. The least
integer is thus the cheapest repair, and among equally cheap ones the one whose letters come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.session import ship_package

RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

START, SYSTEM, USER, ASSISTANT = range(4)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
# Edits in the order of their letters: delete, insert, keep, rename. 0 stands for the end of a repair.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, RENAME = range(1, 5)

# A row's place holds at most two inserted turns and the row's own edit, three bits each. No such group of letters
# begins another, so comparing places from the left compares the letters written one after another.
PLACE = 9
# After so many rows the paths' digits are replaced by their rank, which keeps integers short in long conversations.
BLOCK = 64
_RANK = PLACE * BLOCK
_COST = _RANK + 2

_ORDER = ["turn", "role", "text", "again"]
_SPACES = " \t\n\v\f\r"
_RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _follow(state: int) -> int:
    """The state after the next turn that may be inserted or renamed."""
    return ASSISTANT if state == USER else USER


def _place(letters: list[int]) -> int:
    first, second, third = (letters + [0, 0, 0])[:3]
    return first << 6 | second << 3 | third


@cache
def _steps(initial: str, fault: str) -> list[tuple[int, int, int, int, tuple[str, ...], str | None]]:
    """A row's possible steps: from, to, cost, place, inserted roles, and the row's role ('' as it is, None deleted).

    Only the least step between two states is listed. ``initial`` is that of the row's role.
    """
    least = {}
    for source in (START, SYSTEM, USER, ASSISTANT):
        state, inserted = source, ()
        for count in range(3):
            if count:
                state = _follow(state)
                inserted += (ROLE_NAMES[state],)
            options = [(DELETE_COST, DELETE, state, None)]
            if fault not in ("blank", "duplicate"):
                more = TRUNCATED_COST if fault == "truncated" else 0
                turn = _follow(state)
                options.append((RENAME_COST + more, RENAME, turn, ROLE_NAMES[turn]))
                if initial == ROLE_NAMES[turn][0]:
                    options.append((more, KEEP, turn, ""))
                elif initial == "s" and state == START:
                    options.append((more, KEEP, SYSTEM, ""))
            for cost, letter, target, role in options:
                step = (cost + count * INSERT_COST, _place([INSERT] * count + [letter]), inserted, role)
                if (source, target) not in least or step[:2] < least[source, target][:2]:
                    least[source, target] = step
    return [(*ends, *step) for ends, step in least.items()]


@cache
def _letters(place: int) -> str:
    return "".join(LETTERS[place >> shift & 7] for shift in (6, 3, 0) if place >> shift & 7)


class Repair:
    """The cheapest repair of one conversation, whose rows are added in order.

    Of every state's best path it keeps the weight, the letters and a running hash, so texts are never held.
    """

    def __init__(self) -> None:
        self._weight = {START: 0}
        self._hash = {START: None}
        self._audit = [None]
        self._filled = 0
        self._turns, self._least, self._last, self._before = 0, None, None, None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        """Add the next row; ``again`` tells that an earlier row has its role and text."""
        if turn is not None and turn != self._last:
            self._turns, self._last = self._turns + 1, turn
            self._least = turn if self._least is None else self._least
        content = text.rstrip(_SPACES)
        fault = "blank" if not content else "duplicate" if again else "" if content[-1] in ".!?" else "truncated"
        if fault:
            self.counts[fault] += 1
        if self._before is not None and self._before + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self._before = role[:1]

        shift = PLACE * (BLOCK - 1 - self._filled)
        best: dict[int, tuple] = {}
        for source, target, cost, place, inserted, own in _steps(role[:1], fault):
            if source in self._weight:
                weight = self._weight[source] + (cost << _COST) + (place << shift)
                if target not in best or weight < best[target][0]:
                    best[target] = weight, source, inserted, own
        self._hash = {
            target: self._extended(source, [f"{name}:" for name in inserted] + ([] if own is None else [f"{own or role}:{text}"]))
            for target, (_, source, inserted, own) in best.items()
        }
        self._weight = {target: step[0] for target, step in best.items()}
        self._filled += 1
        if self._filled == BLOCK:
            self._rank()

    def _extended(self, state: int, lines: list[str]):
        """The hash of a state's path with ``lines`` added; hashes are shared, so a changed one is a copy."""
        known = self._hash[state]
        if not lines:
            return known
        data = "\n".join(lines).encode()
        if known is None:
            return hashlib.sha256(data)
        known = known.copy()
        known.update(b"\n" + data)
        return known

    def _written(self, weight: int):
        """The letters of a path: those before this block, and those in it."""
        places = (weight >> PLACE * (BLOCK - 1 - i) & (1 << PLACE) - 1 for i in range(min(self._filled + 1, BLOCK)))
        return self._audit[weight >> _RANK & 3], "".join(map(_letters, places))

    def _rank(self) -> None:
        """Replace the digits of all paths by their order, which decides between them from here on."""
        digits = (1 << _COST) - 1
        order = sorted(self._weight, key=lambda state: self._weight[state] & digits)
        self._audit = [self._written(self._weight[state]) for state in order]
        self._weight = {state: self._weight[state] >> _COST << _COST | rank << _RANK for rank, state in enumerate(order)}
        self._filled = 0

    def result(self) -> tuple:
        """Gaps, faults, cost, letters of the edits and the hash of what remains."""
        ends = []
        for source, weight in self._weight.items():
            inserted, state = [], source
            while state in (SYSTEM, USER):
                state = _follow(state)
                inserted.append(ROLE_NAMES[state])
            place = _place([INSERT] * len(inserted)) << PLACE * (BLOCK - 1 - self._filled)
            ends.append((weight + (len(inserted) * INSERT_COST << _COST) + place, source, inserted))
        weight, source, inserted = min(ends)
        known = self._extended(source, [f"{name}:" for name in inserted])
        parts, chain = [], self._written(weight)
        while chain:
            chain, letters = chain
            parts.append(letters)
        gaps = 0 if self._least is None else self._last - self._least + 1 - self._turns
        return gaps, *self.counts.values(), weight >> _COST, "".join(reversed(parts)), (known or hashlib.sha256()).hexdigest()


def _in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``again``: whether an earlier row of the conversation has this role and text."""
    known = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    copies = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("turn")
    return known.withColumn("again", F.row_number().over(copies) > 1)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows are taken by turn (null turns first),
    rows of one turn by role and text; null roles and texts count as one space, and rows without conv_id form a
    conversation. Columns: ``gaps`` (missing turn numbers), the rows whose first fault is being ``blank``,
    ``duplicate`` (of an earlier row's role and text) or ``truncated`` (no end mark), ``illegal`` successions of roles,
    the repair's ``cost``, its ``audit`` (a letter for each edit: keep, rename, delete, insert) and the
    ``repaired_sha256`` of the lines "role:text" that remain. An empty table gives no rows.

    Tasks read a conversation's rows in order and hold none of their texts, so a conversation may be of any length
    whose audit fits a row.
    """
    ship_package(turns.sparkSession)
    key = turns.schema["conv_id"]
    names = ["conv_id", *(field.split()[0] for field in _RESULT.split(", "))]
    rows = _in_order(turns).repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, done = None, None, []
        types = None
        for batch in batches:
            types = batch.schema.field("conv_id").type
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if repair is None or conv_id != current:
                    if repair:
                        done.append((current, *repair.result()))
                    current, repair = conv_id, Repair()
                repair.add(*row)
            if done:
                yield _batch(done, names, types)
                done = []
        if repair:
            yield _batch([(current, *repair.result())], names, types)

    return rows.mapInArrow(run, f"conv_id {key.dataType.simpleString()}, {_RESULT}")


def _batch(rows: list[tuple], names: list[str], key: pa.DataType) -> pa.RecordBatch:
    kinds = [key, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after their repair: conv_id, place (from 1), role, text and edit (its letter).

    ``repairs`` is the result of repair_conversations for the same ``turns``. Inserted turns have an empty text.
    """
    by_place = Window.partitionBy("conv_id").orderBy("at")
    letters = repairs.select("conv_id", F.posexplode(F.regexp_extract_all("audit", F.lit("."), F.lit(0))).alias("at", "edit"))
    letters = letters.select(
        "conv_id", "edit", F.sum((F.col("edit") != "I").cast("long")).over(by_place).alias("row"),
        F.sum((F.col("edit") != "D").cast("long")).over(by_place).alias("place"),
        F.count_if(F.col("edit") != "D").over(Window.partitionBy("conv_id")).alias("places"),
    ).where("edit != 'D'")
    # An odd number of turns starts with a system turn, which is always a kept one.
    turn = (F.col("place") - F.col("places")) % 2 == 0
    rows = _in_order(turns).withColumn("row", F.row_number().over(Window.partitionBy("conv_id").orderBy(*_ORDER)).cast("long"))
    rows = rows.select(F.col("conv_id").alias("from"), F.col("row").alias("from row"), "role", "text")
    same: Column = F.col("conv_id").eqNullSafe(F.col("from")) & (F.col("row") == F.col("from row")) & (F.col("edit") != "I")
    role = F.when(F.col("edit") == "K", F.col("role")).when(turn, "assistant").otherwise("user")
    return letters.join(rows, same, "left").select("conv_id", "place", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
