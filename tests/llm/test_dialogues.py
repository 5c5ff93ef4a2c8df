"""Conversation repair against a search through all repairs. All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re

from sheetfold.llm.dialogues import BLOCK, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Cost, letters and remaining lines of the best repair, by trying repairs in order of (cost, letters)."""
    seen, queue = set(), [(0, "", 0, "", ())]
    while queue:
        cost, letters, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, "\n".join(lines)
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles[-2:], len(letters)) in seen:
            continue
        seen.add((at, roles[-2:], len(letters)))
        options = [(3, "I", 0, r, (f"{NAMES[r]}:",)) for r in "ua"]
        if at < len(rows):
            role, text, fault = rows[at]
            options.append((4, "D", 1, "", ()))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                options.append((more, "K", 1, role[:1] or "?", (f"{role}:{text}",)))
                options += [(3 + more, "R", 1, r, (f"{NAMES[r]}:{text}",)) for r in "ua"]
        for price, letter, step, initial, line in options:
            heapq.heappush(queue, (cost + price, letters + letter, at + step, roles + initial, lines + line))


def expected(turns):
    """What a conversation's row should hold, worked out row by row."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    faults, earlier = [], set()
    for *_, role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in earlier else "" if shown[-1] in ".!?" else "truncated")
        earlier.add((role, text))
    known = {turn for there, turn, *_ in rows if there}
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, letters, lines = cheapest([(r, x, f) for (*_, r, x), f in zip(rows, faults)])
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256(lines.encode()).hexdigest()), lines


def test_repairs_equal_an_exhaustive_search(spark):
    draw = random.Random(5)
    talks = {None: [(None, None, None), (3, "user", "Hi.")]}
    for conv in range(250):
        talks[conv] = [
            (draw.choice([None, *range(6)]), draw.choice(["user", "assistant", "system", "user", "assistant", None, ""]),
             draw.choice(["Yes.", "No!", "Why? ", "and then", "", " \n", None, "é. ", "ok."]))
            for _ in range(draw.randint(1, 8))
        ]
    turns = spark.createDataFrame([(conv, *row, "other") for conv, rows in talks.items() for row in rows], SCHEMA)
    repairs = repair_conversations(turns.repartition(5)).cache()
    found = {row["conv_id"]: tuple(row)[1:] for row in repairs.collect()}
    left = {}
    for row in repaired_turns(turns, repairs).orderBy("place").collect():
        left.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    assert found.keys() == talks.keys()
    for conv, rows in talks.items():
        result, lines = expected(rows)
        assert found[conv] == result, rows
        assert "\n".join(left.get(conv, [])) == lines


def test_long_conversations_are_repaired_across_blocks(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["user", "assistant", "system"]), f"{i} {draw.choice('.?x')}") for i in range(3 * BLOCK + 5)]
    [found] = repair_conversations(spark.createDataFrame([(1, *row, "") for row in rows], SCHEMA)).collect()
    assert tuple(found)[1:] == expected(rows)[0]


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
