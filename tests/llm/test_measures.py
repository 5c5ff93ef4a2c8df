"""Repetition measures and version fingerprints against plain Python."""

import collections
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from sheetfold.llm.repetition import measure, repetition_rules
from sheetfold.llm.textbytes import blocks
from sheetfold.llm.versions import SENTENCE_ENDS, SIZE, cells, compare_versions, paragraph_digests, with_next
from tests.llm.conftest import by_key

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    found = WORD.findall(text or "")
    windows = collections.Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
    repeated = {j for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_measures_equal_plain_counts():
    draw = random.Random(2)
    texts = [None, "", "\n", "\n\n", " a"]
    texts += ["".join(draw.choice(["a", "b", "é ", " ", "\n", "a b a b a b\n", "#", "日\t"]) for _ in range(draw.randint(0, 60))) for _ in range(500)]
    found = [row for block in blocks(pa.array(texts), 3000) for row in zip(*(c.tolist() for c in measure(block, 5)), strict=True)]
    assert [list(row[:5]) for row in found] == [plain_measures(text) for text in texts]


def test_texts_that_repeat_a_long_passage_are_dropped(texts):
    clean = " ".join(f"w{i}" for i in range(60))
    found = by_key(repetition_rules(texts([(1, clean), (2, clean + " " + clean), (3, None), (4, "too short")])))
    assert [found[i]["kept"] for i in range(1, 5)] == [True, False, False, False]
    assert found[2]["longest_repeat"] == 60 and found[2]["repeated_share"] == 1


def test_sketches_recover_which_paragraphs_differ(spark):
    draw = random.Random(6)
    rows = [(i, *("\n".join(f"p{draw.randrange(size)}" for _ in range(size)) for _ in range(2))) for i, size in enumerate([0, 1, 5, 20, 90, 400, 3000])]
    # Few changes in a long text.
    lines = [f"line {i}" for i in range(10_000)]
    rows.append((8, "\n".join(lines), "\n".join(["new", *lines[:5000], "other", *lines[5001:]])))
    frame = spark.createDataFrame([*rows, (9, None, "a"), (10, "same\nlines", "same\nlines")], "id int, a string, b string")
    frame = compare_versions(frame, ["b"], text="a").withColumnsRenamed({"b_difference": "d", "b_likeness": "near"})
    for row in frame.select("*", paragraph_digests(frame.a).alias("x"), paragraph_digests(frame.b).alias("y")).collect():
        a, b = ({p.strip() for p in re.split(SENTENCE_ENDS, text or "")} - {""} for text in (row["a"], row["b"]))
        assert len(row["d"]["mine"]) + len(row["d"]["theirs"]) == len(set(row["x"]) ^ set(row["y"]))
        assert set(row["d"]["mine"]) == set(row["x"]) - set(row["y"]) and set(row["d"]["theirs"]) == set(row["y"]) - set(row["x"])
        assert row["near"] == (len(a & b) / len(a | b) if a | b else 1)


def test_versions_of_short_and_unpunctuated_texts_share_paragraphs(spark):
    draw = random.Random(8)
    run = lambda n: " ".join("".join(draw.choice("abcdefg") for _ in range(draw.randint(1, 9))) for _ in range(n))
    ideographs = lambda n: "".join(chr(draw.randrange(0x4E00, 0x6000)) for _ in range(n))
    same, more, far = run(300), ideographs(600), run(300)
    rows = [("One cat. Two dogs. Three", "One cat. Two birds"), (f"{same} {run(200)}", f"{same} {run(200)}"), (f"{run(90)} {same}", f"{run(70)} {same}"), (more + ideographs(300), more + ideographs(300)), (same, far), ("A b. ", "C d. ")]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id int, a string, b string")
    near = {row["id"]: row["b_likeness"] for row in compare_versions(frame, ["b"], text="a").collect()}
    assert all(near[i] > 0.2 for i in range(4)) and near[4] == near[5] == 0


def test_cells_hold_the_digests_that_belong_to_them(spark):
    lines = "\n".join(f"line {i}" for i in range(70))
    frame = spark.createDataFrame([(1, None), (2, ""), (3, "one"), (4, "one\none\ntwo"), (5, lines)], "id int, text string")
    frame = frame.select("id", paragraph_digests(frame.text).alias("digests"))
    filled = frame.select("id", cells("digests").alias("cells"))
    # The same tables, grouped from one row for each digest and third.
    placed = frame.select("id", F.explode("digests").alias("d")).select(
        "id", "d", F.explode(F.array(*[F.expr(f"3 * pmod(xxhash64(d, {third}L), {SIZE // 3}) + {third}") for third in range(3)])).alias("at"))
    grouped = placed.groupBy("id", "at").agg(F.count("d").alias("n"), F.bit_xor("d").alias("key"), F.bit_xor(F.xxhash64("d")).alias("check"))
    expected = {(row["id"], row["at"]): (row["n"], row["key"], row["check"]) for row in grouped.collect()}
    for row in filled.collect():
        assert [tuple(cell) for cell in row["cells"]] == [expected.get((row["id"], at), (0, 0, 0)) for at in range(SIZE)]
    # A digest is compared with every cell, so that comparison must not compute where the cell is.
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert "filter(" in plan and " % " not in plan and " div " not in plan


def test_next_text_follows_the_key_and_wraps_around(texts):
    keys = [5, 90, 7, 1000, 6, 12]
    found = {r["doc_id"]: r["next_text"] for r in with_next(texts([(k, f"t{k}") for k in keys]), ["text"]).collect()}
    keys.sort()
    assert found == {k: f"t{n}" for k, n in zip(keys, [*keys[1:], keys[0]], strict=True)}
