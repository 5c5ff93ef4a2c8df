"""Near copies, components and repeated passages against brute force."""

import random

import pyarrow as pa

from sheetfold.llm.components import connect
from sheetfold.llm.nearcopies import near_copies
from sheetfold.llm.passages import _edges, _marks, _triggers, _whole_triggers, remove_repeats


def components(nodes, links):
    first = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    return first


def test_components_of_random_links(spark):
    draw = random.Random(3)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 340)]
    links = [(a, b) for a, b in links if a != b]
    found = {r["node"]: r["component"] for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == components({n for link in links for n in link}, links)


def test_near_copies_equal_all_pairs(texts):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    docs = []
    for base in range(12):
        original = [draw.choice(words) for _ in range(draw.choice([1, 2, 8, 60, 200]))]
        for copy in range(6):
            changed = [draw.choice(words) if draw.random() < 0.02 * copy else word for word in original]
            docs.append((len(docs), " ".join(changed)))
    docs += [(90, None), (91, ""), (92, " \n"), (93, "W1 w2"), (94, "w1\tw2"), (95, "lone"), (96, "LONE")]

    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i : i + 2]) for i in range(max(len(found) - 1, 1))} if found else set()

    sets = {key: shingles(text) for key, text in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for block in (512, 5):
        found = near_copies(texts(docs), size=2, block=block).collect()
        assert {r["doc_id"]: r["n_shingles"] for r in found} == {key: len(s) for key, s in sets.items()}
        assert {r["doc_id"]: r["component_id"] for r in found} == components(sets, links)
    assert near_copies(texts([])).count() == 0


def brute_cut(docs, width):
    starts = {}
    for text in docs:
        for i in range(len(text) - width + 1):
            starts[text[i : i + width]] = starts.get(text[i : i + width], 0) + 1
    for text in docs:
        gone = [False] * len(text)
        for i in range(len(text) - width + 1):
            if starts[text[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        yield bytes(byte for byte, cut in zip(text, gone, strict=True) if not cut)


def test_repeated_passages_equal_brute_force(texts):
    draw = random.Random(5)
    passage = "".join(draw.choice("abc é") for _ in range(260))
    docs = [("".join(draw.choice("abcdefgh ") for _ in range(draw.randint(0, 500)))) for _ in range(20)]
    docs += [docs[0][:80] + passage + docs[1], passage[30:] + docs[2], docs[3] + passage[:231], "ab" * 300, docs[4], None, "", "x" * 199, "y" * 200, "z" * 201]
    found = {r["doc_id"]: r for r in remove_repeats(texts(list(enumerate(docs)))).collect()}
    data = [(text or "").encode() for text in docs]
    for key, kept in enumerate(brute_cut(data, 200)):
        assert bytes(found[key]["kept"]) == kept
        assert found[key]["n_bytes"] - sum(s["end"] - s["start"] for s in found[key]["removed"]) == len(kept)
    assert remove_repeats(texts([])).count() == 0


def test_common_passages_in_small_crowds_equal_brute_force(texts):
    draw = random.Random(6)
    line = "".join(draw.choice("abcdefgh ") for _ in range(230))
    docs = ["".join(draw.choice("xyz ") for _ in range(90)) + line + "".join(draw.choice("xyz ") for _ in range(90)) for _ in range(40)]
    docs += [draw.choice("xyz") * 3 + line[:70] * draw.randint(5, 30) + str(i) for i in range(20)] + [docs[0][:250], docs[1][95:]]
    for crowd in (100_000, 5):
        found = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(texts(list(enumerate(docs))), crowd=crowd).collect()}
        assert [found[key] for key in range(len(docs))] == list(brute_cut([text.encode() for text in docs], 200))


def test_work_on_a_repeated_line_grows_with_its_different_phrases(texts):
    draw = random.Random(7)
    line = "".join(draw.choice("abcdefgh ") for _ in range(70))
    docs = texts([(i, f"{i} begins " + line * 200 + f" ends {i}") for i in range(10)]).selectExpr("unhex(md5(text)) node", "text", "1L copies")
    triggers = _triggers(docs, 200)
    assert triggers.agg({"times": "sum"}).first()[0] > 1900
    assert triggers.count() < 100
    marked = docs.join(_marks(triggers), "node")
    for crowd, most in ((100_000, 100), (5, 100 * 137)):
        assert 0 < _edges(marked, 200, crowd).count() < most


def test_phrases_are_compared_in_bounded_lists():
    triggers, parts = [1] * 5 + [2] * 30 + [2] * 30 + [3] * 4 + [4] * 40, [0] * 35 + [1] * 30 + [0] * 44
    rows = pa.RecordBatch.from_pydict({"trigger": triggers, "part": parts})
    lists = list(_whole_triggers((rows.slice(at, 7) for at in range(0, len(rows), 7)), 10))
    found = [[tuple(row.values()) for batch in one for row in batch.to_pylist()] for one in lists]
    assert [row for one in found for row in one] == list(zip(triggers, parts, strict=True))
    assert [sorted(set(one)) for one in found] == [[(1, 0), (2, 0)], [(2, 1)], [(3, 0), (4, 0)]]
