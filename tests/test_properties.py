"""Consolidation against a plain-Python brute force on small generated batches.

Generated cells mix padded text, placeholder tokens, read-time markers and nulls; rows repeat
across files and sheets; later files reorder the header. Everything here is made up for the test.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sheetfold.functions.text import CLEAN_NULL_TOKENS, READ_NULL_MARKERS, WHITESPACE
from sheetfold.operators.batches import StagedBatches

NAMES = ["id", "name", "city"]
CELLS = st.sampled_from([None, "", "a", " a ", "A", "-", "NA", " NA ", "n/a", " n/a ", "null", "Null", "x ", "　y", "1", "1.0", "b  c"])


def _clean(c):
    if c is None or c in READ_NULL_MARKERS:
        return None
    t = c.strip(WHITESPACE)
    return None if t in CLEAN_NULL_TOKENS else t


def brute_force(sheets, rows):
    """Keep-first consolidation of one batch, straight from the rules."""
    ordered = sorted(sheets, key=lambda s: (s["file_name"], s["sheet_ord"]))

    def has_data(s):
        return any(c is not None and c not in READ_NULL_MARKERS for r in rows if r[0] == s["sheet_uid"] for c in r[2])

    eligible = [s for s in ordered if has_data(s)]
    if not eligible:
        return []
    reference = eligible[0]["header"]
    out, seen = [], set()
    for s in eligible:
        if sorted(s["header"]) != sorted(reference):
            continue
        pos = [s["header"].index(n) for n in reference]
        for row_ord, cells in sorted({(r[1], tuple(r[2])) for r in rows if r[0] == s["sheet_uid"]}):
            values = tuple(_clean(cells[p]) if p < len(cells) else None for p in pos)
            if all(v is None for v in values) or values in seen:
                continue
            seen.add(values)
            out.append((s["file_name"], s["sheet_name"], s["sheet_ord"], row_ord, values))
    return sorted(out, key=repr)


@st.composite
def batches(draw):
    n_files = draw(st.integers(1, 3))
    sheets, rows, uid = [], [], 0
    pool = [draw(st.lists(CELLS, min_size=2, max_size=4)) for _ in range(4)]
    for f in range(n_files):
        header = NAMES if f == 0 else draw(st.permutations(NAMES))
        for sheet_ord in range(draw(st.integers(1, 2))):
            uid += 1
            sheets.append({"sheet_uid": uid, "batch_id": 1, "file_name": f"f{f}.xlsx", "sheet_ord": sheet_ord,
                           "sheet_name": f"S{sheet_ord}", "header": list(header)})
            for row_ord in range(draw(st.integers(0, 5))):
                cells = draw(st.one_of(st.sampled_from(pool), st.lists(CELLS, min_size=0, max_size=4)))
                rows.append((uid, row_ord, list(cells)))
                if draw(st.booleans()):
                    rows.append((uid, row_ord, list(cells)))  # the same row loaded twice
    return sheets, rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches())
def test_consolidation_matches_brute_force(spark, data):
    sheets, rows = data
    sdf = spark.createDataFrame(
        [(s["sheet_uid"], 1, s["file_name"], s["sheet_ord"], s["sheet_name"], s["header"], None, 0, None) for s in sheets],
        "sheet_uid long, batch_id long, file_name string, sheet_ord int, sheet_name string, header array<string>, "
        "read_error string, size_bytes long, staged_at timestamp_ntz",
    )
    rdf = spark.createDataFrame(rows, "sheet_uid long, row_ord long, cells array<string>")
    expected = brute_force(sheets, rows)
    for parts in (1, 3):
        got = StagedBatches(sdf, rdf.repartition(parts), materialize_facts=False).consolidated.collect()
        got = sorted(((r["__archivo__"], r["__hoja__"], r["sheet_ord"], r["row_ord"], tuple(r["values"])) for r in got), key=repr)
        assert got == expected


def test_consolidate_switches(spark, odd):
    from sheetfold.plans.staged import consolidate

    b = StagedBatches.from_folder(spark, odd)
    full = consolidate(b)
    assert consolidate(b, lineage=False).columns == ["batch_id", "sheet_ord", "row_ord", "values"]
    assert consolidate(b, lineage=False).count() == full.count()
    assert consolidate(b, dedup=False).count() == b.union.count() >= full.count()
    # Dedup is idempotent: the survivors contain no repeated values within a batch.
    assert full.select("batch_id", "values").distinct().count() == full.count()
