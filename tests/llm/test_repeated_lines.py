import random
from collections import defaultdict

from feedlake.llm.repeated_lines import drop_repeated_lines

LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, min_chars, min_documents):
    """Rows are (id, text) with ids; what is left of each text."""
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_documents or max(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def results(spark, rows, **settings):
    table = spark.createDataFrame([(d, t, "x", 1, 2) for d, t in rows], "doc_id long, text string, doc string, position int, key_1 int")
    return sorted(tuple(r) for r in drop_repeated_lines(table, **settings).collect())


def test_matches_brute_force(spark):
    """Made-up lines: some common, some with other case or outer white space, some just too short."""
    rng = random.Random(3)
    common = [f"Shared line number {i:02d} " + "é" * (20 - i % 3) for i in range(12)]
    rows = [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "\r\n".join(common)), (1004, "\n".join(common * 50))]
    for doc in range(200):
        lines = []
        for _ in range(rng.randrange(0, 12)):
            line = rng.choice([*common, f"own {rng.random():.40f}", "short", "", " " * 60])
            lines.append(rng.choice(["", " ", "\t", " "]) + rng.choice([line, line.upper()]) + rng.choice(["", "\r", "  "]))
        rows.append((doc, "\n".join(lines)))
    assert results(spark, rows, min_chars=40, min_documents=5) == brute_force(rows, 40, 5)


def test_line_in_every_document_stays_in_the_last(spark):
    line = "a footer that every one of these documents has at its end"
    rows = [(i, f"text {i}\n{line}\n{line}") for i in range(3000)]
    got = results(spark, rows)
    assert [r[2] for r in got] == [2] * 2999 + [0]
    assert got[5] == (5, 3, 2, "text 5")


def test_rows_that_share_an_id_or_have_none(spark):
    line = "x" * 40
    rows = [(i, line) for i in range(4)] + [(3, line), (3, f"other\n{line}"), (9, "other")]
    assert all(r[2] == 0 for r in results(spark, rows)), "four ids are too few"
    rows += [(4, line), (4, f"{line}\nend")]
    assert results(spark, rows) == brute_force(rows, 40, 5)
    table = spark.createDataFrame([(None, line)] * 6, "doc_id long, text string")
    assert [tuple(r) for r in drop_repeated_lines(table).collect()] == [(None, 1, 0, line)] * 6


def test_empty_table(spark):
    assert results(spark, []) == []
