import random
import re

import pytest

from feedlake.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, id string, bands int, component string"
LOWER = {c: c + 32 for c in range(65, 91)}


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = {i: shingle_set(t, width) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def invented_texts():
    """Random words; every third text is an earlier one with a few words changed."""
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "two words"), (7, "Two  Words"), (8, "é è"), (9, "É è")]
    for i in range(10, 150):
        if i % 3 == 0 and i > 20:
            words = (rows[rng.randrange(10, len(rows))][1]).split()
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = "changed"
        else:
            words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(30, 120))]
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, width, percent):
    rows = invented_texts()
    df = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(df, width=width, percent=percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_large_group_of_near_copies_with_outsiders(spark):
    """Copies that each differ from the original, and texts that share only most of it."""
    rng = random.Random(6)
    base = [f"b{i}" for i in range(100)]
    rows = []
    for i in range(400):
        words = list(base)
        for _ in range(1 if i % 4 else 9):
            words[rng.randrange(100)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(df, width=3, percent=85).collect()}
    assert got == brute_force(rows, 3, 85)


def test_rows_without_id_and_repeated_ids(spark):
    text = "a b c d e f g"
    rows = [(None, text), (None, text), (5, text), (5, text), (6, text), (7, "other")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [
        (-1, -1, True), (-1, -1, True), (5, 5, True), (5, 5, True), (6, 5, False), (7, 7, True),
    ]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
