"""Spelling variants: words one edit apart, grouped under their most frequent form.

Every word gets an end mark and all its rotations. A rotation without its last
character names the rest of the word around that character, so words that differ in
one character share such a prefix, and a word with one character less is the prefix
itself. At most one word for each possible character shares a prefix, so groups stay
small whatever the size of the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.skew import join_facts
from feedlake.llm.storage import Workspace
from feedlake.session import ship_package

_END = "\x00"
_LETTERS = re.compile("[A-Za-z\u00C0-\u00FF]+")


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, words, counts = [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            # Lower-casing the bytes changes A-Z alone.
            found = Counter(_LETTERS.findall((text or "").encode().lower().decode()))
            rows += [row] * len(found)
            words += found.keys()
            counts += found.values()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, type=pa.int64())), pa.array(words, type=pa.string()), pa.array(counts, type=pa.int64())],
            names=["id", "word", "n"],
        )


def document_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of letters in each text, A-Z in lower case: (id, ``word``, ``n``), one row per word of a row.

    Letters are A-Z and the characters from U+00C0 to U+00FF. A text that is null or
    has no letters gives no rows.
    """
    ship_package(documents.sparkSession)
    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col), F.col(text_col)).mapInArrow(_counted_words, f"`{id_col}` {kind}, word string, n long")


def _rotations(words: DataFrame) -> DataFrame:
    """Hashes of each marked word's rotations, whole and without their last character.

    ``is_whole`` marks the whole ones. ``is_first`` is false for a character that
    equals the one before it: leaving out either gives the same shorter word.
    """
    at = lambda i: F.substring("word", i, F.lit(1))
    part = lambda start, length: F.substring("word", start, length)
    places = words.select("place", "n", "word", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("i"))
    behind = F.concat(part(F.col("i") + 1, F.char_length("word")), F.lit(_END))
    whole = places.select(F.concat(behind, part(F.lit(1), F.col("i"))).alias("prefix"), "place", "n", F.lit(True).alias("is_whole"), F.lit(True).alias("is_first"))
    skipping = places.where("i > 0").select(
        F.concat(behind, part(F.lit(1), F.col("i") - 1)).alias("prefix"), "place", "n", F.lit(False).alias("is_whole"),
        ((F.col("i") == 1) | (at(F.col("i")) != at(F.col("i") - 1))).alias("is_first"),
    )
    hashes = F.xxhash64("prefix").alias("prefix_1"), F.xxhash64(F.lit(1), "prefix").alias("prefix_2")
    return whole.unionByName(skipping).select(*hashes, "place", "n", "is_whole", "is_first")


def _near_words(prefix: list[np.ndarray], place: np.ndarray, n: np.ndarray, is_whole: np.ndarray, is_first: np.ndarray) -> pa.RecordBatch:
    """The near words of each rotation within its prefix group: how many, and the best one.

    Rows are sorted by prefix and then from best to worst, so of two candidates in a
    group the earlier row is the better one. Row ``len(n)`` stands for none.
    """
    rows = len(n)
    group = np.cumsum(np.append(True, (prefix[0][1:] != prefix[0][:-1]) | (prefix[1][1:] != prefix[1][:-1]))) - 1

    def ranked(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best, second best and number of the chosen rows, for each row's group."""
        own = np.append(np.flatnonzero(chosen), rows)
        groups = np.append(group[own[:-1]], -1)
        start = np.flatnonzero(np.diff(groups[:-1], prepend=-1))
        best, second = np.full((2, group[-1] + 1), rows)
        best[groups[start]] = own[start]
        second[groups[start]] = np.where(groups[start + 1] == groups[start], own[start + 1], rows)
        return best[group], second[group], np.bincount(groups[:-1], minlength=group[-1] + 1)[group]

    skipping, runner_up, n_skipping = ranked(~is_whole)
    inserted, _, n_inserted = ranked(~is_whole & is_first)
    whole, _, n_whole = ranked(is_whole)
    replaced = np.where(skipping == np.arange(rows), runner_up, skipping)
    found = np.where(is_whole, n_inserted, n_skipping - 1 + is_first * n_whole)
    best = np.where(is_whole, inserted, np.minimum(replaced, np.where(is_first, whole, rows)))
    has = found > 0
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (place[has], found[has], n[best[has]], place[best[has]])], names=["place", "n_near", "best_n", "best"])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted rotations; a group that may go on in the next batch waits for it."""
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if waiting is not None:
            columns = [np.concatenate(pair) for pair in zip(waiting, columns)]
        last = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
        waiting = [c[last] for c in columns]
        if not last.all():
            yield _near_words([c[~last] for c in columns[:2]], *[c[~last] for c in columns[2:]])
    if waiting is not None:
        yield _near_words(waiting[:2], *waiting[2:])


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word with near words: ``n_near``, and the count and place of the most frequent."""
    prefix = ["prefix_1", "prefix_2"]
    sorted_rotations = _rotations(words).repartition(*prefix).sortWithinPartitions(*prefix, F.desc("n"), "place")
    return (
        sorted_rotations.mapInArrow(_scanned, "place long, n_near long, best_n long, best long")
        .groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("minus_n"), "best")).alias("top"))
        .select("place", "n_near", (-F.col("top.minus_n")).alias("best_n"), "top.best")
    )


def _roots(forms: DataFrame, space: Workspace) -> DataFrame:
    """Follow ``form`` from each word to the last one: (place, root), for words that have a form.

    Each pass doubles the distance covered. A form is at least twice as frequent as its
    word, so six passes are enough for any count.
    """
    steps = space.keep(forms.where("form is not null").select("place", F.col("form").alias("root")), "steps")
    while True:
        targets = steps.groupBy(F.col("root").alias("step")).agg(F.count("*").alias("n"))
        onward = space.keep(targets.join(steps.withColumnRenamed("place", "step"), "step"), "onward")
        if onward.isEmpty():
            return steps
        moved = join_facts(steps.withColumnRenamed("root", "step"), onward, ["step"], "n").select("place", "root")
        steps = space.keep(moved.unionByName(steps.join(moved.select("place"), "place", "left_anti")), "steps")


def spelling_variants(words: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group words by spelling: (word, form, root, n, n_near, form_n).

    ``words`` has columns ``word`` and ``n``, its occurrences there; rows may repeat a
    word. Words of fewer than ``min_chars`` code points or ``min_count`` occurrences in
    all, and null words, are left out. Two words are near if one inserted, deleted or replaced code point makes
    them equal; ``n_near`` counts the near words. ``form`` is the near word with most
    occurrences (ties: smallest in code-point order), if it has at least ``ratio`` times
    as many as the word; else it and ``form_n`` are null. ``root`` is where the forms
    lead to, the word itself if it has none. ``ratio`` must be 2 or more. Other columns
    are ignored; an empty table gives no rows.
    """
    space = Workspace(words.sparkSession, "spelling")
    counts = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    # A word's place in the order of all words stands for it, so that long words are not copied with each rotation.
    counted = space.keep(counts.repartitionByRange("word").sortWithinPartitions("word").withColumn("place", F.monotonically_increasing_id()), "words")
    is_form = F.col("best_n") >= ratio * F.col("n")
    forms = space.keep(
        counted.join(_neighbours(counted), "place", "left").select(
            "place", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"),
        ),
        "forms",
    )
    named = lambda column: counted.select(F.col("place").alias(column), F.col("word").alias(f"{column}_word"))
    return (
        forms.join(_roots(forms, space), "place", "left").join(named("form"), "form", "left").join(named("root"), "root", "left")
        .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
    )
