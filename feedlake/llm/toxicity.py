"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The features of a text are its distinct words, word pairs and pairs with one word
between them, hashed into buckets. FTRL-proximal training gives each bucket its
own learning rate and drives weak ones to exactly zero, so the weights that every
task gets stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import text_hashing as th
from feedlake.llm.training_samples import held_out, labelled_sample
from feedlake.session import ship_package

BUCKET_BITS = 20

#: White space and ASCII punctuation end a word, so that "word," and "word" are one.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class ToxicityModel(NamedTuple):
    """The buckets with a weight, in ascending order, their weights and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _features(block: th.Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word, word pair and skip pair of a block."""
    found = th.words(block, _SEPARATORS)
    rows = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    hashes, shift = found.hashes, np.uint64(64 - BUCKET_BITS)
    buckets, owners = [hashes >> shift], [rows]
    for gap in (1, 2):
        if len(hashes) > gap:
            same = rows[gap:] == rows[:-gap]
            pairs = hashes[:-gap] * np.uint64(0x9E3779B97F4A7C15 + 2 * gap) + hashes[gap:]
            buckets.append((pairs * np.uint64(0xBF58476D1CE4E5B9) >> shift)[same])
            owners.append(rows[gap:][same])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for block in th.text_blocks(batch.column(1)):
            buckets, rows = _features(block)
            order = np.argsort(rows, kind="stable")
            bounds = np.searchsorted(rows[order], np.arange(len(block.offsets)))
            buckets = buckets[order]
            sets += [th.distinct_sorted(buckets[a:b]).astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, type=pa.binary())], names=["label", "buckets"])


def fit_toxicity_model(
    examples: list[tuple[int, np.ndarray, float]], epochs: int = 4, alpha: float = 1.0, beta: float = 1.0,
    l1: float = 10.0, l2: float = 1.0,
) -> ToxicityModel:
    """FTRL-proximal over (label, distinct buckets, example weight) rows.

    The last bucket is the bias; it is not regularised.
    """
    size = (1 << BUCKET_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    rng = np.random.default_rng(17)

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    def bias():
        return -z[-1] / ((beta + np.sqrt(n[-1])) / alpha)

    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            label, at, importance = examples[i]
            w, b = weights(at), bias()
            gradient = importance * (1 / (1 + np.exp(-np.clip(w.sum() + b, -30, 30))) - label)
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
            z[-1] += gradient - (np.sqrt(n[-1] + gradient**2) - np.sqrt(n[-1])) / alpha * b
            n[-1] += gradient**2
    every = weights(np.arange(size - 1))
    used = np.flatnonzero(every)
    return ToxicityModel(used, every[used], float(bias()))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    per_label: int = 4000,
) -> ToxicityModel:
    """Train on about ``per_label`` texts of each label, 0 and 1, outside the held-out fold.

    Examples are weighted so that the sample stands for all labelled texts. Only
    distinct bucket numbers of the sampled texts reach the driver. Without
    labelled texts the model is empty and scores everything 0.
    """
    ship_package(documents.sparkSession)
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    chosen, shares = labelled_sample(marks, "id", "label", per_label)
    if not shares:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), -30.0)
    # Ids and labels of a sample of the expected size go to every task, so the texts are not shuffled.
    if chosen.count() <= 4 * per_label:
        chosen = F.broadcast(chosen)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = chosen.join(texts, "id").select("label", "text").mapInArrow(_feature_sets, "label int, buckets binary").collect()
    largest = max(shares.values())
    examples = [(r[0], np.frombuffer(r[1], np.int32), largest / shares[r[0]]) for r in rows]
    examples.sort(key=lambda e: (e[0], e[1].tobytes()))
    return fit_toxicity_model(examples)


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
        table[model.buckets] = model.weights
        for batch in batches:
            totals = []
            for block in th.text_blocks(batch.column(1)):
                buckets, rows = _features(block)
                hits = np.flatnonzero(table[buckets])
                pairs = th.distinct_sorted((rows[hits] << BUCKET_BITS) | buckets[hits])
                weights = table[pairs & ((1 << BUCKET_BITS) - 1)]
                totals.append(np.bincount(pairs >> BUCKET_BITS, weights=weights, minlength=len(block.offsets) - 1))
            total = np.concatenate(totals) if totals else np.zeros(0)
            scores = 1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, type=pa.float64())], names=["id", "score"])

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1; ``predicted`` is 1 from 0.5 on.

    A null or empty text has no features and gets the model's base rate. Rows pass
    one by one, so nulls and repeats in the id column are kept. Other columns are
    ignored.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_score(model), f"id {kind}, score double").select(
        F.col("id").alias(id_col), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
