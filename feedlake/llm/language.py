"""Language identification with averaged subword embeddings and a linear softmax.

A text's subwords (2 to 4 bytes inside words) are hashed into buckets, each with a
small embedding; their average goes through a linear softmax. Both layers are
trained together by stochastic gradient descent. For prediction the two layers
fold into one score per bucket and language, so a text costs one histogram and
one small matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import text_hashing as th
from feedlake.llm.training_samples import held_out, labelled_sample
from feedlake.session import ship_package

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"

_SYMBOL = th.LOWER.copy()
_SYMBOL[[b for b in range(128) if not chr(b).isalpha()]] = 0


class LanguageModel(NamedTuple):
    """Bucket scores by language, a bias, and what calibration on unseen texts gave."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    reject_below: float


def subword_histogram(data: np.ndarray) -> np.ndarray:
    """The share of each bucket among the subwords of one text's bytes."""
    letters = np.concatenate([[0], _SYMBOL[data], [0]]).astype(np.uint32)
    counts = np.zeros(BUCKETS)
    for size in (2, 3, 4):
        count = len(letters) - size + 1
        if count < 1:
            break
        grams = np.full(count, size, dtype=np.uint32)
        whole = np.ones(count, dtype=bool)
        for i in range(size):
            part = letters[i : i + count]
            grams = (grams << np.uint32(8)) ^ (grams >> np.uint32(24)) ^ part
            if 0 < i < size - 1:
                whole &= part > 0
        if size == 2:
            whole = (letters[:count] > 0) | (letters[1 : 1 + count] > 0)
        buckets = (grams[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        counts += np.bincount(buckets, minlength=BUCKETS)
    return counts / max(1.0, counts.sum())


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, shares = [], []
        for block in th.text_blocks(batch.column(1)):
            for low, high in zip(block.offsets[:-1], block.offsets[1:]):
                histogram = subword_histogram(block.data[low:high])
                used = np.flatnonzero(histogram)
                buckets.append(used.astype(np.int32).tobytes())
                shares.append(histogram[used].astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(buckets, type=pa.binary()), pa.array(shares, type=pa.binary())],
            names=["label", "buckets", "shares"],
        )


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit_language_model(
    examples: list[tuple[str, np.ndarray, np.ndarray]], dimensions: int = 16, epochs: int = 6, rate: float = 20.0,
    false_rejects: float = 0.001,
) -> LanguageModel:
    """Train on (language, buckets, shares) rows; every fifth row calibrates instead.

    Calibration picks the softmax sharpness with the best likelihood, then the
    score below which no more than ``false_rejects`` of those texts fall, 0.5 at most:
    a language that outweighs all others together is never rejected.
    """
    languages = sorted({e[0] for e in examples})
    rng = np.random.default_rng(13)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions))
    weights, bias = rng.normal(0, 0.1, (dimensions, len(languages))), np.zeros(len(languages))
    examples = [examples[i] for i in rng.permutation(len(examples))]
    checks = examples[::5] if len(examples) >= 50 else examples
    learned = [e for i, e in enumerate(examples) if i % 5] if len(examples) >= 50 else examples
    steps, total = 0, epochs * max(1, len(learned))
    for _ in range(epochs):
        for i in rng.permutation(len(learned)):
            language, buckets, shares = learned[i]
            step = rate * (1 - steps / total)
            average = shares @ embeddings[buckets]
            error = _softmax(average @ weights + bias)
            error[languages.index(language)] -= 1
            back = weights @ error
            weights -= 0.05 * step * np.outer(average, error)
            bias -= 0.001 * step * error
            embeddings[buckets] -= step * np.outer(shares, back)
            steps += 1
    scores = embeddings @ weights
    logits = np.array([shares @ scores[buckets] + bias for _, buckets, shares in checks])
    truth = np.array([languages.index(e[0]) for e in checks])
    rows = np.arange(len(checks))
    sharpness = max((0.25, 0.5, 1.0, 2.0, 4.0), key=lambda s: np.log(_softmax(s * logits)[rows, truth] + 1e-12).sum())
    best = _softmax(sharpness * logits).max(axis=1)
    return LanguageModel(languages, scores, bias, sharpness, float(min(0.5, np.quantile(best, false_rejects))))


def train_language_model(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 1000
) -> LanguageModel | None:
    """Train on about ``per_language`` labelled texts of each language; None without any.

    The held-out fold of ids is never used. Only bucket shares of the sampled
    texts reach the driver, at most 128 kB each.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    sample, shares = labelled_sample(rows.where("text is not null"), "id", "label", per_language)
    if not shares:
        return None
    found = sample.select("label", "text").mapInArrow(_histograms, "label string, buckets binary, shares binary").collect()
    examples = [(r[0], np.frombuffer(r[1], np.int32), np.frombuffer(r[2], np.float32)) for r in found if len(r[1])]
    examples.sort(key=lambda e: (e[0], e[1].tobytes(), e[2].tobytes()))
    return fit_language_model(examples) if examples else None


def _has_letter(data: np.ndarray) -> bool:
    if (_SYMBOL[data][data < 128] > 0).any():
        return True
    return any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace"))


def _judged(model: LanguageModel | None, texts: pa.Array) -> tuple[list[str], list[float], list[bool]]:
    """Language, score and rejection of every text."""
    names, scores, rejected = [], [], []
    for block in th.text_blocks(texts):
        for low, high in zip(block.offsets[:-1], block.offsets[1:]):
            data = block.data[low:high]
            if model is None or not _has_letter(data):
                names.append(UNKNOWN)
                scores.append(0.0)
                rejected.append(True)
                continue
            chances = _softmax(model.sharpness * (subword_histogram(data) @ model.scores + model.bias))
            best = int(chances.argmax())
            names.append(model.languages[best])
            scores.append(float(chances[best]))
            rejected.append(scores[-1] < model.reject_below)
    return names, scores, rejected


def _predict(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rejected = _judged(model, batch.column(1))
            columns = [pa.array(names, type=pa.string()), pa.array(scores, type=pa.float64()), pa.array(rejected, type=pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "lang_pred", "score", "rejected"])

    return run


def predict_language(
    documents: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every whole text: id, ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A text that is null or has no letter, and every text when there is no model,
    gives ``und`` with score 0 and is rejected. Otherwise the best language is
    returned, and ``rejected`` says that its score is below what texts of known
    languages reach. Rows pass one by one, so nulls and repeats in the id column
    are kept as they are. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(_predict(model), f"id {kind}, lang_pred string, score double, rejected boolean")
    return found.withColumnRenamed("id", id_col)


def languages_of(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Train on the labelled part of a table and predict the language of all of it."""
    model = train_language_model(documents, id_col, text_col, lang_col)
    return predict_language(documents, model, id_col, text_col).select(id_col, held_out(id_col).alias("held_out"), "lang_pred", "score", "rejected")


def in_known_languages(documents: DataFrame, model: LanguageModel | None, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows whose text the model does not reject, with missing languages filled in.

    All columns stay. Without a model nothing can be rejected, so every row stays.
    """
    if model is None:
        return documents
    ship_package(documents.sparkSession)
    text_at, lang_at = documents.columns.index(text_col), documents.columns.index(lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, _, rejected = _judged(model, batch.column(text_at))
            columns = batch.columns
            columns[lang_at] = pc.coalesce(columns[lang_at], pa.array(names, type=columns[lang_at].type))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(pc.invert(pa.array(rejected, type=pa.bool_())))

    return documents.mapInArrow(run, documents.schema)
