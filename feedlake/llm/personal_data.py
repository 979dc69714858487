"""Personal data in texts: exact patterns, and a small conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers. A linear-chain conditional random field over word shapes adds phone
and card numbers in forms that the patterns miss, such as national phone numbers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.session import ship_package

KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Made-up examples, one run of number-like words a line after the word before it.
#: ``[phone ...]`` and ``[card ...]`` mark what is personal.
EXAMPLES = """
call [phone (415) 555-0133]
call [phone 415-555-0133]
phone [phone (212) 555-0187] 9
phone [phone 212 555 0187]
tel [phone 030 5550 1234]
tel. [phone 0171 555 01234]
tel [phone 01 55 50 12 34]
mobile [phone 07700 900 123]
mobil [phone 0151-555-01234]
at [phone (303) 555-0122]
or [phone 303.555.0122]
fax [phone 089 555-01234]
ring [phone (020) 7946 0018]
ring [phone 020 7946 0018] 24
numero [phone 91 555 01 23]
on [phone 555-012-3456] 2
card [card 4111.1111.1111.1111]
card [card 5500.0000.0000.0004] 12/27
visa [card 4111/1111/1111/1111]
card [card 4012_8888_8888_1881]
with [card 4222.2222.2222.2]
in 1999
in 2012 2013 2014
since 12/03/2021
on 2021-03-12
on 2021-03-12 10:45:00
at 10:45
for 1,200.00
for 3 450 000
version 3.12.1
version 10.4
page 12 14
pages 120-135
order 1234567890
id 49943066
id 9843126677
invoice 2021-000123
isbn 978-3-16-148410-0
isbn 3-16-148410-0
room 12-104
score 3-2 4-1
lot 555 0133
about 10000000
population 3 645 000 12
size 1024x768
ratio 16:9
from 1914-1918
parcel 12 3456 7890 1234 5678 90
values 12 15 18 22 31
values 0.12 0.15 0.18
code 55501
""".strip().splitlines()

_LABELS = ("", "phone", "phone+", "card", "card+")
#: Number-like words, from a digit that does not continue a word, or from a bracket before a digit.
_RUN = re.compile(r"(?:\(|(?<![^\W_]))[0-9][^\s]*(?: \(?[0-9][^\s]*)*")
#: A word of a number: no letters, except before an extension.
_NUMBER = re.compile(r"[^A-Za-z]*(?:(?:x|ext\.?)[0-9]+[^A-Za-z]*)?")
_CLOSING = ".,;:!?\"'”’»]}>"
_MARK = re.compile(r"\[(\w+) ([^\]]+)\]")


class Tagger(NamedTuple):
    """Weights of a trained field: by feature and label, and by pair of labels."""

    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray


def _trimmed(word: str) -> str:
    """A word without the punctuation, quotes and unopened brackets after it."""
    return word.rstrip(_CLOSING if "(" in word else _CLOSING + ")")


def _shape(word: str) -> str:
    return re.sub(r"[0-9]+", lambda m: f"{min(len(m[0]), 9)}", re.sub(r"[A-Za-z]+", "x", _trimmed(word)))


def _features(words: list[str], before: str) -> list[list[str]]:
    shapes = ["<", *map(_shape, words), ">"]
    digits = min(16, sum(c.isdigit() for w in words for c in w))
    return [
        [f"is {shapes[i]}", f"after {shapes[i - 1]}", f"before {shapes[i + 1]}", f"pair {shapes[i]} {shapes[i + 1]}",
         f"digits {digits}", f"first {i == 1}", f"word {before.lower()}", f"zero {words[i - 1].startswith('0')}"]
        for i in range(1, len(shapes) - 1)
    ]


def _read_example(line: str) -> tuple[list[str], str, list[int]]:
    before, rest = line.split(" ", 1)
    words, labels, at = [], [], 0
    for mark in [*_MARK.finditer(rest), None]:
        plain = rest[at : mark.start() if mark else len(rest)].split()
        words += plain
        labels += [0] * len(plain)
        if mark:
            inside = mark[2].split()
            words += inside
            first = _LABELS.index(mark[1])
            labels += [first] + [first + 1] * (len(inside) - 1)
            at = mark.end()
    return words, before, labels


def train_tagger(spark: SparkSession, labelled: DataFrame | None = None, rounds: int = 60, rate: float = 0.3, decay: float = 0.002) -> Tagger:
    """Train the field by gradient ascent on its likelihood.

    ``labelled`` is a table with one ``example`` text per row in the form of
    ``EXAMPLES``, which is used by default. The table must be small: it is read to
    the driver, at most 2,000 rows.
    """
    lines = EXAMPLES if labelled is None else [r[0] for r in labelled.where("example is not null").orderBy("example").limit(2000).collect()]
    index: dict[str, int] = {}
    data = []
    for words, before, labels in map(_read_example, lines):
        found = [[index.setdefault(f, len(index)) for f in row] for row in _features(words, before)]
        data.append((np.array(found), np.array(labels)))
    size = len(_LABELS)
    emit, move = np.zeros((len(index), size)), np.zeros((size, size))
    fold = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
    for _ in range(rounds):
        for found, labels in data:
            scores = emit[found].sum(axis=1)
            ahead, back = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(labels)):
                ahead[t] += fold(ahead[t - 1][:, None] + move, 0)
            for t in range(len(labels) - 2, -1, -1):
                back[t] = fold(move + (scores[t + 1] + back[t + 1])[None], 1)
            total = fold(ahead[-1], 0)
            error = -np.exp(ahead + back - total)
            error[np.arange(len(labels)), labels] += 1
            for t in range(1, len(labels)):
                move -= rate * np.exp(ahead[t - 1][:, None] + move + (scores[t] + back[t])[None] - total)
                move[labels[t - 1], labels[t]] += rate
            for i in range(found.shape[1]):
                np.add.at(emit, found[:, i], rate * error)
        emit *= 1 - decay
        move *= 1 - decay
    return Tagger(index, emit, move)


def decode(tagger: Tagger, runs: list[tuple[list[str], str]]) -> list[np.ndarray]:
    """The likeliest labels of many runs of words at once (Viterbi over a padded batch)."""
    if not runs:
        return []
    lengths = np.array([len(words) for words, _ in runs])
    scores = np.zeros((len(runs), lengths.max(), len(_LABELS)))
    for i, (words, before) in enumerate(runs):
        for t, row in enumerate(_features(words, before)):
            scores[i, t] = sum(tagger.emit[tagger.features[f]] for f in row if f in tagger.features)
    move = tagger.move.copy()
    for inner in (2, 4):
        move[[k for k in range(len(_LABELS)) if k not in (inner - 1, inner)], inner] = -1e9
    scores[:, 0, [2, 4]] = -1e9
    best, steps = scores[:, 0], []
    for t in range(1, scores.shape[1]):
        options = best[:, :, None] + move
        came = options.argmax(axis=1)
        running = (t < lengths)[:, None]
        best = np.where(running, options.max(axis=1) + scores[:, t], best)
        steps.append(np.where(running, came, np.arange(len(_LABELS))))
    label = best.argmax(axis=1)
    path = [label]
    for came in reversed(steps):
        label = came[np.arange(len(runs)), label]
        path.append(label)
    path = np.stack(path[::-1], axis=1)
    return [row[:n] for row, n in zip(path, lengths)]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and _luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every match of the e-mail pattern, looking only around ``@`` signs."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_PART.match(text, start - 1):
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            yield match.span()
            end = match.end()
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches, by kind and start, in code points."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if _valid("card", m[0])]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if _valid("phone", m[0])]


def _number_runs(text: str) -> list[tuple[int, list[str], str]]:
    """Runs of number-like words: position, words, and the word before."""
    out = []
    for m in _RUN.finditer(text):
        if sum(c.isdigit() for c in m[0]) < 9:
            continue
        at = m.start()
        for number, group in groupby(m[0].split(" "), lambda word: _NUMBER.fullmatch(word) is not None):
            words = list(group)
            if number and 9 <= sum(c.isdigit() for word in words for c in word):
                before = [w for w in re.split(r"[\s:=\"'“‘«(\[{<]+", text[max(0, at - 40) : at]) if w]
                out.append((at, words, before[-1] if before else ""))
            at += sum(len(word) + 1 for word in words)
    return out


def find_spans(tagger: Tagger, texts: list[str]) -> list[tuple[list, list]]:
    """For each text the spans of the patterns, and those with what the tagger adds."""
    based, runs = [], []
    for i, text in enumerate(texts):
        numbers = re.search("[0-9]", text) is not None
        based.append(pattern_spans(text) if numbers or "@" in text else [])
        runs += [(i, *run) for run in _number_runs(text)] if numbers else []
    extra: list[list] = [[] for _ in texts]
    for (i, start, words, _), labels in zip(runs, decode(tagger, [(words, before) for _, _, words, before in runs])):
        places = start + np.cumsum([0] + [len(w) + 1 for w in words])
        t = 0
        while t < len(words):
            label, first = labels[t], t
            t += 1
            if label in (1, 3):
                while t < len(words) and labels[t] == label + 1:
                    t += 1
                low, high = int(places[first]), int(places[t - 1]) + len(_trimmed(words[t - 1]))
                clear = all(high <= a or b <= low for _, a, b in based[i])
                if clear and _valid(_LABELS[label], texts[i][low:high]):
                    extra[i].append((_LABELS[label], low, high))
    return [(b, sorted(b + e, key=lambda s: (KINDS.index(s[0]), s[1])) if e else b) for b, e in zip(based, extra)]


def spans_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans as one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


_FOUND = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, masked string"
CHUNK_ROWS = 500


def _search(tagger: Tagger, mask: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK_ROWS):
                batch = whole.slice(at, CHUNK_ROWS)
                texts = batch.column(1).to_pylist()
                rows = []
                for text, (base, spans) in zip(texts, find_spans(tagger, [t or "" for t in texts])):
                    kinds = [s[0] for s in base]
                    rows.append(
                        {f"n_{k}": kinds.count(k) for k in KINDS}
                        | {"base_sha256": hashlib.sha256(spans_text(base).encode()).hexdigest(), "spans": spans_text(spans)}
                        | {"masked": masked(text, spans) if mask and text is not None else None}
                    )
                fields = [(f"n_{k}", pa.int64()) for k in KINDS] + [(c, pa.string()) for c in ("base_sha256", "spans", "masked")]
                found = pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))
                yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], names=["row", *found.schema.names])

    return run


def find_personal_data(documents: DataFrame, tagger: Tagger, text_col: str = "text", mask: bool = False) -> DataFrame:
    """Personal data of every whole text, next to its row.

    Returns ``row`` (a struct of all other input columns), the number of pattern
    matches of each kind, ``base_sha256`` (a digest of their places), ``spans`` (all
    spans as ``kind:start:end`` in code points, by kind and start) and, with
    ``mask``, ``masked``: the text with every span replaced by its kind.

    A null text counts as empty, and its masked text is null. Rows pass one by one.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.struct(*[c for c in documents.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    kind = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(_search(tagger, mask), f"row {kind}, {_FOUND}")
