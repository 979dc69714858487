"""Packing documents into training sequences together with their lexical neighbours.

Documents are tokenised and cut into full windows; what is left of each goes into a
sharded BM25 index. A shard opens a window with one piece, looks up that piece's
nearest unused neighbours and fills the window with them. The last one is cut to fit
and its rest opens the next window, so only a shard's last window has padding.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.storage import Workspace

WINDOW = 2048
END_ID = 1
SHARD_TOKENS = 2_000_000
QUERY_TERMS = 48
_K1, _B = 1.2, 0.75
_VOCABULARY = 1 << 16

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that runs on for longer overflows the fast encoder's pattern matcher.
LONGEST_SPACE = 100_000


class Vocabulary(NamedTuple):
    """The contents of two files of one byte-pair vocabulary: its ranks, and its full definition."""

    ranks: bytes
    definition: str


def read_vocabulary(rank_file: str, definition_file: str) -> Vocabulary:
    with open(rank_file, "rb") as ranks, open(definition_file, encoding="utf-8") as definition:
        return Vocabulary(ranks.read(), definition.read())


@lru_cache(maxsize=2)
def load_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """The ids of a text as the vocabulary's own tokenizer gives them, special tokens included."""
    pairs = (line.split() for line in vocabulary.ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    special = {token["content"]: token["id"] for token in json.loads(vocabulary.definition)["added_tokens"]}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)
    long_space = re.compile(rf"\s{{{LONGEST_SPACE}}}")
    slow = cache(lambda: tokenizers.Tokenizer.from_str(vocabulary.definition))

    def encode(text: str) -> list[int]:
        if len(text) >= LONGEST_SPACE and long_space.search(text):
            return slow().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids written as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def _tokenised(vocabulary: Vocabulary):
    """Cut each document into full windows, of which only checksums stay, and a rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        for batch in batches:
            totals, full, rests = [], [], []
            for text in batch.column("text"):
                ids = np.array([*encode(text.as_py() or ""), END_ID], dtype=np.uint16)
                whole = len(ids) // WINDOW * WINDOW
                totals.append(len(ids))
                full.append([ids_crc32(ids[i : i + WINDOW]) for i in range(0, whole, WINDOW)])
                rests.append(ids[whole:].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(totals, type=pa.int64()), pa.array(full, type=pa.list_(pa.int64())), pa.array(rests, type=pa.binary()), batch.column("place")],
                names=["id", "doc_tokens", "windows", "rest", "place"],
            )

    return run


def _read_ids(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype=np.uint16)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's pieces each term occurs."""
    counts = np.zeros(_VOCABULARY, dtype=np.int64)
    for batch in batches:
        for rest in batch.column(0):
            counts[np.unique(_read_ids(rest))] += 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["term", "n"])


def _leading_term(rarity: np.ndarray):
    """Put the term that says most about each piece in its ``place``; pieces that share it go to the same shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = []
            for rest in batch.column("rest"):
                found, counts = np.unique(_read_ids(rest), return_counts=True)
                terms.append(int(found[np.argmax(rarity[found] * counts / (counts + _K1))]) if len(found) else -1)
            yield batch.set_column(batch.schema.get_field_index("place"), "place", pa.array(terms, type=pa.int64()))

    return run


class _Index:
    """A BM25 index over the pieces of one shard."""

    def __init__(self, pieces: list[np.ndarray], rarity: np.ndarray):
        lengths = np.array([len(p) for p in pieces])
        keys = np.sort(np.repeat(np.arange(len(pieces)), lengths) | (np.concatenate(pieces).astype(np.int64) << 32))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.append(first, len(keys)))
        self.terms, self.owners = keys[first] >> 32, keys[first] & 0xFFFFFFFF
        norm = _K1 * (1 - _B + _B * lengths[self.owners] / lengths.mean())
        self.weights = rarity[self.terms] * counts * (_K1 + 1) / (counts + norm)
        self.bounds = np.searchsorted(self.terms, np.arange(_VOCABULARY + 1))
        self.rarity, self.size = rarity, len(pieces)

    def scores(self, piece: np.ndarray) -> np.ndarray:
        """BM25 of every piece for the rarest terms of this one."""
        terms = np.unique(piece)
        terms = terms[np.argsort(-self.rarity[terms], kind="stable")[:QUERY_TERMS]]
        low, high = self.bounds[terms], self.bounds[terms.astype(np.int64) + 1]
        spans = high - low
        hits = np.repeat(low - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        return np.bincount(self.owners[hits], weights=self.weights[hits], minlength=self.size)


def fill_windows(pieces: list[np.ndarray], rarity: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack the pieces of one shard: (piece, start, length, window, offset) for each part."""
    index = _Index(pieces, rarity)
    free = np.ones(len(pieces), dtype=bool)
    upcoming, opened, window = 0, None, 0
    while True:
        if opened is None:
            while upcoming < len(pieces) and not free[upcoming]:
                upcoming += 1
            if upcoming == len(pieces):
                return
            opened = (upcoming, 0)
            free[upcoming] = False
        seed, start = opened
        used = len(pieces[seed]) - start
        yield seed, start, used, window, 0
        opened = None
        if used < WINDOW:
            scores = np.where(free, index.scores(pieces[seed]), -1.0)
            while used < WINDOW and opened is None:
                best = int(scores.argmax())
                if scores[best] < 0:
                    break
                scores[best], free[best] = -1.0, False
                part = min(len(pieces[best]), WINDOW - used)
                yield best, 0, part, window, used
                used += part
                if part < len(pieces[best]):
                    opened = (best, part)
        window += 1


_PARTS = "id {}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _packed(rarity: np.ndarray):
    """Pack the rests of a shard together; the full windows of its documents get the odd sequence ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if shard is None or not shard.num_rows:
            return
        ids, totals = shard.column("id").combine_chunks(), shard.column("doc_tokens").to_numpy()
        base = TaskContext.get().partitionId() << 32
        windows = shard.column("windows").combine_chunks()
        full = windows.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(full)), full)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
        parts = [(owner, WINDOW * number, np.full(len(owner), WINDOW), windows.flatten().to_numpy(), 2 * (base + np.arange(len(owner))) + 1, np.zeros(len(owner), dtype=np.int64))]

        rests = [_read_ids(rest) for chunk in shard.column("rest").chunks for rest in chunk]
        some = np.flatnonzero([len(r) for r in rests])
        if len(some):
            pieces = [rests[i] for i in some]
            which, start, length, window, offset = np.array(list(fill_windows(pieces, rarity)), dtype=np.int64).T
            sums = np.array([ids_crc32(pieces[i][a : a + n]) for i, a, n in zip(which, start, length)])
            parts.append((some[which], WINDOW * full[some[which]] + start, length, sums, 2 * (base + window), offset))
        which, start, length, sums, sequence, offset = map(np.concatenate, zip(*parts))
        table = pa.Table.from_arrays(
            [ids.take(pa.array(which)), *map(pa.array, (start, length, sums, totals[which], sequence, offset))],
            names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
        )
        yield from table.to_batches(max_chunksize=50_000)

    return run


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", place: Column | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most ``WINDOW`` tokens.

    Returns one row per piece: the id, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``doc_tokens`` (with the end token), ``sequence_id``
    and ``offset`` in the sequence. Every token lies in exactly one piece.

    ``vocabulary`` has fewer than 65,536 tokens; special tokens written out in a text
    count as such. A null text counts as empty and is just an end token. Rows that
    repeat an id are packed one by one. Other columns are ignored; an empty table
    gives no rows.

    Term statistics cover all pieces. A shard holds about ``SHARD_TOKENS`` tokens,
    however many documents share a topic, since ranges of equal topics are split. With
    ``place``, shards are ranges of that order instead, and so are their sequence ids: a
    mix of sources then holds along the packed sequences.
    """
    spark = documents.sparkSession
    space = Workspace(spark, "packing")
    ordered = place is not None
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), (place if ordered else F.lit(0).cast("long")).alias("place"))
    types = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    schema = "id {id}, doc_tokens long, windows array<long>, rest binary, place {place}".format(**types)
    tokens = space.keep(source.mapInArrow(_tokenised(vocabulary), schema), "tokens")

    has_rest = F.octet_length("rest") > 0
    size, pieces = tokens.where(has_rest).agg(F.coalesce(F.sum(F.octet_length("rest")), F.lit(0)), F.count("*")).first()
    counts = tokens.select("rest").mapInArrow(_term_counts, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    rarity = np.full(_VOCABULARY, np.log(1 + 2 * pieces + 1.0))
    for term, n in counts:
        rarity[term] = np.log(1 + (pieces - n + 0.5) / (n + 0.5))

    shards = max(1, -(-size // (2 * SHARD_TOKENS)))
    placed = tokens if ordered else tokens.mapInArrow(_leading_term(rarity), schema)
    return (
        placed.withColumn("draw", F.xxhash64("rest", "id")).repartitionByRange(shards, "place", "draw")
        .sortWithinPartitions("place", "draw").drop("draw", "place").mapInArrow(_packed(rarity), _PARTS.format(types["id"]))
        .withColumnRenamed("id", id_col)
    )
