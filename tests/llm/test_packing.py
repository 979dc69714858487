import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm import packing
from feedlake.llm.queries import vocabulary
from table_checks import data_dir


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [np.array([*e.ids, packing.END_ID], dtype="<u4") for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def check_pieces(rows, texts):
    """Every token lies in one piece, and every sequence is gapless and short enough."""
    ids = dict(zip(texts, reference_ids([t or "" for t in texts.values()])))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(texts)
    for doc, pieces in by_doc.items():
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(ids[doc])
            assert r.ids_crc32 == zlib.crc32(ids[doc][at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids[doc])
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.WINDOW
    return by_sequence


def test_documents_are_packed_whole_and_with_little_padding(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    sequences = check_pieces(packing.pack_documents(docs, vocabulary()).collect(), dict(docs.select("doc_id", "text").collect()))
    tokens = sum(r.length for pieces in sequences.values() for r in pieces)
    assert tokens >= 0.99 * packing.WINDOW * len(sequences)


def test_odd_texts(spark):
    """Null, empty and very long texts, special strings, and text that fills a window exactly."""
    texts = {1: None, 2: "", 3: "<|endoftext|> it's we'll  \n\n 12３ é ñ 漢字", 4: "word " * 30_000, 5: " a" * (packing.WINDOW - 1), 6: "same", 7: "same"}
    texts |= {8: "a" + " " * 1_000_000 + "b", 9: "\n" * 150_000 + "<|endoftext|>x", 10: "a <|endoftext|><|endoftext|> b"}
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, term string, rest int")
    check_pieces(packing.pack_documents(df, vocabulary()).collect(), texts)
    assert packing.pack_documents(df.limit(0), vocabulary()).collect() == []


def test_a_window_is_filled_with_lexical_neighbours():
    """Two invented vocabularies: windows do not mix them while neighbours are left."""
    rng = np.random.default_rng(1)
    pieces = [rng.integers(100 * (i % 2), 100 * (i % 2) + 100, 512).astype(np.uint16) for i in range(40)]
    windows = {}
    for piece, _, _, window, _ in packing.fill_windows(pieces, np.ones(1 << 16)):
        windows.setdefault(window, set()).add(piece % 2)
    assert len(windows) == 10 and all(len(kinds) == 1 for kinds in windows.values())


def test_sequences_follow_a_given_order(spark, monkeypatch):
    """Made-up documents of two sources, the second one only in the second half of the order."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", 8 * packing.WINDOW)
    texts = {i: f"{'first' if i < 200 else 'second'} {i} " * (100 + 50 * (i % 40)) for i in range(400)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = packing.pack_documents(df, vocabulary(), place=F.col("doc_id")).collect()
    sequences = check_pieces(rows, texts)
    order = [min(r.doc_id for r in sequences[s]) for s in sorted(sequences)]
    assert np.corrcoef(order, np.arange(len(order)))[0, 1] > 0.95
