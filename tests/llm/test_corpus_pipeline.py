import os

import corpus_pipeline
import numpy as np
from feedlake.llm import packing
from feedlake.llm.graph import components
from feedlake.llm.storage import Workspace
from table_checks import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_apply_their_decisions(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    space = Workspace(spark, "test")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = space.keep(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        counts.append(docs.count())
    assert counts[1] >= 0.99 * counts[0] and counts[1] > counts[2] == counts[3] == counts[4]
    assert docs.where("text rlike '@mail[0-9].example'").count() == 0
    packed = corpus_pipeline.packed_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_pipeline_over_odd_rows(spark, tmp_path):
    """Nulls, repeated rows, empty and very long texts; then no rows at all."""
    text = "some plain words that say little and go on for a while"
    rows = [(1, text, "en", "a", 54), (1, text, "en", "a", 54), (2, text, None, None, None), (3, None, "en", "a", 0), (4, "", None, "b", 0)]
    rows += [(5, "long " * 50_000, "en", "b", 250_000)]
    for name, data in (("full", rows), ("none", [])):
        spark.createDataFrame(data, SCHEMA).write.parquet(str(tmp_path / name / "documents.parquet"))
        got = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / name)).where("start = 0").collect()]
        assert len(got) == (2 if data else 0) and set(got) - {1, 2} == ({5} if data else set())


def test_texts_that_share_an_id_are_told_apart(spark):
    """Made-up texts: one of id 5 is a copy of 7's, the other exists nowhere else."""
    copy, own = "the same words in the same order are found in two places", "but these other words are found only once and must stay"
    docs = spark.createDataFrame([(5, copy, "en", "a", 1), (5, own, "en", "a", 1), (7, copy, "en", "a", 1), (None, own + " x y", "en", "a", 1)], SCHEMA)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text[:3] for r in kept) in (["but", "the"], ["but", "but", "the"]) and docs.columns == list(kept[0].asDict())


def test_the_source_mix_holds_along_the_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 20 * packing.WINDOW)
    rows = [(i, f"text {i} " * (20 + i % 50), "en", "large" if i % 4 else "small", 1) for i in range(3000)]
    space = Workspace(spark, "test")
    mixed = space.keep(corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), ""), "mixed")
    packed = corpus_pipeline.packed_sequences(spark, mixed, "").where("start = 0").orderBy("sequence_id", "offset").collect()
    order = {r.doc_id: i for i, r in enumerate(packed)}
    place = {r.doc_id: i for i, r in enumerate(mixed.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect())}
    assert len(order) == 3000
    assert np.corrcoef([order[i] for i in range(3000)], [place[i] for i in range(3000)])[0, 1] > 0.95


def test_components_of_a_long_chain_a_star_and_a_ring(spark):
    chain = [(i + 1, i) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 600)]
    ring = [(700 + i, 700 + (i + 1) % 20) for i in range(20)]
    odd = [(900, 900), (None, 5), (6, None), (101, 100)]
    links = spark.createDataFrame(chain + star + ring + odd, "a long, b long")
    got = dict(components(links, Workspace(spark, "test")).collect())
    assert got == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 600)} | {i: 700 for i in range(700, 720)}
