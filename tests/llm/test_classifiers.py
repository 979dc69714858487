"""Language identification and toxicity: accuracy on ids that training never sees, and odd rows."""

import zlib

from table_checks import data_dir

from feedlake.llm import language, toxicity


def test_language_accuracy_on_held_out_rows(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    known = {r[0]: r[1] for r in docs.select("doc_id", "lang").collect()}
    got = [r for r in language.languages_of(docs).collect()]
    assert len(got) == len(known)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in held) >= 0.98 * len(held)
    assert sum(r.rejected for r in got) <= 0.005 * len(got)


def test_language_of_odd_texts(spark):
    """The training words are invented: one alphabet half for each language."""
    rows = [(i, "abc bca cab " * 9 if i % 2 else "xyz yzx zxy " * 9, "aa" if i % 2 else "zz", 0) for i in range(200)]
    odd = [(1000, None, None, 0), (1001, "", None, 0), (1002, "12 3,4!", None, 0), (1003, "ABC", None, 0), (None, "zyx " * 30_000, None, 0)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, label int")
    got = {r.doc_id: r for r in language.languages_of(df).collect()}
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003, None)] == ["und", "und", "und", "aa", "zz"]
    kept = language.in_known_languages(df, language.train_language_model(df)).collect()
    assert len(kept) == len(rows) + 2 and {r.lang for r in kept} == {"aa", "zz"}


def test_language_without_labels(spark):
    df = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in language.languages_of(df).collect()] == [("und", 0.0)]
    assert language.in_known_languages(df, None).count() == 1
    assert language.languages_of(df.limit(0)).collect() == []


def test_toxicity_accuracy_on_held_out_rows(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    model = toxicity.train_toxicity_model(docs, labels)
    assert len(model.buckets) < 5000
    marks = {r.doc_id: r.toxic for r in labels.collect()}
    held = [r for r in toxicity.score_toxicity(docs, model).collect() if r.held_out and r.doc_id in marks]
    toxic = [r for r in held if marks[r.doc_id]]
    clean = [r for r in held if not marks[r.doc_id]]
    assert sum(r.predicted for r in toxic) >= 0.7 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.01 * len(clean)


def test_toxicity_of_odd_texts(spark):
    """The word "badword" stands for anything toxic."""
    rows = [(i, f"word{i % 7} and " + ("badword again" if i % 4 == 0 else "more text"), "x") for i in range(400)]
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "so BADWORD, again", "x"), (1003, "text " * 40_000, "x"), (None, "more", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1000, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels)).collect()}
    assert len(got) == 405 and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].predicted for i in (1000, 1001, 1002, 1003, None)] == [0, 0, 1, 0, 0]
    nothing = toxicity.train_toxicity_model(docs, labels.limit(0))
    assert {r.predicted for r in toxicity.score_toxicity(docs, nothing).collect()} == {0}
