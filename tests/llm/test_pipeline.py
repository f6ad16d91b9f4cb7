"""The corpus pipeline on a small folder with odd rows."""

import os

import corpus_pipeline
from pitwall.llm.personal import find_personal_data


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, odd).collect(), docs.schema)
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.8 * len(ids), name
        ids = left


def test_documents_of_unknown_languages_stay(spark):
    schema = "doc_id long, text string, lang string"
    rows = [(1, "the cat sat on the mat", "en"), (2, "le chat est sur la table", "fr"), (3, "the mat", None), (4, "кошка", None), (5, "123", None)]
    labelled = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, schema), "")
    assert {r.doc_id: r.lang for r in labelled.collect()} == {1: "en", 2: "fr", 3: "en", 4: None}
    bare = spark.createDataFrame([(k, t, None) for k, t, _ in rows], schema)
    assert sorted(corpus_pipeline.known_language(spark, bare, "").collect()) == sorted(bare.collect())


def test_own_columns_come_back_unchanged(spark):
    """Documents with columns that are called as the operators call theirs."""
    rows = [(1, "the cat sat on the mat", "en", 7.5, "mine", "a", "b"), (2, "ask jo at example dot com", None, None, None, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, spans string, n_chars string")
    labelled = corpus_pipeline.known_language(spark, docs, "")
    assert labelled.columns == docs.columns and {tuple(r) for r in labelled.collect()} == {rows[0], (*rows[1][:2], "en", *rows[1][3:])}
    clean = corpus_pipeline.without_personal_data(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.score, r.lang_pred, r.spans) for r in clean] == [(7.5, "mine", "a"), (None, None, "c")]
    assert [(r.spans, len(r._spans)) for r in find_personal_data(docs).orderBy("doc_id").collect()] == [("a", 0), ("c", 1)]


def test_texts_are_told_apart_without_ids(spark, tmp_path):
    """Missing and shared ids neither lose a text nor keep a copy or a benchmark passage."""
    text = lambda k: " ".join(f"{w}{k}" for w in "some words that no other document of this small table has at all".split())
    rows = [(None, text(1)), (None, text(2)), (7, text(3)), (7, text(4)), (7, text(4)), (8, text(5)), (9, text(5)), (7, text(5)), (None, text(6))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r.text for r in left.collect()) == [text(k) for k in range(1, 7)]
    assert {(r.doc_id, r.text) for r in left.collect()} <= set(rows)
    spark.createDataFrame([(1, text(4)), (2, text(6))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmark(spark, left, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == [text(k) for k in (1, 2, 3, 5)]


def test_changed_benchmark_passages_are_dropped(spark, tmp_path):
    item = [f"w{k}" for k in range(40)]
    changed = " ".join("other" if k % 9 == 4 else w for k, w in enumerate(item))
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, changed), (2, "something else")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()] == [2]


def test_whole_run(spark, tiny):
    pieces = corpus_pipeline.run(spark, tiny)
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
    assert pieces.select("doc_id").distinct().count() > 100
