from __future__ import annotations

from support import data_dir

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_packs_what_is_left(spark):
    folder = data_dir("odd")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == first.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_length_follows_the_text_when_passages_are_cut(spark, documents):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = documents([f"first {passage}", f"second text {passage} goes on", None])
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert cut[0].text == f"first {passage}" and cut[1].text == "second text goes on"
    assert [cut[i].n_chars for i in range(3)] == [len(cut[0].text), len("second text goes on"), None]
