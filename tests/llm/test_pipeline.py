"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

import random

from corpus import documents, sentence

import corpus_pipeline


def kept(table) -> list[tuple]:
    return sorted(((row["doc_id"], row["text"]) for row in table.collect()), key=str)


def test_near_duplicates_with_null_and_repeated_ids(spark):
    rng = random.Random(1)
    a, b, c, d = (sentence(rng, 80) for _ in range(4))
    docs = documents(spark, [a, a, b, c, c, d, d], [None, None, 1, 1, 2, None, 3])
    assert kept(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == sorted([(None, a), (1, b), (1, c), (3, d)], key=str)


def test_copied_passages_with_null_and_repeated_ids(spark):
    rng = random.Random(2)
    passage, *own = (sentence(rng, 60) for _ in range(4))
    docs = documents(spark, [f"{passage} {own[0]}", f"{own[1]} {passage}", f"{own[2]} {passage}"], [1, 1, None]).coalesce(1)
    assert kept(corpus_pipeline.cut_copied_passages(spark, docs, "")) == sorted(
        [(1, f"{passage} {own[0]}"), (1, own[1]), (None, own[2])], key=str)


def test_benchmark_leaks_with_null_and_repeated_ids(spark, scratch_dir):
    rng = random.Random(3)
    item, a, b = (sentence(rng, 40) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = documents(spark, [f"{a} {item}", a, f"{b} {item}", b], [None, None, 1, 1])
    assert kept(corpus_pipeline.drop_contaminated(spark, docs, scratch_dir)) == sorted([(None, a), (1, b)], key=str)


def test_stages_keep_columns_named_like_their_own(spark):
    texts = ["a b c d e f", "a b c d e f", " ".join(f"w{i}" for i in range(70)), "new " + " ".join(f"w{i}" for i in range(70)), None]
    docs = documents(spark, texts).selectExpr("*", "'kept' row_key", "7 copied", "'x' cut")
    near = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert near.columns == docs.columns and near.count() == 3  # the two long texts are near copies
    cut = corpus_pipeline.cut_copied_passages(spark, docs, "")
    rows = {row.doc_id: row for row in cut.collect()}
    assert cut.columns == docs.columns and {(row.row_key, row.copied, row.cut) for row in rows.values()} == {("kept", 7, "x")}
    assert {i: row.text for i, row in rows.items()} == {0: texts[0], 1: texts[1], 2: texts[2], 3: "new", 4: None} and rows[3].n_chars == 3
