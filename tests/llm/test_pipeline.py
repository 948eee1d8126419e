"""The stages of the corpus pipeline on repeated and missing ids and clashing columns.  All texts are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import ODD, table, words

# Names that the stages and their operators use themselves.
CLASHING = ("block", "rank", "pass", "planned", "class_id", "first", "start", "n_tokens", "score", "accepted", "weight")


@pytest.fixture()
def folder(spark, tmp_folder):
    labels = [(i, i % 2, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    items = [(1, " ".join(words(77, 30)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    return tmp_folder


def documents(spark, rows):
    docs = table(spark, rows)
    return docs.select("doc_id", "text", "lang", "source", *[F.lit(1).alias(name) for name in CLASHING])


def test_near_copies_leave_one_row_whatever_their_ids(spark, folder):
    copy, other = " ".join(words(1, 50)), " ".join(words(2, 50))
    rows = [(7, copy), (7, copy), (None, copy), (None, copy), (3, copy), (3, other), (8, other)]
    for some in (rows, rows[:2], rows[2:4], rows[4:]):
        docs = documents(spark, [(key, text, "en", "a") for key, text in some])
        kept = corpus_pipeline.keep_one_of_class(spark, docs, folder).collect()
        assert sorted(r.text for r in kept) == sorted({text for _, text in some})


def test_mixing_reads_every_row_and_repeats_small_sources(spark, folder):
    rows = [(i, " ".join(words(i, 40)), "en", "small" if i < 4 else "large") for i in range(60)]
    mixed = corpus_pipeline.mix(spark, documents(spark, rows), folder)
    reads = mixed.groupBy("doc_id", "source").count().collect()
    assert len(reads) == 60
    assert {(r.source, r["count"]) for r in reads} == {("small", 2), ("large", 1)}


def test_a_benchmark_item_drops_its_document_only(spark, folder):
    leak = " ".join(words(5, 100) + words(77, 30) + words(6, 100))
    rows = [(1, leak, "en", "a"), (2, " ".join(words(5, 100)), "en", "a"), (None, None, None, None)]
    kept = corpus_pipeline.keep_clean(spark, documents(spark, rows), folder)
    assert {r.doc_id for r in kept.collect()} == {2, None}


def test_all_stages_keep_the_columns_and_run_on_odd_rows(spark, folder):
    for rows in (ODD, []):
        docs = documents(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, folder)
            if name != "tokens":
                assert result.columns == docs.columns, name
                docs = result
        assert result.count() == docs.count()
