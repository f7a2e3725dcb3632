"""The corpus pipeline: single stages on odd rows, and the whole of it on the small tables."""

from __future__ import annotations

import corpus_pipeline


def words(start: int, count: int) -> str:
    return " ".join(f"word{n}" for n in range(start, start + count))


def test_repeated_rows_and_rows_without_ids_are_deduplicated(spark):
    # Made-up documents: a text four times, twice with the same id and once without one.
    first, second = words(0, 90), words(500, 40)
    rows = [(7, first, "a"), (7, first, "a"), (3, first + " end", "b"), (None, first, "c"), (None, second, "d"), (None, second, "d"), (9, None, "e")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, document string").repartition(3)
    got = corpus_pipeline.keep_one_of_each_group(spark, df, "")
    assert got.columns == df.columns
    assert sorted(tuple(r)[::2] for r in got.collect() if r.doc_id) == [(3, "b"), (9, "e")]
    assert [r.text for r in got.collect() if r.doc_id is None] == [second]
    assert corpus_pipeline.keep_one_of_each_group(spark, df.limit(0), "").count() == 0


def test_the_whole_pipeline_keeps_documents_once_and_restores_them(spark, small_root):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    got = corpus_pipeline.run(spark, small_root).collect()
    assert len(documents) / 2 < len(got) < len(documents)
    assert len({r.doc_id for r in got}) == len(got)
    assert {r.doc_id for r in got} <= documents.keys()
    assert all(r.restored and r.n_tokens == len(r.ids) for r in got)
