"""The corpus pipeline on a small stored table."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.filter("start = 0").count() == sizes[4]


def test_one_row_of_each_group_stays_whatever_its_id(spark, tables):
    copied, alone, other, last = (" ".join(f"{name}{i}" for i in range(40)) for name in ("copied", "alone", "other", "last"))
    rows = [(1, copied), (1, copied), (2, copied), (None, copied), (None, alone), (None, other), (None, other), (1, last)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(row) for row in corpus_pipeline.keep_one_of_each_group(spark, docs, tables).collect()]
    assert sorted(kept, key=str) == sorted([(1, copied), (None, alone), (None, other), (1, last)], key=str)
