"""The stages of the corpus pipeline pass documents on with their columns, odd rows and empty tables included."""

from __future__ import annotations

import corpus_pipeline
from stakeline.sources.tables import read_table


def test_all_stages_run_over_odd_rows(spark, odd):
    docs = read_table(spark, odd, "documents")
    result = corpus_pipeline.run(spark, odd)
    assert 0 < result.count() < docs.count()
    assert result.where("not restored").count() == 0


def test_stages_keep_columns_and_take_empty_tables(spark, odd):
    docs = read_table(spark, odd, "documents").selectExpr("*", "1 as topic", "2 as probability", "3 as component")
    for frame in (docs.limit(60), docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, frame, odd)
            assert out.columns == docs.columns, name
            assert out.count() <= frame.count(), name
        assert corpus_pipeline.encode_texts(spark, frame, odd).count() == frame.count()


def test_one_row_of_each_group_of_copies_stays(spark, odd):
    one, two, three = ("".join(f"{w}{i} " for i in range(80)) for w in ("red", "blue", "green"))
    rows = [(1, one), (1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, odd).collect()
    assert sorted((x.doc_id or 0, x.text) for x in kept) == [(0, three), (1, one), (2, two)]
