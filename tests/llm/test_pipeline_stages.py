"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline


def test_redaction_keeps_columns_named_like_its_own(spark):
    rows = [(1, "mail a.b@c.example.com", 22, "own", 5), (2, None, None, None, None), (3, "", 0, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int, spans string, _text int")
    found = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert found.schema == docs.schema
    assert sorted(map(tuple, found.collect())) == [(1, "mail [EMAIL]", 12, "own", 5), *rows[1:]]
