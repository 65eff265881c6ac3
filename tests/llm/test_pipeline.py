"""The corpus pipeline, stage by stage, on odd rows and on a corpus folder."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.schema == docs.schema
        assert 0.5 * before < kept.count() <= before
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}


def test_documents_in_several_languages_stay(spark, sf001):
    # Made-up texts: a notice in three languages, none of which has half of the letters.
    texts = {"en": "the house and the garden of the old man with this thing ", "de": "der garten und das haus von dem alten mann mit einem hund ",
             "ru": "старый дом и сад этого человека с его большой собакой "}
    rows = [(i, text * 5, lang) for i, (lang, text) in enumerate(texts.items())] + [(10, "".join(t * 3 for t in texts.values()), None), (11, "12 !? 3", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for table in (docs, docs.selectExpr("doc_id", "text", "string(null) AS lang")):
        assert {r.doc_id for r in corpus_pipeline.identify_language(spark, table, sf001).collect()} == {0, 1, 2, 10}


def test_stages_take_odd_and_empty_tables(spark, sf001):
    schema = "doc_id long, text string, lang string, source string, n_chars long, id string"
    rows = [(1, None, None, None, None, ""), (2, "", "en", "s", 0, ""), (None, "the end of the thing", None, None, 1, ""),
            (3, "the end of the thing", "en", "s", 2, ""), (3, "the end of the thing", "en", "s", 2, "")]
    docs = spark.createDataFrame(rows, schema)
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, sf001).count() <= 5 * 2
