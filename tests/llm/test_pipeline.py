"""The whole way from documents to packed sequences."""

import corpus_pipeline as pipeline


def test_stages_on_given_documents(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        stage(spark, docs, tables).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == columns
        sizes.append(docs.count())
    junk, exact, near, private = sizes[1:]
    assert sizes[0] > junk > exact > near == private > 0.6 * sizes[0]
    assert docs.where("text like '%@mail%.example.com%'").count() == 0
    packed = pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_odd_rows_pass_every_stage(spark, data_dir, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        kept = docs
        for _, stage in pipeline.STAGES[:-1]:
            kept = stage(spark, kept, f"{data_dir}/sf0.001")
            assert kept.columns == docs.columns
        assert pipeline.pack(spark, kept, "").count() >= kept.count()
    assert {r.doc_id for r in pipeline.drop_exact_copies(spark, odd_documents, "").collect()} == {None, 2, 3, 4, 5, 6, 7, 8}


def test_one_row_of_each_text_stays_where_ids_repeat_or_lack(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(1, "twice"), (1, "twice"), (None, "no id"), (None, "no id"), (None, "other"), (2, long), (2, long + " end"), (None, long + " fin")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    exact = pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(exact.collect(), key=str) == sorted(set(docs.collect()), key=str)
    near = [r.text[:9] for r in pipeline.drop_near_copies(spark, exact, "").collect()]
    assert sorted(near) == ["no id", "other", "twice", long[:9]]
