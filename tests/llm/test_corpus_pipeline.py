"""The corpus pipeline: what each stage drops, changes and keeps."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.dtypes == docs.dtypes
        n, kept = docs.count(), out.count()
        assert 0.6 * n <= kept <= n and (name != "secrets" or kept == n)
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").count().where("count > 1").isEmpty() and packed.count() > 0


def test_one_of_each_group_stays_whatever_its_ids(spark, documents):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    docs = documents([(5, one), (5, one), (3, one + " end"), (None, one), (None, two), (None, two), (7, three), (7, three), (8, None), (9, None)])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.dtypes == docs.dtypes
    assert sorted(map(str, left.collect())) == sorted(map(str, docs.where("doc_id IN (3, 8, 9)").collect() + docs.where("doc_id = 7").take(1)
                                                          + docs.where("doc_id IS NULL AND text LIKE 'b0%'").take(1)))
