from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, docs, prose, tmp_path):
    item = prose(30, 7000)
    texts = [prose(80, k) if k % 4 else (prose(1, k) + " ") * 60 for k in range(200)]
    texts += [texts[1], f"{prose(50, 8000)} {item}"]
    corpus = docs(texts)
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    corpus.where("doc_id <= 200").select("doc_id", F.when((F.col("doc_id") - 1) % 4 > 0, 1).otherwise(0).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*corpus.columns, "pass", "position"]
    left = {r.doc_id for r in found.collect()}
    assert left <= {k + 1 for k in range(200) if k % 4} and len(left) > 60


def test_rows_without_an_id_stay_and_repeated_rows_go(spark, docs, prose):
    texts = [prose(60, k) for k in range(8)]
    named = docs(texts, sources=("a",))
    corpus = named.withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id"))).union(named.where("doc_id > 6"))
    kept = corpus_pipeline.keep_one_of_each_group(spark, corpus, "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    mixed = corpus_pipeline.order_for_training(spark, kept, "")
    assert sorted(r.text for r in mixed.collect()) == sorted(texts) and mixed.columns == [*corpus.columns, "pass", "position"]


def test_stages_take_odd_rows_and_any_column_name(spark, docs, odd, tmp_path):
    labels = spark.createDataFrame([(7, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "word by word")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["row_number", "row_key", "quality_score", "mixed", "key", "doc", "Component_ID", "drops", "stays", "score"]
    named = odd.select("*", *[F.lit(k).alias(n) for k, n in enumerate(names)])
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, named, str(tmp_path)).write.mode("overwrite").parquet(f"{tmp_path}/out")
        found = spark.read.parquet(f"{tmp_path}/out")
        # Two labels teach no classifier to keep anything.
        assert found.count() > 0 or stage is corpus_pipeline.keep_good
        assert found.count() <= 27 and {tuple(r) for r in found.select(*names).collect()} <= {tuple(range(len(names)))}
        assert stage(spark, named.limit(0), str(tmp_path)).count() == 0
