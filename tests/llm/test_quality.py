from pyspark.sql import functions as F

from ratewise.llm import quality


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.quality_report(spark, folder).join(labels, "doc_id").filter("held_out").select(
        "score", "predicted", "quality").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == k] for k in (1, 0))
    ranked = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / len(good) / len(bad)
    assert ranked > 0.85
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.75


def test_odd_rows_get_scores(spark, odd_docs, make_docs):
    labels = spark.createDataFrame([(4, 1), (5, 1), (7, 0), (8, 0), (None, 1), (6, None)], "doc_id long, quality int")
    for known in (labels, labels.filter("quality = 1"), labels.filter("false")):
        model = quality.fit_quality(odd_docs, known)
        scores = [r["score"] for r in quality.score_quality(odd_docs, model).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
        assert quality.score_quality(make_docs([]), model).count() == 0
    kept = quality.keep_good(odd_docs, model, least=0.0)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_equal_texts_score_alike_wherever_they_are(spark, documents):
    labels = documents.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality.fit_quality(documents, labels)
    assert model == quality.fit_quality(documents.repartition(5), labels.repartition(3))
