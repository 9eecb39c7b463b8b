"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus
import corpus_pipeline


def test_stages_keep_good_documents_once(spark, scratch):
    texts = [corpus.text("en" if k % 2 else "de", 60, k) for k in range(300)]
    texts += [texts[0], texts[1] + " ", None, "123 456"] + [f"badword {text}" for text in texts[:100]]
    langs = [("en" if k % 2 else "de") for k in range(len(texts))]
    docs = corpus.documents(spark, texts, lang=langs, source=[f"s{k % 5}" for k in range(len(texts))])
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.col("text").startswith("badword").cast("int").alias("toxic"))
    labels.filter("doc_id % 4 > 0").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [field.name for field in spark.read.parquet(f"{scratch}/documents.parquet").schema], name
    assert sorted(r["doc_id"] for r in docs.select("doc_id").collect()) == list(range(300))
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.count() > 200 and packed.filter("doc_id >= 300").count() == 0


def test_each_text_is_labelled_once(spark):
    docs = corpus.documents(spark, [corpus.text("en", 60, k) for k in range(20)], lang=["en"] * 20)
    docs = docs.withColumn("found", F.lit("mine")).withColumn("lang_pred", F.lit("mine")).withColumn("document", F.lit("mine"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert kept.columns == docs.columns and kept.filter("found = 'mine' and lang_pred = 'mine' and document = 'mine'").count() == 20
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0


def test_texts_in_unknown_scripts_go(spark):
    texts = [corpus.text("en" if k % 2 else "de", 60, k) for k in range(100)]
    greek = "η γρήγορη αλεπού πηδά πάνω από το σκυλί"
    # Made-up texts: one quotes a little Greek, two are Greek, and one of those has some English.
    texts += [f"{texts[1]} {greek}", greek, f"{greek} {greek} the fox"]
    docs = corpus.documents(spark, texts, lang=[*(["de", "en"] * 50), "en", None, None])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == list(range(101))
