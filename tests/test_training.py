"""Training with MLlib: learnable, persisted faithfully, and well-behaved on scoring."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from threadpulse.operators import training
from threadpulse.plans import modeling
from threadpulse.sources.marks import read_marked


@pytest.fixture(scope="module")
def separable(spark):
    # Made-up training texts: two vocabularies, each word repeated well past the minimum count.
    pos = ["bello ottimo fantastico", "ottimo bello splendido", "fantastico splendido bello"] * 12
    neg = ["brutto pessimo orribile", "pessimo brutto schifo", "orribile schifo brutto"] * 12
    rows = [(t, "1") for t in pos] + [(t, "0") for t in neg] + [(None, "1"), ("testo", "yes"), ("altro", "2")]
    return spark.createDataFrame(rows, "text string, positive string")


def test_separable_corpus_is_learned(spark, separable):
    rows = training.training_rows(separable)
    assert rows.count() == 72
    assert training.rejected_rows(separable).count() == 3
    model = training.fit_sentiment(rows, seed=42)
    summary = training.accuracy(model.transform(rows)).first()
    assert summary["rows"] == 72 and summary["accuracy"] == 1.0


def test_save_refuses_to_replace_unless_asked_and_reload_agrees(spark, separable):
    rows = training.training_rows(separable)
    model = training.fit_sentiment(rows, seed=42)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "pipeline")
    training.save_model(model, path)
    with pytest.raises(Exception):
        training.save_model(model, path)
    training.save_model(model, path, overwrite=True)
    loaded = training.load_model(path)
    a = [r["prediction"] for r in model.transform(rows).orderBy("text").collect()]
    b = [r["prediction"] for r in loaded.transform(rows).orderBy("text").collect()]
    assert a == b


def test_training_accuracy_beats_majority_class(spark):
    path = data_dir("sf0.01")
    out = modeling.training_accuracy(spark, path).first()
    labels = training.training_rows(modeling.labeled(spark, path)).groupBy("positive").count().collect()
    majority = max(r["count"] for r in labels) / sum(r["count"] for r in labels)
    assert out["rows"] == sum(r["count"] for r in labels)
    assert out["accuracy"] >= majority


def test_save_and_load_model_has_no_disagreements(spark):
    out = modeling.save_and_load_model(spark, data_dir("sf0.001")).first()
    assert out["disagreements"] == 0 and out["rows"] > 0


def test_trained_scoring_laws(spark):
    path = data_dir("sf0.001")
    model = modeling.trained_model(spark, path)
    texts = spark.createDataFrame(
        [("Bello BELLO bello",), ("bello bello bello",), ("zzqx yyqw",), ("qqqq",), ("",)], "text string"
    )
    got = [r["prediction"] for r in training.score_with_pipeline(model, texts).collect()]
    assert got[0] == got[1]
    assert got[2] == got[3] == got[4]


def test_fit_classifier_reaches_the_least_loss(spark):
    path = data_dir("sf0.01")
    out = modeling.fit_classifier(spark, path).first()
    from threadpulse.operators.sentiment import embed_texts

    rows = training.training_rows(modeling.labeled(spark, path))
    data = embed_texts(rows, spark.read.parquet(f"{path}/word_vectors.parquet")).select(
        "features", F.col("positive").cast("double").alias("y")).collect()
    x = np.array([[1.0] + list(r["features"]) for r in data])
    y = np.array([r["y"] for r in data])

    def loss(w):
        m = x @ w
        return float(np.mean(np.logaddexp(0.0, m) - y * m))

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-(x @ w)))
        grad = x.T @ (p - y) / len(y)
        hess = (x.T * (p * (1 - p))) @ x / len(y) + 1e-10 * np.eye(x.shape[1])
        w -= np.linalg.solve(hess, grad)
    best = loss(w)
    assert out["log_loss"] <= best + 1e-4
    ours = np.array([out["intercept"]] + list(out["coefficients"]))
    assert abs(loss(ours) - out["log_loss"]) < 1e-9
    assert out["accuracy"] >= max(y.mean(), 1 - y.mean())


def test_pipeline_scorer_scores_streams_like_batch(spark, separable):
    import tempfile

    from threadpulse.streaming import jobs

    rows = training.training_rows(separable)
    scorer = training.PipelineScorer(training.fit_sentiment(rows, seed=42))
    records = spark.read.parquet(f"{data_dir('sf0.001')}/raw_messages.parquet")
    run = tempfile.mkdtemp(prefix="pipeline-stream-")
    records.write.parquet(f"{run}/raw")
    jobs.await_all(jobs.score(jobs.topic_stream(spark, f"{run}/raw"), scorer, f"{run}/out", f"{run}/rej", f"{run}/c"))
    streamed = {(r["partition"], r["offset"]): r["polarity"] for r in read_marked(spark, f"{run}/out").collect()}
    from threadpulse.plans.topics import scored_documents

    batch = {(r["partition"], r["offset"]): r["polarity"] for r in scored_documents(records, scorer).collect()}
    assert streamed == batch and len(batch) > 0


def test_word_vectors_cover_the_repeated_words(spark, separable):
    from threadpulse.functions.text import model_terms

    rows = training.training_rows(separable)
    counts = rows.select(F.explode(model_terms(F.col("text"))).alias("word")).groupBy("word").count()
    expected = {r["word"] for r in counts.where("count >= 5").collect()}
    vectors = training.fit_word_vectors(rows, seed=42).collect()
    assert {r["word"] for r in vectors} == expected
    assert {len(r["vector"]) for r in vectors} == {100}


def test_trained_model_gives_each_text_with_the_same_tokens_one_verdict(spark):
    path = data_dir("sf0.001")
    got = modeling.score_documents_trained(spark, path)
    from threadpulse.functions.text import model_terms
    from threadpulse.plans import topics

    records = topics.messages.decode_documents(topics.raw(spark, path), ["document_text"])
    texts = records.where("document_text is not null").select("partition", "offset", model_terms("document_text").alias("t"))
    assert got.count() == texts.count()
    assert {r["polarity"] for r in got.select("polarity").distinct().collect()} <= {0.0, 1.0}
    verdicts = got.join(texts, ["partition", "offset"]).groupBy("t").agg(F.count_distinct("polarity").alias("n"))
    assert verdicts.where("n <> 1").isEmpty()
