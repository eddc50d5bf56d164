"""Jobs over the labelled training file: label hygiene, tokens, embeddings, models."""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.text import model_terms, model_tokens
from threadpulse.operators import training
from threadpulse.operators.promotion import promote_if_better
from threadpulse.operators.sentiment import embed_texts, load_fixed_model
from threadpulse.plans.model_sql import CAST_LABEL, FIXED_MODEL_SCORING, MODEL_TERMS
from threadpulse.sources.files import read_labeled_csv, read_table
from threadpulse.sources.workspace import new_run_dir


def labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled training texts (text and string label)."""
    return read_table(spark, tables_dir, "labeled_texts").select("text", "positive")


def cast_label(spark, tables_dir) -> DataFrame:
    """Training labels converted to integers."""
    return training.with_label(labeled(spark, tables_dir))


def tokenize(spark, tables_dir) -> DataFrame:
    """Model tokens of every labelled text."""
    rows = labeled(spark, tables_dir).where(F.col("text").isNotNull())
    return rows.select("text", model_tokens(F.col("text")).alias("tokens"))


def remove_stopwords(spark, tables_dir) -> DataFrame:
    """Model tokens less the Italian stop words."""
    rows = labeled(spark, tables_dir).where(F.col("text").isNotNull())
    return rows.select("text", model_terms(F.col("text")).alias("filtered"))


def conflicting_training_labels(spark, tables_dir) -> DataFrame:
    """Texts that occur with both labels, with how often each label appears."""
    rows = training.training_rows(labeled(spark, tables_dir))
    counts = rows.groupBy("text").agg(
        F.count_if(F.col("positive") == 1).cast("bigint").alias("positives"),
        F.count_if(F.col("positive") == 0).cast("bigint").alias("negatives"),
    )
    return counts.where((F.col("positives") > 0) & (F.col("negatives") > 0))


def embedding_vocabulary(spark, tables_dir, min_count: int = 5) -> DataFrame:
    """Filtered model tokens occurring at least ``min_count`` times in usable training rows."""
    rows = training.training_rows(labeled(spark, tables_dir))
    words = rows.select(F.explode(model_terms(F.col("text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= min_count)


def embed_documents(spark, tables_dir) -> DataFrame:
    """Averaged fixed word vectors of every labelled text."""
    rows = labeled(spark, tables_dir).where(F.col("text").isNotNull()).select("text")
    return embed_texts(rows, read_table(spark, tables_dir, "word_vectors")).select("text", "features")


def classify(spark, tables_dir) -> DataFrame:
    """Fixed-model probability and polarity of every labelled text."""
    model = load_fixed_model(read_table(spark, tables_dir, "word_vectors"), read_table(spark, tables_dir, "classifier"))
    return model.score(labeled(spark, tables_dir).select("text"), text_col="text").select(
        "text", "probability", "polarity"
    )


def fixed_model_accuracy(spark, tables_dir) -> DataFrame:
    """Accuracy of the fixed model on usable training rows, per true label."""
    model = load_fixed_model(read_table(spark, tables_dir, "word_vectors"), read_table(spark, tables_dir, "classifier"))
    rows = training.training_rows(labeled(spark, tables_dir))
    verdicts = model.score(rows, text_col="text")
    return (
        verdicts.groupBy(F.col("positive").alias("label"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("polarity") == F.col("positive").cast("double")).cast("bigint").alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("rows"))
    )


def fit_classifier(spark, tables_dir, max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """Unregularized logistic regression on averaged fixed word vectors; weights, log loss, accuracy."""
    rows = training.training_rows(labeled(spark, tables_dir))
    feats = embed_texts(rows, read_table(spark, tables_dir, "word_vectors")).select(
        array_to_vector("features").alias("features"), F.col("positive").cast("double").alias("label")
    ).persist()
    try:
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, tol=tol, regParam=0.0,
                                elasticNetParam=0.0, standardization=True, fitIntercept=True)
        fitted = lr.fit(feats)
        intercept = float(fitted.intercept)
        coefs = [float(c) for c in fitted.coefficients.toArray()]
        margin = F.lit(intercept) + F.aggregate(
            F.zip_with(vector_to_array("features"), F.array(*[F.lit(c) for c in coefs]), lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        loss = F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - F.col("label") * margin
        hit = ((margin > 0).cast("double") == F.col("label")).cast("double")
        stats = feats.agg(F.avg(loss).alias("log_loss"), F.avg(hit).alias("accuracy")).first()
    finally:
        feats.unpersist()
    return spark.createDataFrame(
        [(intercept, coefs, float(stats["log_loss"]), float(stats["accuracy"]))],
        "intercept double, coefficients array<double>, log_loss double, accuracy double",
    )


def fit_embeddings(spark, tables_dir, seed: int = 42) -> DataFrame:
    """Skip-gram word vectors learned from usable training texts (the pipeline's Word2Vec stage)."""
    rows = training.training_rows(labeled(spark, tables_dir))
    return training.fit_word_vectors(rows, seed=seed).select("word", vector_to_array("vector").alias("vector"))


def trained_model(spark, tables_dir, seed: int = 42):
    """Fit the sentiment pipeline on the usable labelled rows."""
    return training.fit_sentiment(training.training_rows(labeled(spark, tables_dir)), seed=seed)


def training_accuracy(spark, tables_dir, seed: int = 42) -> DataFrame:
    """Rows and accuracy of the trained model on its own training rows."""
    rows = training.training_rows(labeled(spark, tables_dir))
    model = training.fit_sentiment(rows, seed=seed)
    return training.accuracy(model.transform(rows))


def cross_validate_sentiment_model(spark, tables_dir, seed: int = 42) -> DataFrame:
    """How well the trained model labels texts it has not seen, by five-fold cross-validation."""
    return training.cross_validate(training.training_rows(labeled(spark, tables_dir)), seed=seed)


def promote_retrained_model(spark, tables_dir, registry: str | None = None, seed: int = 42) -> DataFrame:
    """Retrain on the labelled file, and use the new model from now on if it labels unseen texts better.

    The ``registry`` folder names the model in use; before any promotion that is the fixed one.
    """
    model = load_fixed_model(read_table(spark, tables_dir, "word_vectors"), read_table(spark, tables_dir, "classifier"))
    rows = training.training_rows(labeled(spark, tables_dir))
    return promote_if_better(rows, registry or new_run_dir(spark, "models"), model, seed=seed)


def score_documents_trained(spark, tables_dir, seed: int = 42) -> DataFrame:
    """Raw-topic documents scored with a model trained on the labelled file."""
    from threadpulse.plans.topics import scored_documents

    scorer = training.PipelineScorer(trained_model(spark, tables_dir, seed))
    scored = scored_documents(read_table(spark, tables_dir, "raw_messages"), scorer)
    return scored.select("partition", "offset", "document_id", "polarity")


def train_and_save(spark: SparkSession, labelled_csv: str, model_path: str, overwrite: bool = False,
                   seed: int = 42) -> DataFrame:
    """Read the labelled CSV, reject bad rows, fit, save, and report the training summary."""
    raw = read_labeled_csv(spark, labelled_csv)
    rows = training.training_rows(raw).persist()
    try:
        model = training.fit_sentiment(rows, seed=seed)
        training.save_model(model, model_path, overwrite=overwrite)
        summary = training.accuracy(model.transform(rows)).first()
        rejected = training.rejected_rows(raw).count()
        vocabulary = training.vocabulary_size(model)
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(int(summary["rows"]), int(rejected), int(vocabulary), float(summary["accuracy"] or 0.0))],
        "rows bigint, rejected bigint, vocabulary bigint, accuracy double",
    )


def save_and_load_model(spark, tables_dir, model_path: str | None = None, seed: int = 42) -> DataFrame:
    """Train, save to an empty location, load back, and count prediction disagreements."""
    model_path = model_path or os.path.join(new_run_dir(spark, "model"), "pipeline")
    rows = training.training_rows(labeled(spark, tables_dir))
    model = training.fit_sentiment(rows, seed=seed)
    training.save_model(model, model_path)
    loaded = training.load_model(model_path)
    first = model.transform(rows).select("text", "positive", F.col("prediction").alias("saved_prediction"))
    both = loaded.transform(first)
    stats = both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("saved_prediction").eqNullSafe(F.col("prediction"))).cast("bigint").alias("disagreements"),
    ).first()
    return spark.createDataFrame(
        [(int(stats["rows"]), int(stats["disagreements"]))], "rows bigint, disagreements bigint"
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used to check the jobs above.

_LABELLED = """
  labelled AS (SELECT row_number() OVER () AS rid, text, """ + CAST_LABEL.replace("{p}", "positive") + """ AS label
               FROM labeled_texts)"""

_TRAINING = _LABELLED + """,
  training AS (SELECT * FROM labelled WHERE text IS NOT NULL AND label IN (0, 1))"""

CAST_LABEL_SQL = "SELECT text, " + CAST_LABEL.replace("{p}", "positive") + " AS positive FROM labeled_texts\n"

TOKENIZE_SQL = """
SELECT text, regexp_extract_all(lower(text), '[a-z0-9_]+') AS tokens FROM labeled_texts WHERE text IS NOT NULL
"""

REMOVE_STOPWORDS_SQL = (
    "SELECT text, " + MODEL_TERMS.replace("{text}", "text") + " AS filtered FROM labeled_texts WHERE text IS NOT NULL\n"
)

CONFLICTING_TRAINING_LABELS_SQL = "WITH" + _TRAINING + """
SELECT text, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives
FROM training GROUP BY text
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
"""

EMBEDDING_VOCABULARY_SQL = "WITH" + _TRAINING + """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(""" + MODEL_TERMS.replace("{text}", "text") + """) AS word FROM training)
GROUP BY word HAVING count(*) >= 5
"""

CLASSIFY_SQL = """
WITH docs AS (SELECT row_number() OVER () AS rid, text FROM labeled_texts WHERE text IS NOT NULL),""" + FIXED_MODEL_SCORING + """
SELECT d.text, s.probability, s.polarity FROM docs d JOIN scored s USING (rid)
"""

FIXED_MODEL_ACCURACY_SQL = "WITH" + _TRAINING + """,
  docs AS (SELECT rid, text FROM training),""" + FIXED_MODEL_SCORING + """
SELECT t.label, count(*) AS rows, count(*) FILTER (WHERE s.polarity = t.label) AS correct,
       count(*) FILTER (WHERE s.polarity = t.label) / count(*) AS accuracy
FROM training t JOIN scored s USING (rid) GROUP BY t.label
"""

EMBED_DOCUMENTS_SQL = """
WITH docs AS (SELECT row_number() OVER () AS rid, text FROM labeled_texts WHERE text IS NOT NULL),
  tok AS (SELECT rid, """ + MODEL_TERMS.replace("{text}", "text") + """ AS terms FROM docs),
  hits AS (SELECT x.rid, w.vector
           FROM (SELECT rid, unnest(terms) AS word FROM tok) x JOIN word_vectors w ON x.word = w.word),
  sums AS (SELECT rid, i, sum(CAST(vector[i] AS DOUBLE)) AS s FROM hits, range(1, 101) r(i) GROUP BY rid, i),
  vecs AS (SELECT rid, list(s ORDER BY i) AS v FROM sums GROUP BY rid)
SELECT d.text,
       CASE WHEN vecs.v IS NULL OR len(tok.terms) = 0 THEN list_transform(range(100), lambda x: 0.0)
            ELSE list_transform(vecs.v, lambda x: x / len(tok.terms)) END AS features
FROM docs d JOIN tok USING (rid) LEFT JOIN vecs USING (rid)
"""
