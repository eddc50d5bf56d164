"""Training the sentiment model with MLlib, and the label hygiene before it.

The pipeline is a regex tokenizer (ASCII ``\\W`` gaps, lower-cased), Italian
stop-word removal, 100-wide skip-gram Word2Vec (averaging word vectors into a
document vector) and unregularized logistic regression.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, Word2Vec
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.labels import cast_label
from threadpulse.functions.text import stop_words

LABEL = "positive"
WORD_VECTOR_PARTITIONS = 8


def sentiment_pipeline(seed: int = 42, vector_size: int = 100, min_count: int = 5, window_size: int = 5,
                       max_iter_w2v: int = 1, step_size: float = 0.025, num_partitions: int = WORD_VECTOR_PARTITIONS,
                       max_iter: int = 100, tol: float = 1e-6, threshold: float = 0.5,
                       text_col: str = "text") -> Pipeline:
    """The four-stage pipeline with the deployed model's parameters.

    Word vectors are trained in ``num_partitions`` parallel tasks and then
    averaged. The number is the same at every data size; another one gives
    other vectors.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol=text_col, outputCol="tokens", pattern="\\W", gaps=True,
                           toLowercase=True, minTokenLength=1),
            StopWordsRemover(inputCol="tokens", outputCol="filtered_words",
                             stopWords=list(stop_words("italian")), caseSensitive=False),
            Word2Vec(inputCol="filtered_words", outputCol="features_vector", vectorSize=vector_size,
                     minCount=min_count, windowSize=window_size, maxIter=max_iter_w2v, stepSize=step_size,
                     numPartitions=num_partitions, maxSentenceLength=1000, seed=seed),
            LogisticRegression(featuresCol="features_vector", labelCol=LABEL, maxIter=max_iter, regParam=0.0,
                               elasticNetParam=0.0, tol=tol, threshold=threshold, fitIntercept=True,
                               standardization=True, aggregationDepth=2),
        ]
    )


def with_label(labeled: DataFrame) -> DataFrame:
    """Training rows with the string label converted to an integer (null if not a number)."""
    return labeled.withColumn(LABEL, cast_label(F.col(LABEL)))


def is_usable(text_col: str = "text") -> F.Column:
    """A training row needs text and a label of 0 or 1."""
    return F.col(text_col).isNotNull() & F.col(LABEL).isin(0, 1)


def training_rows(labeled: DataFrame) -> DataFrame:
    """Rows with text and a 0/1 label; other rows are the trainer's rejects."""
    return with_label(labeled).where(is_usable())


def rejected_rows(labeled: DataFrame) -> DataFrame:
    """Rows the trainer rejects: null text, or a label that is missing or not 0/1."""
    return with_label(labeled).where(~F.coalesce(is_usable(), F.lit(False)))


def fit_sentiment(training: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline; the input is persisted for the passes Word2Vec and LR make over it."""
    data = training.select("text", LABEL).persist()
    try:
        return sentiment_pipeline(**params).fit(data)
    finally:
        data.unpersist()


def fit_word_vectors(training: DataFrame, **params) -> DataFrame:
    """The pipeline's word vectors alone: ``word`` and ``vector``."""
    stages = sentiment_pipeline(**params).getStages()[:3]
    return Pipeline(stages=stages).fit(training.select("text")).stages[2].getVectors()


def with_fold(rows: DataFrame, folds: int = 5, text_col: str = "text") -> DataFrame:
    """Add ``fold``, 1 to ``folds``: a rerun deals alike, and all rows of one text share a fold.

    Distinct texts are put into many small buckets by their hash, and each fold takes a run of
    buckets with its share of the texts.
    """
    bucket = F.pmod(F.xxhash64(text_col), F.lit(200 * folds))
    sizes = dict(rows.select(text_col).distinct().groupBy(bucket.alias("bucket")).count().collect())
    total, before, fold_of = sum(sizes.values()), 0, {}
    for number in sorted(sizes):
        fold_of[number] = before * folds // total + 1
        before += sizes[number]
    dealt = F.lit(folds)
    for fold in range(folds - 1, 0, -1):
        last = max((n for n, f in fold_of.items() if f <= fold), default=-1)
        dealt = F.when(bucket <= last, F.lit(fold)).otherwise(dealt)
    return rows.withColumn("fold", dealt)


def cross_validate(rows: DataFrame, folds: int = 5, **params) -> DataFrame:
    """Accuracy on unseen texts: for each fold a new model learns from the others and predicts its rows.

    The folds are independent and run side by side, as one model's many short passes leave most cores idle.
    ``rows`` are usable training rows. A fold without rows, or whose other folds are empty, has no accuracy.
    """
    spark = rows.sparkSession
    dealt = with_fold(rows, folds).persist()

    def correct_in(fold: int) -> int:
        model = fit_sentiment(dealt.where(F.col("fold") != fold), **params)
        predicted = model.transform(dealt.where(F.col("fold") == fold))
        return predicted.where(F.col("prediction") == F.col(LABEL)).count()

    try:
        sizes = {r["fold"]: r for r in dealt.groupBy("fold").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("positives")).collect()}
        total = sum(r["rows"] for r in sizes.values())
        usable = [fold for fold in sizes if sizes[fold]["rows"] < total]
        # Wrapped one by one, since each thread needs job properties of its own.
        jobs = [inheritable_thread_target(spark)(partial(correct_in, fold)) for fold in usable]
        with ThreadPoolExecutor(folds) as pool:
            found = dict(zip(usable, pool.map(lambda job: job(), jobs), strict=True))
    finally:
        dealt.unpersist()
    results = []
    for fold in range(1, folds + 1):
        test, positives = (sizes[fold]["rows"], sizes[fold]["positives"]) if fold in sizes else (0, 0)
        correct = found.get(fold, 0)
        results.append((fold, total - test, test, positives, correct, correct / test if fold in found else None))
    return spark.createDataFrame(results, "fold int, training_rows long, test_rows long, positives long, correct long, "
                                          "accuracy double")


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a fitted pipeline; an existing model at ``path`` is replaced only when asked."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved sentiment pipeline."""
    return PipelineModel.load(path)


def score_with_pipeline(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Apply a fitted pipeline to rows with text; adds ``prediction`` (0.0/1.0)."""
    return model.transform(df.where(F.col(text_col).isNotNull()))


def accuracy(predictions: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Rows and share predicted correctly, as one row."""
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col(label_col).cast("double")).cast("double")).alias("accuracy"),
    )


def vocabulary_size(model: PipelineModel) -> int:
    """Number of words the fitted Word2Vec stage learned."""
    return model.stages[2].getVectors().count()


MODEL_COLUMNS = ["text", "tokens", "filtered_words", "features_vector", "rawPrediction", "probability", "prediction"]


def finalize_scores(predictions: DataFrame, text_col: str = "document_text") -> DataFrame:
    """Pipeline output back to documents: restore the text column, ``prediction`` becomes
    ``polarity``, and the model's working columns are dropped."""
    kept = [c for c in predictions.columns if c not in MODEL_COLUMNS]
    return predictions.select(*kept, F.col("text").alias(text_col), F.col("prediction").alias("polarity"))


class PipelineScorer:
    """A fitted sentiment pipeline behind the same ``score`` call as the fixed model.

    ``score`` keeps rows with text, runs the pipeline (projections over the
    rows plus a broadcast of the word vectors, so it also runs on streams)
    and returns the input columns plus ``polarity`` (1.0 / 0.0).
    """

    def __init__(self, model: PipelineModel):
        self.model = model

    def score(self, df: DataFrame, text_col: str = "document_text") -> DataFrame:
        rows = df.where(F.col(text_col).isNotNull()).withColumnRenamed(text_col, "text")
        return finalize_scores(self.model.transform(rows), text_col).select(*df.columns, "polarity")
