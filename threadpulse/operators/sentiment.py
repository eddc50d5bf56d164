"""Sentiment scoring with a fixed logistic-regression model over averaged word vectors.

The model is two tables: ``word_vectors`` (word, 100-wide vector) and a
one-row ``classifier`` (intercept, coefficients, threshold). For a text with
filtered model tokens t_1..t_n::

    v      = (sum of vector[t_j] over known tokens) / n     (zeros if n = 0)
    margin = intercept + coefficients . v
    polarity = 1.0 if sigmoid(margin) > threshold else 0.0

Because the dot product is linear, ``coefficients . v`` equals the mean over
tokens of a per-word score ``coefficients . vector[w]``. The tokens of all
texts are joined to the word table, averaged per text and joined back to the
rows. Spark chooses the join by the size of the vocabulary, none of which
passes through the driver. Texts are named by their SHA-256 digest, so that
tokens travel without them. Equal texts share one mean, which repeats of a
text do not change. Streams score each micro-batch this way, with word scores that are stored once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.labels import polarity_from_score
from threadpulse.functions.text import model_terms
from threadpulse.sources.workspace import written

EMBEDDING_WIDTH = 100


def with_token_aggregate(df: DataFrame, text_col: str, words: DataFrame, over: Column, name: str) -> DataFrame:
    """Add ``name``: ``over`` aggregated over a text's tokens joined to ``words``; null without tokens.

    ``df`` is read twice, for the tokens and for the rows themselves. Where that repeats much work, write it first.
    """
    rows = df.withColumn("_digest", F.unhex(F.sha2(F.col(text_col), 256)))
    tokens = rows.select(F.col("_digest").alias("_text"), F.explode(model_terms(F.col(text_col))).alias("word"))
    means = tokens.join(words, "word", "left").groupBy("_text").agg(over.alias(name))
    return rows.join(means, F.col("_digest") == F.col("_text"), "left").select(*df.columns, name)


@dataclass
class FixedSentimentModel:
    model_id: str
    intercept: float
    coefficients: list[float]
    threshold: float
    word_vectors: DataFrame
    stored_scores: DataFrame | None = None

    def with_stored_scores(self) -> FixedSentimentModel:
        """This model with its word scores in a table of their own, for scoring many batches.

        Batches then no longer read the vectors. Spark also knows the size of the scores beforehand, and
        does not shuffle the tokens to join them to a small vocabulary.
        """
        return replace(self, stored_scores=written(self.word_scores(), "word-scores"))

    def word_scores(self) -> DataFrame:
        """(word, score) with score = coefficients . vector[word], in double precision."""
        if self.stored_scores is not None:
            return self.stored_scores
        coefs = F.array(*[F.lit(float(c)) for c in self.coefficients])
        dot = F.aggregate(
            F.zip_with(F.col("vector"), coefs, lambda a, b: a.cast("double") * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return self.word_vectors.select("word", dot.alias("score"))

    def score(self, df: DataFrame, text_col: str = "document_text") -> DataFrame:
        """Add ``probability`` and ``polarity`` (1.0/0.0) for non-null texts of ``df``.

        Rows with null text are dropped here; callers route them to rejects first.
        """
        mean = F.avg(F.coalesce("score", F.lit(0.0)))
        means = with_token_aggregate(df.where(F.col(text_col).isNotNull()), text_col, self.word_scores(), mean, "_mean")
        margin = F.lit(float(self.intercept)) + F.coalesce("_mean", F.lit(0.0))
        scored = means.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).drop("_mean")
        positive = F.col("probability") > F.lit(float(self.threshold))
        return scored.withColumn("polarity", F.when(positive, F.lit(1.0)).otherwise(F.lit(0.0)))


def least_certain(df: DataFrame, model: FixedSentimentModel, most: int, text_col: str = "document_text") -> DataFrame:
    """The ``most`` texts whose ``probability`` lies nearest to the model's threshold, on either side.

    Texts must not be null. Those without a known token are left out, as the model says nothing about them.
    """
    mean = F.struct(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"), F.count("score").alias("known"))
    known = with_token_aggregate(df, text_col, model.word_scores(), mean, "_mean").where("_mean.known > 0")
    margin = F.lit(float(model.intercept)) + F.col("_mean.score")
    judged = known.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).drop("_mean")
    return judged.orderBy(F.abs(F.col("probability") - F.lit(float(model.threshold))), text_col).limit(most)


def load_fixed_model(word_vectors: DataFrame, classifier: DataFrame, model_id: str | None = None) -> FixedSentimentModel:
    """Read the classifier row; exactly one must match."""
    chosen = classifier if model_id is None else classifier.where(F.col("model_id") == model_id)
    rows = chosen.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one classifier row, found {len(rows)}")
    row = rows[0]
    return FixedSentimentModel(
        model_id=row["model_id"],
        intercept=float(row["intercept"]),
        coefficients=[float(c) for c in row["coefficients"]],
        threshold=float(row["threshold"]),
        word_vectors=word_vectors.where(F.col("word").isNotNull() & F.col("vector").isNotNull()),
    )


def named_polarity(df: DataFrame) -> DataFrame:
    """Replace the 0/1 ``polarity`` with the store's names."""
    return df.withColumn("polarity", polarity_from_score(F.col("polarity")))


def embed_texts(df: DataFrame, vectors: DataFrame, text_col: str = "text", width: int = EMBEDDING_WIDTH) -> DataFrame:
    """Add ``features``: known token vectors summed per text, divided by the count of all its tokens.

    A text without tokens, or without known ones, gets ``width`` zeros.
    """
    zeros = F.array_repeat(F.lit(0.0), width)
    words = vectors.where(F.col("word").isNotNull()).select("word", F.col("vector").cast("array<double>").alias("vector"))
    mean = vector_to_array(Summarizer.mean(array_to_vector(F.coalesce("vector", zeros))))
    means = with_token_aggregate(df, text_col, words, mean, "features")
    return means.withColumn("features", F.coalesce("features", zeros))


def vocabulary_coverage(df: DataFrame, word_vectors: DataFrame, key: str, text_col: str = "document_text") -> DataFrame:
    """Per ``key``, how many tokens of the texts have a word vector, and ``blind_documents`` where none has.

    A blind document is labelled by the model's intercept alone. Texts must not be null.
    """
    words = word_vectors.select("word", F.lit(1).alias("known"))
    count = F.struct(F.count(F.lit(1)).alias("tokens"), F.count("known").alias("known"))
    counted = with_token_aggregate(df, text_col, words, count, "_count")
    # Equal texts are counted together there, so a row's part follows from its own number of tokens.
    own = counted.withColumn("_tokens", F.size(model_terms(F.col(text_col))).cast("bigint"))
    tokens, known = F.col("_tokens"), F.coalesce(F.expr("_tokens * _count.known div _count.tokens"), F.lit(0))
    totals = own.groupBy(key).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(tokens).alias("tokens"), F.sum(known).alias("known_tokens"),
        F.count_if(known == 0).cast("bigint").alias("blind_documents"))
    share = F.when(F.col("tokens") > 0, F.col("known_tokens") / F.col("tokens"))
    return totals.select(key, "documents", "tokens", "known_tokens", share.alias("known_share"), "blind_documents")
