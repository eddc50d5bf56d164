"""Which sentiment model is in use, and when a newly trained one takes its place.

A registry is a folder: trained models lie below it, and a marked table (see ``sources.marks``) names the
one in use. An earlier model stays where it is, so running jobs can go on with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators.sentiment import FixedSentimentModel
from threadpulse.operators.training import LABEL, PipelineScorer, fit_sentiment, load_model, save_model, with_fold
from threadpulse.sources.marks import current_state, read_marked, write_marked

HELD_OUT = 5


def model_in_use(spark: SparkSession, registry: str, first: FixedSentimentModel) -> FixedSentimentModel | PipelineScorer:
    """The model that scoring should load: the last promoted one, or ``first`` before any was."""
    if not current_state(spark, f"{registry}/in_use").parts:
        return first
    return PipelineScorer(load_model(read_marked(spark, f"{registry}/in_use").first()["path"]))


def promote_if_better(rows: DataFrame, registry: str, first: FixedSentimentModel, **params) -> DataFrame:
    """Train on four fifths of the texts; put the new model in use if it labels more of the others rightly.

    ``rows`` are usable training rows. All rows of one text are on the same side, and a rerun holds out the
    same texts. Returns one row with both sides' sizes, both models' correct labels, and ``promoted``.
    Without rows on either side no model is trained.
    """
    spark = rows.sparkSession
    dealt = with_fold(rows.select("text", LABEL), HELD_OUT).persist()
    try:
        training, test = dealt.where(F.col("fold") != HELD_OUT), dealt.where(F.col("fold") == HELD_OUT)
        sizes, correct, promoted = (training.count(), test.count()), [0, 0], False
        state = current_state(spark, f"{registry}/in_use")
        if sizes[1]:
            correct[0] = _correct(model_in_use(spark, registry, first), test)
        if all(sizes):
            model = fit_sentiment(training, **params)
            correct[1] = _correct(PipelineScorer(model), test)
            promoted = correct[1] > correct[0]
            if promoted:
                path = f"{registry}/models/{uuid.uuid4().hex}"
                save_model(model, path)
                write_marked(spark.createDataFrame([(path,)], "path string"), f"{registry}/in_use", removed=state.parts)
    finally:
        dealt.unpersist()
    return spark.createDataFrame([(*sizes, *correct, promoted)], "training_rows long, test_rows long, "
                                 "current_correct long, retrained_correct long, promoted boolean")


def _correct(model: FixedSentimentModel | PipelineScorer, test: DataFrame) -> int:
    return model.score(test, text_col="text").where(F.col("polarity") == F.col(LABEL)).count()
