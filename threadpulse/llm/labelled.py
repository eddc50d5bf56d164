"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import saved, texts


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``labels`` with the text of each labelled document, for at most ``max_rows`` labels.

    Which labels are taken depends on the hash of their id alone.
    """
    taken = labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), *labels.columns).limit(max_rows)
    return texts(docs).join(saved(taken, "labelled-rows"), "doc_id")
