"""Cleans a document table for training and encodes what remains.

Each stage of STAGES takes (spark, docs, tables_dir) and works on all documents
that the stage before it kept. Its result is written to the shared folder and
read again. ``run`` applies the stages to the folder's ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.llm import decontamination, near_duplicates, quality_rules, secrets, word_tokens
from threadpulse.llm.queries import tokenizer_path
from threadpulse.llm.tables import saved
from threadpulse.sources.files import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the rules are fitted to the folder's ``labels``."""
    trees = quality_rules.fit_quality_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.with_good_quality(docs, trees)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the folder's ``benchmark``."""
    return decontamination.without_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets by a mark, and count the characters anew."""
    ratios = secrets.train_transition_ratios(secrets.labelled_strings(spark))
    return secrets.mask_secrets(docs, ratios)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return word_tokens.encode_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded documents: ``doc_id``, token ``ids`` and ``decoded`` text."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
