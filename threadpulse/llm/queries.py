"""Every operation applied to the tables in a folder, as functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm import (
    decontamination, near_duplicates, phrases, quality_grades, quality_rules, ranked_search, secrets, sharding,
    similar_sets, token_files, toxicity, url_filter, word_tokens)
from threadpulse.sources.files import read_table
from threadpulse.sources.workspace import new_run_dir

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}
SHARDS = 24


def tokenizer_path(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a test item, with the item and how much of it they hold."""
    return decontamination.contaminated_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl, by their URLs."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, url_filter.train_url_model())


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    ratios = secrets.train_transition_ratios(secrets.labelled_strings(spark))
    return secrets.find_secrets(read_table(spark, tables_dir, "documents"), ratios).drop("found")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and which one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def word_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = word_tokens.encode_documents(
        read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return word_tokens.token_digests(encoded)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and its slot there, and its shard once there is one more."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document, and whether its quality is good enough."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules.judge_quality(
        docs, quality_rules.fit_quality_rules(docs, read_table(spark, tables_dir, "labels")))


def quality_ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for poor text, 1 for good but toxic text, 2 for good text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grade to expect of each document, and whether it is good enough."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_grades.fit_grades(docs, quality_ratings(read_table(spark, tables_dir, "labels")))
    return quality_grades.grade_documents(docs, model)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, and list what a reader finds in them."""
    path = f"{new_run_dir(spark, 'token-files')}/tokens"
    token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path)


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))


def similar_shingle_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of texts that share 90% of their three-word shingles."""
    return similar_sets.similar_set_groups(read_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search.search_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
