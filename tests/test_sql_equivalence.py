"""Each query equals its SQL statement run by DuckDB over the same tables (as multisets of rows)."""

import pytest

from compare import diff, duck_connection
from threadpulse.functions.text import render_stop_words
from threadpulse.plans import collection, dashboard, modeling, topics

CASES = {
    "filter_time_range": (dashboard.filter_time_range, dashboard.FILTER_TIME_RANGE_SQL),
    "filter_post": (dashboard.filter_post, dashboard.FILTER_POST_SQL),
    "polarity_breakdown": (dashboard.polarity_breakdown, dashboard.POLARITY_BREAKDOWN_SQL),
    "polarity_by_document_type": (dashboard.polarity_by_document_type, dashboard.POLARITY_BY_DOCUMENT_TYPE_SQL),
    "polarity_by_post": (dashboard.polarity_by_post, dashboard.POLARITY_BY_POST_SQL),
    "polarity_by_user": (dashboard.polarity_by_user, dashboard.POLARITY_BY_USER_SQL),
    "polarity_timeline_hourly": (dashboard.polarity_timeline_hourly, dashboard.POLARITY_TIMELINE_HOURLY_SQL),
    "polarity_timeline_daily": (dashboard.polarity_timeline_daily, dashboard.POLARITY_TIMELINE_DAILY_SQL),
    "top_terms": (dashboard.top_terms, dashboard.TOP_TERMS_SQL),
    "match_text": (dashboard.match_text, dashboard.MATCH_TEXT_SQL),
    "search_polarity_breakdown": (dashboard.search_polarity_breakdown, dashboard.SEARCH_POLARITY_BREAKDOWN_SQL),
    "post_dashboard": (dashboard.post_dashboard, dashboard.POST_DASHBOARD_SQL),
    "post_timeline": (dashboard.post_timeline, dashboard.POST_TIMELINE_SQL),
    "post_top_terms": (dashboard.post_top_terms, dashboard.POST_TOP_TERMS_SQL),
    "top_terms_by_polarity": (dashboard.top_terms_by_polarity, dashboard.TOP_TERMS_BY_POLARITY_SQL),
    "analyze_text": (dashboard.analyze_text, dashboard.ANALYZE_TEXT_SQL),
    "duplicate_documents_report": (dashboard.duplicate_documents_report, dashboard.DUPLICATE_DOCUMENTS_REPORT_SQL),
    "deduplicate_serving_table": (dashboard.deduplicate_serving_table, dashboard.DEDUPLICATE_SERVING_TABLE_SQL),
    "rescore_store_changes": (dashboard.rescore_store_changes, dashboard.RESCORE_STORE_CHANGES_SQL),
    "thread_polarity_rollup": (dashboard.thread_polarity_rollup, dashboard.THREAD_POLARITY_ROLLUP_SQL),
    "user_polarity_trend": (dashboard.user_polarity_trend, dashboard.USER_POLARITY_TREND_SQL),
    "reply_depth_distribution": (dashboard.reply_depth_distribution, dashboard.REPLY_DEPTH_DISTRIBUTION_SQL),
    "find_negative_waves": (dashboard.find_negative_waves, dashboard.FIND_NEGATIVE_WAVES_SQL),
    "read_raw_topic": (topics.read_raw_topic, topics.READ_RAW_TOPIC_SQL),
    "flatten_envelope": (topics.flatten_envelope, topics.FLATTEN_ENVELOPE_SQL),
    "reject_report": (topics.reject_report, topics.REJECT_REPORT_SQL),
    "redelivered_messages": (topics.redelivered_messages, topics.REDELIVERED_MESSAGES_SQL),
    "deduplicate_messages": (topics.deduplicate_messages, topics.DEDUPLICATE_MESSAGES_SQL),
    "label_polarity": (topics.label_polarity, topics.LABEL_POLARITY_SQL),
    "parse_document_time": (topics.parse_document_time, topics.PARSE_DOCUMENT_TIME_SQL),
    "conform_serving": (topics.conform_serving, topics.CONFORM_SERVING_SQL),
    "score_documents": (topics.score_documents, topics.SCORE_DOCUMENTS_SQL),
    "post_comment_polarity": (topics.post_comment_polarity, topics.POST_COMMENT_POLARITY_SQL),
    "backfill_serving_table": (topics.backfill_serving_table, topics.BACKFILL_SERVING_TABLE_SQL),
    "normalize_posts": (collection.normalize_posts, collection.NORMALIZE_POSTS_SQL),
    "explode_comments": (collection.explode_comments, collection.EXPLODE_COMMENTS_SQL),
    "explode_replies": (collection.explode_replies, collection.EXPLODE_REPLIES_SQL),
    "flatten_threads": (collection.flatten_threads, collection.FLATTEN_THREADS_SQL),
    "flatten_threads_with_replies": (collection.flatten_threads_with_replies,
                                     collection.FLATTEN_THREADS_WITH_REPLIES_SQL),
    "validate_documents": (collection.validate_documents, collection.VALIDATE_DOCUMENTS_SQL),
    "quarantine_invalid_documents": (collection.quarantine_invalid_documents,
                                     collection.QUARANTINE_INVALID_DOCUMENTS_SQL),
    "parse_targets": (collection.parse_targets, collection.PARSE_TARGETS_SQL),
    "missing_targets": (collection.missing_targets, collection.MISSING_TARGETS_SQL),
    "thread_sizes": (collection.thread_sizes, collection.THREAD_SIZES_SQL),
    "post_engagement": (collection.post_engagement, collection.POST_ENGAGEMENT_SQL),
    "model_vocabulary_coverage": (topics.model_vocabulary_coverage, topics.MODEL_VOCABULARY_COVERAGE_SQL),
    "score_collected_threads": (collection.score_collected_threads, collection.SCORE_COLLECTED_THREADS_SQL),
    "cast_label": (modeling.cast_label, modeling.CAST_LABEL_SQL),
    "tokenize": (modeling.tokenize, modeling.TOKENIZE_SQL),
    "remove_stopwords": (modeling.remove_stopwords, modeling.REMOVE_STOPWORDS_SQL),
    "conflicting_training_labels": (modeling.conflicting_training_labels, modeling.CONFLICTING_TRAINING_LABELS_SQL),
    "embedding_vocabulary": (modeling.embedding_vocabulary, modeling.EMBEDDING_VOCABULARY_SQL),
    "classify": (modeling.classify, modeling.CLASSIFY_SQL),
    "fixed_model_accuracy": (modeling.fixed_model_accuracy, modeling.FIXED_MODEL_ACCURACY_SQL),
    "embed_documents": (modeling.embed_documents, modeling.EMBED_DOCUMENTS_SQL),
}

_connections = {}


def _con(path):
    if path not in _connections:
        _connections[path] = duck_connection(path)
    return _connections[path]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, name, tables):
    from conftest import data_dir

    path = data_dir(tables)
    job, sql = CASES[name]
    only_spark, only_sql = diff(job(spark, path), _con(path), render_stop_words(sql), digits=6)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
