"""threadpulse: sentiment analytics for social-media threads on Apache Spark.

Exported posts and comments are flattened into one validated document table,
scored for sentiment (a fixed word-vector model or one trained with MLlib),
stored as a date-partitioned table and queried for dashboards. Every operator
is a DataFrame -> DataFrame function that works on batch and streaming input.

Subpackages:
    functions  column expressions (tokenizers, time parsing, JSON envelopes)
    sources    readers and writers (thread exports, CSV, topics, the store)
    operators  DataFrame operators (threads, messages, scoring, analytics)
    plans      end-to-end batch jobs taking (spark, tables_dir)
    streaming  Structured Streaming jobs with checkpoints and reject outputs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
