"""Preparation of language-model training text on Apache Spark.

Each module holds one operation and works on DataFrames with ``doc_id`` and
``text`` columns (``page_id`` and ``url`` for the URL filter). Null texts count
as empty ones. ``queries`` applies every operation to the tables in a folder.
"""
