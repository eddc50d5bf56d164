"""Tokenizers and stop words.

Two tokenizers coexist on purpose:

* the *model* tokenizer lower-cases the text and keeps runs of ASCII letters,
  digits and underscores (a regex tokenizer splitting on ASCII ``\\W``), so an
  accented letter breaks a word: ``città`` gives ``citt``;
* the *index* analyzer keeps lower-cased runs of Unicode letters, so
  ``città`` stays whole while digits and underscores separate terms.

Both then drop the Snowball Italian stop words that ship with Spark ML.
"""

from __future__ import annotations

import functools
import glob
import os
import zipfile

from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_TOKEN_PATTERN = r"[a-z0-9_]+"
INDEX_TERM_PATTERN = r"\p{L}+"


@functools.lru_cache(maxsize=None)
def stop_words(language: str = "italian") -> tuple[str, ...]:
    """Spark ML's default stop-word list for ``language``, in file order.

    The list is the resource bundled in the Spark ML jar, the same one
    ``StopWordsRemover.loadDefaultStopWords`` returns, read without a JVM so
    that plain SQL (for example a DuckDB check) can use it too.
    """
    import pyspark

    jars = glob.glob(os.path.join(os.path.dirname(pyspark.__file__), "jars", "spark-mllib_*.jar"))
    if not jars:
        from pyspark.ml.feature import StopWordsRemover

        return tuple(StopWordsRemover.loadDefaultStopWords(language))
    with zipfile.ZipFile(jars[0]) as jar:
        raw = jar.read(f"org/apache/spark/ml/feature/stopwords/{language}.txt")
    return tuple(w for w in raw.decode("utf-8").split("\n") if w.strip())


def drop_stop_words(tokens: Column, words: tuple[str, ...] | None = None) -> Column:
    """Remove stop words from an array of tokens, keeping order and repeats.

    ``array_except`` would also collapse repeats, so an element filter is used;
    the optimizer turns the literal list into a hash set lookup.
    """
    words = stop_words() if words is None else words
    return F.filter(tokens, lambda t: ~t.isin(list(words)))


def model_tokens(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and underscores; null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(MODEL_TOKEN_PATTERN), 0)


def model_terms(text: Column) -> Column:
    """Model tokens less the Italian stop words (what the classifier sees)."""
    return drop_stop_words(model_tokens(text))


def index_terms(text: Column) -> Column:
    """The search analyzer: lower-cased Unicode letter runs less Italian stop words, unstemmed."""
    return drop_stop_words(F.regexp_extract_all(F.lower(text), F.lit(INDEX_TERM_PATTERN), 0))


def query_terms(spark, query: str) -> list[str]:
    """Analyze a search string with exactly the expression applied to stored texts."""
    from pyspark.sql import functions as F

    row = spark.range(1).select(index_terms(F.lit(query)).alias("terms")).first()
    return list(row["terms"] or [])


def sql_string_list(values) -> str:
    """Render strings as a SQL list literal body: 'a', 'b', ..."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def render_stop_words(sql: str, language: str = "italian") -> str:
    """Fill the ``{stop_words}`` placeholder of a checking SQL statement with the quoted list."""
    return sql.replace("{stop_words}", sql_string_list(stop_words(language)))
