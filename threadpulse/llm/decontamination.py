"""Benchmark decontamination by a size-partitioned minwise containment search.

It finds documents that contain at least 75% of the five-word shingles of a
test item, however long the document is. Everything runs as DataFrame operations.

- Items are partitioned by their number of shingles. The minwise sketch of an
  item is the smallest of its shingle hashes. An item of n shingles needs
  n - ceil(0.75 n) + 1 of them: a document that lacks all of these lacks more
  than a quarter of the item. So the search misses nothing.
- Shingles of documents are looked up in the sketches of the partitions that
  fit into a document of their size. Only hits go on, as pairs of ids.
- For these pairs, the shingles themselves are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import saved, texts

SHINGLE_WORDS = 5
PERCENT = 75
_BETWEEN_WORDS = r"[\x00-/:-@\[-`{-\x7F]+"  # ASCII other than letters and digits


def _words(text: Column) -> Column:
    """Lower-case words; one to four of them are filled up with empty ones, so that they make one shingle."""

    def filled(words: Column) -> Column:
        missing = F.when(F.size(words) > 0, SHINGLE_WORDS - F.size(words)).otherwise(0)
        return F.when(missing <= 0, words).otherwise(
            F.concat(words, F.array_repeat(F.lit(""), F.greatest(missing, F.lit(0)))))

    # An array of one names the words, so that the text is split once.
    words = F.array_remove(F.split(F.lower(text), _BETWEEN_WORDS), "")
    return F.transform(F.array(words), filled)[0]


def _shingles(words: Column) -> Column:
    """Every run of five words as a struct of w0 to w4."""
    runs = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(words, k + 1, runs).alias(f"w{k}") for k in range(SHINGLE_WORDS)])


def _shingle_texts(words: Column) -> Column:
    return F.array_distinct(F.transform(_shingles(words), lambda s: F.concat_ws(
        " ", *[s[f"w{k}"] for k in range(SHINGLE_WORDS)])))


def _hashes(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per shingle of the column ``words``: the keys and its ``hash``."""
    each = rows.select(*keys, F.explode(_shingles(F.col("words"))).alias("s"))
    return each.select(*keys, F.xxhash64(*[F.col(f"s.w{k}") for k in range(SHINGLE_WORDS)]).alias("hash"))


def item_sketches(items: DataFrame) -> DataFrame:
    """Sketch hashes of items (item_id, words): ``hash``, ``item_id`` and the partition's ``least_size``."""
    hashes = _hashes(items, "item_id").distinct()
    sizes = hashes.groupBy("item_id").agg(F.array_sort(F.collect_list("hash")).alias("hashes"))
    needed = F.ceil(F.size("hashes") * PERCENT / 100).cast("int")
    # Partitions double in size; least_size is what a document needs for the partition's smallest item.
    smallest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))))
    return sizes.select("item_id", F.ceil(smallest * PERCENT / 100).cast("int").alias("least_size"),
                        F.explode(F.slice("hashes", 1, F.size("hashes") - needed + 1)).alias("hash"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a test item it contains.

    Columns: ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles``
    and ``containment`` (0.75 to 1). Case and punctuation don't count. An item
    of fewer than five words is found only in documents that consist of just
    these words. Null and empty texts, on either side, match nothing. Rows
    without an id are passed over. Rows that repeat an id count as one.
    """
    items = saved(benchmark.where("item_id is not null").select("item_id", _words(F.col("text")).alias("words")),
                  "benchmark-words")
    sketches = saved(item_sketches(items), "item-sketches")
    highest = sketches.agg(F.max("hash")).first()[0]
    words = texts(docs).where("doc_id is not null").select("doc_id", _words(F.col("text")).alias("words"))
    # Never null, so the join below adds no null check, which would split each text again.
    hashes = _hashes(words.withColumn("n_words", F.coalesce(F.size("words"), F.lit(0))), "doc_id", "n_words")
    hits = (hashes.where(F.col("hash") <= F.lit(highest).cast("long")).join(sketches, "hash")
            .where(f"n_words - {SHINGLE_WORDS - 1} >= least_size"))
    pairs = saved(hits.select("doc_id", "item_id").distinct(), "contamination-candidates")
    known = items.select("item_id", _shingle_texts(F.col("words")).alias("known"))
    found = (texts(docs).join(pairs, "doc_id").join(known, "item_id")
             .select("doc_id", "item_id", F.size("known").alias("item_shingles"),
                     F.size(F.array_intersect("known", _shingle_texts(_words(F.col("text"))))).alias("shared")))
    return (found.where(F.col("shared") * 100 >= F.col("item_shingles") * PERCENT)
            .groupBy("doc_id", "item_id")
            .agg(F.max("shared").alias("shared_shingles"), F.max("item_shingles").alias("item_shingles"))
            .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles")))


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no test item, with all their columns."""
    found = contaminated_documents(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(saved(found, "contaminated"), F.col("doc_id") == F.col("found_id"), "left_anti")
