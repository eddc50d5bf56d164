"""Token ids in files, each document compressed on its own with a shared dictionary.

A table of token files is a folder with two Parquet tables:

- ``dictionary``: one row with the zstandard ``dictionary`` and its ``hash``.
- ``chunks``: rows of about eight megabytes of text each, in the order of document
  ids. ``frames`` holds one compressed frame per document, back to back.
  ``doc_ids``, ``offsets`` (of frames, in bytes) and ``n_tokens`` are the index.
  ``part`` and ``chunk`` give the order of chunks, ``dictionary_hash`` says which
  dictionary the frames need.

A document is read by its chunk's index and one frame, without the others. Ids
are little-endian unsigned 32-bit integers, and each document ends with ``END_ID``.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadpulse.llm.piece_cache import PieceIds, known_pieces
from threadpulse.llm.tables import texts
from threadpulse.llm.text_blocks import blocks

END_ID = 0
SAMPLE_DOCS = 1_000
CHUNK_BYTES = 8 << 20
DICTIONARY_BYTES = 64 << 10
_END = np.array([END_ID], "<u4").tobytes()
_CHUNKS = ("part int, chunk long, doc_ids array<long>, offsets array<long>, n_tokens array<long>, "
           "frames binary, dictionary_hash string")


def _encode(known: PieceIds, block: pa.RecordBatch) -> list[bytes]:
    """Little-endian 32-bit ids of each document, with the end id."""
    ids, bounds = known.encode(block.column("text"))
    data, at = memoryview(ids.astype("<u4").tobytes()), (4 * bounds).tolist()
    return [bytes(data[a:b]) + _END for a, b in zip(at, at[1:], strict=False)]


def _in_one_row(numbers) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(numbers)], pa.array(numbers, pa.int64()))


def train_dictionary(docs: DataFrame, tokenizer_file: str, sample_docs: int = SAMPLE_DOCS) -> bytes:
    """A zstandard dictionary for the ids of documents, from a sample of at most ``sample_docs`` of them.

    The hash of their ids picks the sample. A sample too small to train from
    serves as the dictionary itself.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_pieces(tokenizer_file)
        for block in blocks(batches):
            # Dictionaries gain little from what stands far inside a document.
            yield pa.RecordBatch.from_pydict({"ids": [ids[:16 << 10] for ids in _encode(known, block)]})

    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).distinct()
    sample = texts(docs).join(picked, "doc_id").mapInArrow(encode, "ids binary")
    ids = sorted(bytes(row["ids"]) for row in sample.limit(2 * sample_docs).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(ids)[:DICTIONARY_BYTES] or _END * 2


def dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every document and write it to a new folder ``path``, in ascending order of ``doc_id``.

    Null texts count as empty ones, which have the end id alone. A row without
    an id comes first; rows with the same id stand in the order of their texts.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_file)
    name = dictionary_hash(dictionary)
    spark.createDataFrame([(name, dictionary)], "hash string, dictionary binary").coalesce(1).write.parquet(
        f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, known = TaskContext.get().partitionId(), known_pieces(tokenizer_file)
        compressor = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for chunk, block in enumerate(blocks(batches, block_bytes=CHUNK_BYTES)):
            encoded = _encode(known, block)
            frames = [compressor.compress(ids) for ids in encoded]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "chunk": pa.array([chunk], pa.int64()),
                "doc_ids": _in_one_row(block.column("doc_id")),
                "offsets": _in_one_row(np.cumsum([0, *map(len, frames)], dtype=np.int64)),
                "n_tokens": _in_one_row([len(ids) // 4 for ids in encoded]),
                "frames": [b"".join(frames)], "dictionary_hash": [name]})

    (texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(compress, _CHUNKS).write.parquet(f"{path}/chunks"))


def _dictionary(spark: SparkSession, path: str) -> zstandard.ZstdCompressionDict:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if dictionary_hash(bytes(row["dictionary"])) != row["hash"]:
        raise ValueError(f"the dictionary of {path} is damaged")
    return bytes(row["dictionary"])


def _frames(chunk: dict, dictionary: bytes) -> Iterator[tuple[int | None, bytes]]:
    if chunk["dictionary_hash"] != dictionary_hash(dictionary):
        raise ValueError("these frames need another dictionary")
    opened = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    offsets, frames = chunk["offsets"], memoryview(chunk["frames"])
    for doc_id, start, end in zip(chunk["doc_ids"], offsets, offsets[1:], strict=False):
        yield doc_id, opened.decompress(frames[start:end])


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, or None; only its own frame is decompressed."""
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    row = (spark.read.parquet(f"{path}/chunks").where(F.array_contains("doc_ids", F.lit(doc_id)))
           .select(F.array(F.lit(doc_id)).alias("doc_ids"), "dictionary_hash",
                   F.array(F.lit(0).cast("long"), F.get("offsets", at) - F.get("offsets", at - 1)).alias("offsets"),
                   F.substr("frames", (F.get("offsets", at - 1) + 1).cast("int"),
                            (F.get("offsets", at) - F.get("offsets", at - 1)).cast("int")).alias("frames")).first())
    if row is None:
        return None
    _, ids = next(_frames(row.asDict(), _dictionary(spark, path)))
    return np.frombuffer(ids, "<u4").tolist()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, end ids included, and
    ``ids_crc32`` is the checksum of its ids as they were written.
    """
    dictionary = _dictionary(spark, path)
    chunks = spark.read.parquet(f"{path}/chunks")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = batch.slice(i, 1).to_pylist()[0]
                rows = [(doc, len(ids) // 4, zlib.crc32(ids)) for doc, ids in _frames(chunk, dictionary)]
                sizes = np.array([r[1] for r in rows], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(rows), chunk["part"], np.int32),
                    "chunk": np.full(len(rows), chunk["chunk"], np.int64),
                    "doc_id": pa.array([r[0] for r in rows], pa.int64()),
                    "within": np.cumsum(sizes) - sizes, "n_tokens": sizes,
                    "ids_crc32": pa.array([r[2] for r in rows], pa.int64())})

    documents = chunks.mapInArrow(
        describe, "part int, chunk long, doc_id long, within long, n_tokens long, ids_crc32 long")
    # Totals of chunks add up within their part, and those of the parts over the few parts.
    totals = chunks.select("part", "chunk", F.aggregate(
        "n_tokens", F.lit(0).cast("long"), lambda total, n: total + n).alias("total"))
    parts = totals.groupBy("part").agg(F.sum("total").alias("part_total"))
    parts = parts.select("part", (F.sum("part_total").over(Window.orderBy("part")) - F.col("part_total"))
                         .alias("before_part"))
    in_part = F.sum("total").over(Window.partitionBy("part").orderBy("chunk")) - F.col("total")
    starts = totals.select("part", "chunk", in_part.alias("before")).join(parts, "part")
    return documents.join(starts, ["part", "chunk"]).select(
        "doc_id", (F.col("before_part") + F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
