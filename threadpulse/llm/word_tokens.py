"""Encoding documents with a word-based BPE tokenizer through a table of distinct pieces of text.

The library encodes slowly and texts repeat their words. So texts are gathered into segments of about
2 MB and cut into pieces of a word or less. Each distinct piece is encoded once by a task, and the ids
are joined back to the documents by the pieces' positions. Nothing is shuffled.

Decoding joins each id with its piece in the tokenizer's vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadpulse.llm.piece_cache import PieceIds, load_tokenizer
from threadpulse.llm.tables import texts
from threadpulse.llm.text_blocks import blocks


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    loaded = load_tokenizer(path)
    if loaded.decoder is not None:
        raise ValueError("only tokenizers without a decoder of their own are supported")
    return loaded


@lru_cache(maxsize=1)
def _pieces(path: str) -> pa.Array:
    """The piece of each id, in the order of ids; the vocabulary file bounds their number."""
    vocabulary = _tokenizer(path).get_vocab(with_added_tokens=True)
    by_id = [None] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        by_id[number] = piece
    return pa.array(by_id, pa.string())


def _decode(path: str, ids: pa.ListArray) -> pa.Array:
    """Texts of lists of ids: their pieces, joined by a space."""
    offsets = pc.subtract(ids.offsets, ids.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, _pieces(path).take(ids.flatten())), " ")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per document: ``doc_id``, its token ``ids`` and their ``decoded`` text.

    The ids are those of the whole text without special tokens added. Null,
    empty and blank texts have no ids and decode to an empty text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceIds(_tokenizer(tokenizer_file))
        for block in blocks(batches):
            found, bounds = known.encode(block.column("text"))
            ids = pa.ListArray.from_arrays(bounds.astype(np.int32), found)
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"), "ids": ids, "decoded": _decode(tokenizer_file, ids)})

    return texts(docs).mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``ids``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = _decode(tokenizer_file, batch.column("ids"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text], ["doc_id", "text"])

    ids = F.coalesce("ids", F.array().cast("array<int>")).alias("ids")
    return encoded.select("doc_id", ids).mapInArrow(decode, "doc_id long, text string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens, and SHA-256 of the ids (decimal, joined by a space) and of the decoded text."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
