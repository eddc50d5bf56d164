"""Token ids of texts through a table of their distinct pieces, each encoded once.

Texts are cut where both kinds of public BPE tokenizers cut in any case:

- before a space that neither white space nor a character beyond ASCII that may be white space follows,
- between an ASCII letter and ASCII punctuation other than an apostrophe,
- around a single line feed between other characters of these kinds.

So the ids of a text are those of its pieces in order. Nothing here loops over pieces in Python.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadpulse.llm.text_blocks import byte_table, text_buffer

END_OF_TEXT = "<|endoftext|>"
TABLE_BYTES = 24 << 20  # then the table starts anew; this bounds memory, not results
PIECES_AT_ONCE = 4_096  # the library holds over a hundred bytes for each token of a call
_SPECIAL = "<|"  # texts with this may hold a special token, and are encoded as a whole

_LETTER = byte_table(range(0x41, 0x5B), range(0x61, 0x7B))
_MARK = byte_table(range(0x21, 0x27), range(0x28, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x7F))
_SOLID = byte_table(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))  # starts no white space


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that encodes whole texts and nothing beside them."""
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    if loaded.token_to_id(END_OF_TEXT) is None:
        raise ValueError(f"only tokenizers with {END_OF_TEXT} are supported")
    return loaded


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start, in ascending order; each text that is not empty starts one."""
    start = np.zeros(len(data) + 1, bool)
    start[offsets] = True
    if len(data) > 2:
        left, right = data[:-1], data[1:]
        start[:-2] |= (left == 0x20) & _SOLID[right]
        start[1:-1] |= _LETTER[left] & _MARK[right]
        alone = (data[1:-1] == 0x0A) & (_LETTER | _MARK)[data[:-2]] & (_LETTER | _MARK)[data[2:]]
        start[1:-2] |= alone
        start[2:-1] |= alone
    return np.flatnonzero(start[:-1])


@lru_cache(maxsize=1)
def known_pieces(path: str) -> PieceIds:
    """The table of this worker process for a tokenizer's file; the next tasks find in it what earlier ones met."""
    return PieceIds(load_tokenizer(path))


class PieceIds:
    """A table of the pieces met so far with their ids. It grows to about ``TABLE_BYTES``."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._end = tokenizer, tokenizer.token_to_id(END_OF_TEXT)
        self._clear()

    def _clear(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), np.empty(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces; no token reaches across the end-of-text token between them."""
        ids, bounds, size = [self._ids], [self._bounds], len(self._ids)
        for start in range(0, len(pieces), PIECES_AT_ONCE):
            joined = END_OF_TEXT.join(pieces.slice(start, PIECES_AT_ONCE).to_pylist())
            found = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int32)
            ends = np.flatnonzero(found == self._end)
            bounds.append(np.append(ends - np.arange(len(ends)), len(found) - len(ends)) + size)
            ids.append(found[found != self._end])
            size += len(ids[-1])
        # All three change together, whatever fails before.
        self._ids, self._bounds, self._pieces = (
            np.concatenate(ids), np.concatenate(bounds), pa.concat_arrays([self._pieces, pieces]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where those of each text start and end."""
        if self._pieces.nbytes + self._ids.nbytes + self._bounds.nbytes > TABLE_BYTES:
            self._clear()
        texts = texts.cast(pa.large_string()).fill_null("")
        special = pc.match_substring(texts, _SPECIAL)
        whole = np.flatnonzero(special.to_numpy(zero_copy_only=False))
        if len(whole):
            return self._with_whole(texts, special, whole)
        data, offsets = text_buffer(texts)
        starts = _piece_starts(data, offsets)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self._pieces)
        unknown, at = at.is_null(), at.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        new = coded.dictionary.filter(unknown)
        if len(new):
            at[at < 0] = np.arange(len(self._pieces), len(self._pieces) + len(new))
            self._learn(new)
        rows = at[coded.indices.to_numpy()]
        first, sizes = self._bounds[rows], self._bounds[rows + 1] - self._bounds[rows]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self._ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
        return ids, ends[np.searchsorted(starts, offsets)]

    def _with_whole(self, texts: pa.Array, special: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = self.encode(pc.if_else(special, "", texts))
        parts = [ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        for i in whole.tolist():
            parts[i] = np.array(self._tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.int32)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
