"""Phrases whose words stand together more often than apart, mined from relations of occurrences.

1. Texts are cut into pieces at punctuation and line ends. The occurrences of all words form a relation
   in the order of the text, written by blocks of a few megabytes of text. A piece lies in one block.
2. Each block counts its own groups of words. Their numbers are cut into ranges; Spark brings the counts of
   a range together, where they are added up and the frequent groups are found.
3. A semi-join takes the frequent groups back to the blocks that hold them, which drop all other
   occurrences. The blocks lie in buckets, so the join does not move them. What is left is merge-joined with itself by piece and adjacent position: two groups that
   overlap in all but one word each make a group that is a word longer. Step 2 follows for these.

A group is known by a 64-bit number made from the numbers of the two shorter groups in it, and those of
words differ by language. So all counts are per language. Groups of a block are made again from its
relation whenever they are needed, as that is quicker than to write them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.tables import bucketed, saved, scratch_schema
from threadpulse.llm.text_blocks import blocks, byte_table, mix, words_of

LEAST_COUNT = 30
LONGEST = 4
BEST = 2_000
COVERED_PERCENT = 80
NO_LANGUAGE = "und"
BLOCK_BYTES = 8 << 20
RANGE_OCCURRENCES = 2 << 20

_BREAKS = byte_table(*b".,;:!?", range(0x0A, 0x0E))
_OUTSIDE = _BREAKS | byte_table(0x20, 0x09)
# codes: the group of each occurrence, as a place among the block's groups, the most frequent first.
# joined: a bit for each occurrence, whether the next one directly follows.
_OCCURRENCES = "block long, size long, codes binary, joined binary"
_WORDS = "words binary, words_size long, word_langs binary, langs array<string>, lang_words array<long>"
_COUNTS = "range long, block long, start long, size long, ids binary, counts binary"
_FREQUENT = "block long, codes binary, totals binary"


class Groups(NamedTuple):
    """The groups of words in a block: their numbers in order, and the group of each occurrence."""

    ids: np.ndarray
    codes: np.ndarray
    joined: np.ndarray
    about: Callable[[np.ndarray], tuple[pa.Array, pa.Array]]  # what some groups are made of


def _packed(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Whole numbers in little room: their lowest bytes, then the next ones and so on, compressed."""
    width = np.dtype(kind).itemsize
    planes = np.ascontiguousarray(np.ascontiguousarray(numbers, kind).view(np.uint8).reshape(-1, width).T)
    return pa.compress(pa.py_buffer(planes), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: str = "<u4") -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, width * size, codec="zstd"), np.uint8) if size else np.empty(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).reshape(-1).view(kind)


def _common_first(codes: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The groups in the order of their frequency, and the codes by that order, which compress better."""
    order = np.argsort(-np.bincount(codes, minlength=groups), kind="stable")
    return order, _places(order)[codes]


def _places(order: np.ndarray) -> np.ndarray:
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return places


def _cut_bytes(numbers: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of runs of numbers, from each cut to the next."""
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * numbers.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(numbers))]).cast(pa.binary())


def _joined_bytes(column: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all rows of a binary column, and how many each row has."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, kind), np.empty(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return np.frombuffer(data.tobytes(), kind), np.diff(offsets) // np.dtype(kind).itemsize


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Single rows; a list of structs stays in Arrow."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            yield {name: row.column(name).flatten() if name == "kept" else row.column(name)[0].as_py()
                   for name in batch.schema.names}


def _word_ids(words: np.ndarray, word_langs: np.ndarray, langs: pa.Array) -> np.ndarray:
    named = words_of(pa.RecordBatch.from_arrays([langs], ["text"]), outside=byte_table())
    seeds = np.zeros(len(langs), np.uint64)
    seeds[named.text] = named.hash
    return mix(words ^ mix(seeds[word_langs]))


def _word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for number, block in enumerate(blocks(batches, block_bytes=BLOCK_BYTES)):
        words = words_of(block, lower=True, outside=_OUTSIDE)
        langs = block.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy()[words.text]
        piece = np.searchsorted(np.flatnonzero(_BREAKS[words.data]), words.starts)
        joined = (piece[1:] == piece[:-1]) & (words.text[1:] == words.text[:-1])
        _, first, codes = np.unique(_word_ids(words.hash, lang, langs.dictionary), return_index=True, return_inverse=True)
        order, codes = _common_first(codes, len(first))
        first = first[order]
        distinct = " ".join(_spans(words.data, words.starts[first], words.ends[first]).to_pylist()).encode()
        yield pa.RecordBatch.from_pylist([{
            "block": (part << 32) + number, "size": len(codes), "codes": _packed(codes),
            "joined": np.packbits(joined).tobytes(), "words_size": len(distinct),
            "words": pa.compress(distinct, codec="zstd", asbytes=True),
            "word_langs": _packed(lang[first]), "langs": langs.dictionary.to_pylist(),
            "lang_words": np.bincount(lang, minlength=len(langs.dictionary)).tolist()}], schema=pa.schema([
                ("block", pa.int64()), ("size", pa.int64()), ("codes", pa.binary()), ("joined", pa.binary()),
                ("words", pa.binary()), ("words_size", pa.int64()), ("word_langs", pa.binary()), ("langs", pa.list_(pa.string())),
                ("lang_words", pa.list_(pa.int64()))]))


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte spans as strings, with A-Z in lower case."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    taken = data[at]
    taken = np.where((taken >= 65) & (taken <= 90), taken + 32, taken).astype(np.uint8)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)]).cast(pa.string())


def _joined(row: dict) -> np.ndarray:
    joined = np.zeros(row["size"], bool)
    joined[:-1] = np.unpackbits(np.frombuffer(row["joined"], np.uint8), count=max(row["size"] - 1, 0))
    return joined


def _single_words(row: dict) -> Groups:
    text = pa.decompress(row["words"], row["words_size"], codec="zstd", asbytes=True) if row["words_size"] else b""
    words = words_of(pa.RecordBatch.from_arrays([pa.array([text]).cast(pa.string())], ["text"]), outside=byte_table(0x20))
    langs, lang = pa.array(row["langs"], pa.string()), _unpacked(row["word_langs"], len(words.hash))

    ids = _word_ids(words.hash, lang, langs)
    order = np.argsort(ids)

    def about(some: np.ndarray) -> tuple[pa.Array, pa.Array]:
        some = order[some]
        return _spans(words.data, words.starts[some], words.ends[some]), langs.take(pa.array(lang[some]))

    return Groups(ids[order], _places(order)[_unpacked(row["codes"], row["size"])], _joined(row), about)


def _longer_groups(row: dict) -> Groups:
    """Merge-join the occurrences in a block with those that directly follow them."""
    ids, codes = np.frombuffer(row["ids"], np.uint64), _unpacked(row["codes"], row["size"])
    at = np.flatnonzero(_joined(row))
    left, right = ids[codes[at]], ids[codes[at + 1]]
    longer, first, codes = np.unique(mix(mix(left) + right), return_index=True, return_inverse=True)
    joined = np.zeros(len(at), bool)
    joined[:-1] = at[1:] == at[:-1] + 1
    return Groups(longer, codes, joined, lambda some: tuple(pa.array(side[first[some]].view(np.int64)) for side in (left, right)))


def _counts_by_range(groups_of: Callable[[dict], Groups], ranges: int):
    """Each block's counts of its groups, in runs that lie in one range of numbers.

    Of the groups' numbers, which ascend, a run has the differences: these are smaller and take less room.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            groups = groups_of(row)
            counts = np.bincount(groups.codes, minlength=len(groups.ids)).astype(np.int32)
            found, starts = np.unique(
                (groups.ids >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), return_index=True)
            ends = np.append(starts[1:], len(groups.ids))[:len(starts)]
            runs = [slice(*run) for run in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "range": pa.array(found.astype(np.int64)), "block": pa.array(np.full(len(found), row["block"], np.int64)),
                "start": pa.array(starts.astype(np.int64)), "size": pa.array((ends - starts).astype(np.int64)),
                "ids": pa.array([_packed(np.diff(groups.ids[run], prepend=np.uint64(0)), "<u8") for run in runs], pa.binary()),
                "counts": pa.array([_packed(counts[run]) for run in runs], pa.binary())})

    return count


def _frequent_in_range(least: int):
    """Add up the counts of a range; per block its groups that occur ``least`` times or more in all.

    The first block that holds a group gets its total, the others get 0. So one block tells about it.
    """

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")  # the same block tells if the task is repeated
        sizes = table["size"].to_numpy()
        ids = np.concatenate([np.cumsum(_unpacked(run.as_py(), size, "<u8"), dtype=np.uint64)
                              for run, size in zip(table["ids"], sizes, strict=True)])
        counts = np.concatenate([_unpacked(run.as_py(), size) for run, size in zip(table["counts"], sizes, strict=True)])
        ends = np.cumsum(sizes)
        codes = np.arange(len(ids)) + np.repeat(table["start"].to_numpy() - ends + sizes, sizes)
        order = np.argsort(ids, kind="stable")
        in_order = ids[order]
        first = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1]))
        sums = np.add.reduceat(counts[order].astype(np.int64), first)
        kept, totals = np.zeros(len(ids), bool), np.zeros(len(ids), np.int64)
        kept[order] = np.repeat(sums >= least, np.diff(np.append(first, len(ids))))
        totals[order[first]] = sums
        cuts = np.append(0, np.cumsum(kept)[ends - 1])
        out = pa.table({"block": table["block"], "codes": _cut_bytes(codes[kept].astype(np.int32), cuts),
                        "totals": _cut_bytes(totals[kept], cuts)})
        return out.filter(pa.array(np.diff(cuts) > 0))

    return add


def _frequent_occurrences(groups_of: Callable[[dict], Groups]):
    """Keep a block's occurrences of frequent groups, and tell what each group is that this block tells about."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            groups = groups_of(row)
            codes, totals = (_joined_bytes(row["kept"].field(name), kind)[0]
                             for name, kind in (("codes", np.int32), ("totals", np.int64)))
            frequent = np.zeros(len(groups.ids), bool)
            frequent[codes] = True
            told = codes[totals > 0]
            at = np.flatnonzero(frequent[groups.codes])
            joined = groups.joined[at[:-1]] & (at[1:] == at[:-1] + 1)
            first_of, second_of = groups.about(told)
            order, codes = _common_first((np.cumsum(frequent) - 1)[groups.codes[at]], np.count_nonzero(frequent))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"]], pa.int64()), "size": pa.array([len(at)], pa.int64()),
                "codes": pa.array([_packed(codes)]),
                "joined": pa.array([np.packbits(joined).tobytes()]), "ids": pa.array([groups.ids[frequent][order].tobytes()]),
                "known": _one_row(pa.array(groups.ids[told].view(np.int64))), "totals": _one_row(pa.array(totals[totals > 0])),
                "first_of": _one_row(first_of), "second_of": _one_row(second_of)})

    return keep


def _one_row(items: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(items)], items)


def _frequent_groups(
        occurrences: DataFrame, groups_of: Callable[[dict], Groups], kind: str, least: int, buckets: int) -> DataFrame:
    """From a relation of occurrences to that of the frequent groups in it, with what is to be told about them.

    Only the counts and the frequent groups are shuffled; these go to the ``buckets`` in which the blocks lie.
    """
    relation = occurrences.drop("lang_words", "known", "totals", "first_of", "second_of")
    ranges = (occurrences.agg(F.sum("size")).first()[0] or 0) // RANGE_OCCURRENCES + 1
    frequent = (relation.mapInArrow(_counts_by_range(groups_of, ranges), _COUNTS)
                .groupBy("range").applyInArrow(_frequent_in_range(least), _FREQUENT)
                .repartition(buckets, "block")
                .groupBy("block").agg(F.collect_list(F.struct("codes", "totals")).alias("kept")))
    schema = (f"{_OCCURRENCES}, ids binary, known array<long>, totals array<long>, "
              f"first_of array<{kind}>, second_of array<{kind}>")
    return relation.join(frequent, "block").mapInArrow(_frequent_occurrences(groups_of), schema)


def _with_parts(groups: DataFrame, shorter: DataFrame) -> DataFrame:
    """Add to groups of words their phrase, and the counts of all their beginnings (``heads``) and ends (``tails``)."""
    left = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("begin"), F.col("heads"))
    right = shorter.select(F.col("id").alias("right"), "last", F.col("tails"))
    return groups.join(left, "left").join(right, "right").select(
        "id", "left", "right", "lang", "n", F.concat_ws(" ", "begin", "last").alias("phrase"), "last",
        F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"))


def _lowest_cut(size: int) -> tuple:
    """The score of a phrase of ``size`` words where cutting it in two scores lowest, with both parts' counts."""

    def cut(k: int):
        first, rest = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(size - k - 1))
        # Decimals hold the product of any count.
        score = F.expr(f"(cast(n as decimal(20, 0)) * 2000000) div (heads[{k - 1}] + tails[{size - k - 1}])")
        return F.struct(score.alias("score"), F.lit(k).alias("k"), first.alias("l"), rest.alias("r"))

    cuts = [cut(k) for k in range(1, size)]
    return F.least(*cuts) if len(cuts) > 1 else cuts[0]


def _frequent_phrases(rows: DataFrame, least: int, schema: str) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words of each language, and the frequent groups of one word, two words and so on.

    Relations of occurrences are large. So each is dropped from ``schema`` once the next one is written.
    """
    spark, table = rows.sparkSession, f"{schema}.words"
    buckets = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1  # about one block in each
    occurrences = bucketed(rows.mapInArrow(_word_occurrences, f"{_OCCURRENCES}, {_WORDS}"), table, "block", buckets)
    per_lang = F.explode(F.arrays_zip("langs", "lang_words")).alias("w")
    totals = saved(occurrences.select(per_lang).groupBy(F.col("w.langs").alias("lang"))
                   .agg(F.sum("w.lang_words").alias("n_words")), "language-words")
    levels, groups_of, kind = [], _single_words, "string"
    for size in range(1, LONGEST + 1):
        before, table = table, f"{schema}.occurrences_{size}"
        occurrences = bucketed(_frequent_groups(occurrences, groups_of, kind, least, buckets), table, "block", buckets)
        spark.sql(f"DROP TABLE {before}")
        known = (occurrences.select(F.explode(F.arrays_zip("known", "totals", "first_of", "second_of")).alias("g"))
                 .select(F.col("g.known").alias("id"), F.col("g.totals").alias("n"), "g.first_of", "g.second_of"))
        if size == 1:
            level = known.select(
                "id", F.col("second_of").alias("lang"), "n", F.col("first_of").alias("phrase"),
                F.col("first_of").alias("last"), F.array("n").alias("heads"), F.array("n").alias("tails"))
        else:
            level = _with_parts(known.withColumnsRenamed({"first_of": "left", "second_of": "right"}), levels[-1])
        levels.append(saved(level, f"phrases-{size}"))
        groups_of, kind = _longer_groups, "bigint"
    return totals, levels


def mine_phrases(docs: DataFrame, least_count: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to four words of each language.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two
    parts it is cut into, ``n`` words of the language in all, and ``score``, the share of a's doubled
    count in l + r in millionths. Of all cuts the lowest-scoring counts. Words have A-Z in lower case.

    Phrases need ``least_count`` occurrences. One that a longer phrase contains is left out if that phrase
    is at least 80% as frequent. Null and empty texts have no words; documents without a language form
    one of their own, ``und``. Repeated rows count each time.
    """
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    with scratch_schema(docs.sparkSession, "phrases") as schema:
        totals, levels = _frequent_phrases(rows, least_count, schema)
    levels = levels[1:]
    candidates = None
    for size, level in enumerate(levels, 2):
        if size < LONGEST:
            # A phrase inside a much longer one is also inside one that is a single word longer and no rarer.
            longer = levels[size - 1]
            around = (longer.select(F.col("left").alias("id"), "n").union(longer.select("right", "n"))
                      .groupBy("id").agg(F.max("n").alias("covered")))
            level = level.join(around, "id", "left").where(
                f"covered is null or 100 * covered < {COVERED_PERCENT} * n")
        scored = level.withColumn("cut", _lowest_cut(size)).select(
            "lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
        candidates = scored if candidates is None else candidates.union(scored)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (candidates.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score"))


MINE_PHRASES_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(string_split_regex(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents),
places AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS i FROM pieces),
runs AS (SELECT lang, words[i:i + k - 1] AS ws, k FROM places, range(1, 5) AS r(k) WHERE i + k - 1 <= len(words)),
counts AS (
    SELECT lang, ws, array_to_string(ws, ' ') AS phrase, k, count(*) AS f, lang || ':' || phrase AS key
    FROM runs GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE k = 1 GROUP BY lang),
found AS (SELECT * FROM counts WHERE k > 1 AND f >= 30),
cuts AS (
    SELECT *, lang || ':' || array_to_string(ws[1:cut], ' ') AS part,
        lang || ':' || array_to_string(ws[cut + 1:], ' ') AS rest
    FROM found, range(1, 4) AS s(cut) WHERE cut < k),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r, (2000000 * c.f::HUGEINT // (x.f + y.f))::BIGINT AS score
    FROM cuts c JOIN counts x ON x.key = part JOIN counts y ON y.key = rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1),
inner_runs AS (
    SELECT lang, array_to_string(ws[i:i + size - 1], ' ') AS phrase, f
    FROM found, range(1, 4) AS s(i), range(2, 4) AS t(size) WHERE size < k AND i + size - 1 <= k),
covered AS (
    SELECT lang, phrase FROM inner_runs i JOIN found s USING (lang, phrase) WHERE 100 * i.f >= 80 * s.f),
kept AS (SELECT * FROM scored ANTI JOIN covered USING (lang, phrase))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000
"""
