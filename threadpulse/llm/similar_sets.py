"""Documents whose sets of three-word shingles overlap by 90% or more, found without a miss.

The join skips what relations between sets make needless:

1. Equal sets collapse into one. The others are cut into blocks at fixed positions of the hash range, one more
   than the shingles that two linked sets of their size may differ in. So linked sets have an equal block, and
   the index lists sets by whole blocks: entries with other blocks at that position are never read.
2. Sets that share a list form groups. Within a group, the shingles that most copies of a text hold are its core,
   and each copy is kept as its difference from that. The overlap of any two then follows from their short
   differences alone, and sets close to the core are linked without looking at all.
3. A set that is already connected with another is not compared with it again.

Groups are compared in units of bounded size, and every two parts of a large group meet in one unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.components import connected_components
from threadpulse.llm.tables import saved, texts
from threadpulse.llm.text_blocks import blocks, mix, words_of

SHINGLE_WORDS = 3
UNIT_SHINGLES = 1_500_000  # about how many shingles of a group are compared with as many others at once
FEW_HOLDERS = 32  # sets are compared by their whole contents if so few share a shingle on average

# Two sets of a and b shingles overlap by 90% exactly if 19 times the shingles in one of them only is at most a + b.
_DIFFERENCE = 19


def size_classes(largest: int) -> np.ndarray:
    """Least sizes of the classes: linked sets are in the same class or in neighbouring ones."""
    least = [1, 2]
    while least[-1] <= largest:
        least.append(max(least[-1] + 1, (least[-1] - 1) * 10 // 9 + 1))
    return np.array([*least, max(least[-1] + 1, (least[-1] - 1) * 10 // 9 + 1)])


def _block_keys(shingles: np.ndarray, total: np.ndarray, kind: int, largest: int) -> np.ndarray:
    """A hash of each block of a sorted set, for partners of up to ``largest`` shingles."""
    parts = 2 * largest // _DIFFERENCE + 1
    if parts == 1:
        return np.empty(0, np.uint64)  # such sets are linked only if they are equal
    cuts = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
    at = np.concatenate(([0], np.searchsorted(shingles, cuts), [len(shingles)]))
    names = np.arange(parts, dtype=np.uint64) + np.uint64(kind << 32)
    return mix(total[at[1:]] - total[at[:-1]] ^ mix(names + np.uint64(1)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = words_of(block, lower=True).shingles(SHINGLE_WORDS)
        sizes = np.array([len(s) for s in sets])
        least = size_classes(int(sizes.max()))
        kinds = np.searchsorted(least, sizes, side="right") - 1
        keys, ends, names = [], [0], []
        for shingles, kind in zip(sets, kinds.tolist(), strict=True):
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
            names.append((total[-1], np.bitwise_xor.reduce(mix(shingles + np.uint64(1)))))
            if len(shingles):
                # With partners of the same class, and as the smaller one with those of the next.
                keys += [_block_keys(shingles, total, k, int(least[k + 1]) - 1) for k in (kind, kind + 1)]
            ends.append(ends[-1] + sum(map(len, keys[-2:])) if len(shingles) else ends[-1])
        keys = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        names = np.array(names, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_pydict({
            "doc_id": block.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
            "set_a": np.ascontiguousarray(names[:, 0]), "set_b": np.ascontiguousarray(names[:, 1]),
            "keys": pa.ListArray.from_arrays(np.array(ends, np.int32), keys.view(np.int64))})


def _common_core(token: np.ndarray, owner: np.ndarray, sizes: np.ndarray, held_by: np.ndarray) -> np.ndarray:
    """Which tokens most sets around the best connected one hold."""
    centre = np.argmax(np.bincount(owner, held_by[token], minlength=len(sizes)))
    core = np.zeros(len(held_by), bool)
    core[token[owner == centre]] = True
    shared = np.bincount(owner[core[token]], minlength=len(sizes))
    near = 2 * shared > np.maximum(sizes, sizes[centre])
    return 2 * np.bincount(token[near[owner]], minlength=len(held_by)) > near.sum()


def _apart_from(core: np.ndarray, token: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that are either in a set or in the core, but not in both, and the sets they belong to."""
    common, members = np.flatnonzero(core), core[token]
    lacks = np.ones((n, len(common)), bool)
    lacks[owner[members], np.searchsorted(common, token[members])] = False
    sets, at = np.nonzero(lacks)
    return np.concatenate((token[~members], common[at])), np.concatenate((owner[~members], sets))


def _links(token: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all linked sets, given each set's tokens or its difference from a common core."""
    far = np.bincount(owner, minlength=len(sizes))
    # Which sets have a token: members[start[t]:start[t + 1]].
    _, token = np.unique(token, return_inverse=True)
    held_by = np.bincount(token)
    members = owner[np.argsort(token, kind="stable")]
    start = np.concatenate(([0], np.cumsum(held_by)))
    own = np.bincount(owner[held_by[token] == 1], minlength=len(sizes))  # no other set has these
    token, bounds = token[np.argsort(owner, kind="stable")], np.concatenate(([0], np.cumsum(far)))
    group = np.arange(len(sizes))
    for i in np.argsort(far, kind="stable").tolist():
        allowed = sizes + sizes[i]
        open_ = (group != group[i]) & (_DIFFERENCE * np.maximum(np.abs(far - far[i]), own + own[i]) <= allowed)
        if not open_.any():
            continue
        linked = open_ & (_DIFFERENCE * (far + far[i]) <= allowed)
        if not linked[open_].all():
            tokens = token[bounds[i]:bounds[i + 1]]
            lengths = start[tokens + 1] - start[tokens]
            at = np.arange(lengths.sum()) + np.repeat(start[tokens] - np.cumsum(lengths) + lengths, lengths)
            shared = np.bincount(members[at], minlength=len(sizes))
            linked = open_ & (_DIFFERENCE * (far + far[i] - 2 * shared) <= allowed)
        partners = np.flatnonzero(linked)
        _, one = np.unique(group[partners], return_index=True)
        yield from ((i, j) for j in partners[one].tolist())
        group[np.isin(group, group[partners])] = group[i]


def linking_pairs(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Linked pairs of sets that connect all sets with a chain of links.

    Copies of one text are compared by what sets them apart from its common core. These differences have few
    tokens in common, so the work hardly depends on how many copies there are. Sets whose distances from the
    core lie too far apart for a link are compared separately, around cores of their own.
    """
    left, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(left, sizes)

    def keep(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        rows = chosen[owner]
        return left[chosen], sizes[chosen], token[rows], (np.cumsum(chosen) - 1)[owner[rows]]

    while len(left) > 1:
        held_by = np.bincount(token)
        own = np.bincount(owner[held_by[token] == 1], minlength=len(left))
        possible = _DIFFERENCE * own <= sizes + sizes * 10 // 9  # a partner has at most 10/9 of the size
        if not possible.all():
            left, sizes, token, owner = keep(possible)
            continue
        if held_by[token].mean() <= FEW_HOLDERS:
            yield from ((left[i], left[j]) for i, j in _links(token, owner, sizes))
            return
        core = _common_core(token, owner, sizes, held_by)
        far = sizes + core.sum() - 2 * np.bincount(owner[core[token]], minlength=len(left))
        # Linked sets overlap in these ranges around their distances; the first run of overlaps holds the copies.
        order = np.argsort(_DIFFERENCE * far - sizes, kind="stable")
        reach = np.maximum.accumulate((_DIFFERENCE * far + sizes)[order])
        gaps = np.flatnonzero((_DIFFERENCE * far - sizes)[order][1:] > reach[:-1])
        chosen = np.zeros(len(left), bool)
        chosen[order[:gaps[0] + 1] if len(gaps) else order] = True
        names, lengths, tokens, owners = keep(chosen)
        if far[chosen].sum() <= lengths.sum():  # or else the differences would take more room than the sets
            tokens, owners = _apart_from(core, tokens, owners, len(names))
        yield from ((names[i], names[j]) for i, j in _links(tokens, owners, lengths))
        left, sizes, token, owner = keep(~chosen)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each unit; the rows of a unit follow one another."""
    unit, docs, sets = None, [], []

    def found() -> pa.RecordBatch:
        pairs = list(linking_pairs(sets)) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([docs[p[k]] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    for block in blocks(batches):
        shingles = words_of(block, lower=True).shingles(SHINGLE_WORDS)
        for key, doc, own in zip(block.column("unit").to_pylist(), block.column("doc").to_pylist(), shingles, strict=True):
            if key != unit:
                yield found()
                unit, docs, sets = key, [], []
            docs.append(doc)
            sets.append(own)
    yield found()


def _candidate_groups(distinct: DataFrame) -> DataFrame:
    """Connect sets that share a list of the index; each list links its sets with the smallest one."""
    entries = distinct.select("doc", F.explode("keys").alias("key"))
    lists = entries.groupBy("key").agg(F.min("doc").alias("least"), F.count("*").alias("sets")).where("sets > 1")
    pairs = entries.join(lists, "key").where("doc <> least").select(F.col("doc").alias("a"), F.col("least").alias("b"))
    return connected_components(pairs)


def _units(groups: DataFrame) -> DataFrame:
    """Deal the sets of each group into parts of bounded size, and every two parts of a group into one unit."""
    parts = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / UNIT_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.expr("if(parts = 1, array(0L), filter(sequence(0L, parts - 1), x -> x <> part))"))
    return (groups.join(parts, "component").withColumn("part", part).withColumn("other", other)
            .select(F.col("node").alias("doc"),
                    F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("unit")))


def similar_set_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are runs of non-space characters with A-Z in lower case. ``component_id`` is the smallest id that
    links lead to. A document of one or two words has these as its only shingle. One without words, or with a
    null text, has none and is linked with nothing. Rows that share an id count as one document. A row without
    an id belongs to the group of its equals.
    """
    described = saved(texts(docs).mapInArrow(
        _describe, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"), "indexed-sets")
    same = ["set_a", "set_b", "n_shingles"]
    names = saved(described.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc"))
                  .where("doc is not null"), "distinct-sets")
    distinct = described.join(names.withColumnRenamed("doc", "doc_id"), [*same, "doc_id"], "left_semi")
    groups = _candidate_groups(distinct.select(F.col("doc_id").alias("doc"), "keys"))
    sizes = names.groupBy(F.col("doc").alias("node")).agg(F.sum("n_shingles").alias("n_shingles"))
    units = saved(_units(groups.join(sizes, "node")), "comparison-units")
    # The units grow with the documents, so they are never broadcast.
    links = (texts(docs).join(units.hint("merge"), F.col("doc_id") == F.col("doc")).select("unit", "doc", "text")
             .repartition("unit").sortWithinPartitions("unit").mapInArrow(_compare, "a long, b long"))
    linked = connected_components(links)
    labels = names.join(linked, F.col("doc") == F.col("node"), "left").select(
        *same, F.coalesce("component", "doc").alias("component"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return described.drop("keys").join(labels, same, "left").select("doc_id", "n_shingles", own.alias("component_id"))
