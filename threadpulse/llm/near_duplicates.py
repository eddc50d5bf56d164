"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of five-word shingles, and two of them are linked when
their sets have a Jaccard similarity of at least 0.75. Groups are the connected
components of these links.

1. Each set gets a fingerprint and 64 minwise tokens. Equal sets collapse into
   one representative, the smallest document id.
2. Several independent trees branch the representatives. A node picks tokens at
   random, and documents go to the child of their own value of a picked token.
   Small nodes are compared exhaustively by their tokens. Large ones branch
   again, and what is still large after ``DEPTH`` levels stays together.
   A pair at the threshold shares the first level of a tree in three cases of
   four, so ``TREES`` trees miss about one pair in ten million.
3. Pairs found this way only form candidate groups. Within each, the full
   shingle sets decide. Groups are compared in units of at most two blocks of
   documents, so no task has to hold a group of unbounded size.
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

TOKENS = 64
LIKELY = 28  # of 64 equal tokens: a pair at the threshold has fewer once in ten million cases
TREES = 12
BRANCHES = 2
DEPTH = 2
SMALL_NODE = 64
BLOCK_DOCS = 2_000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, size=TOKENS, dtype=np.uint64) | np.uint64(1)


def minwise_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, the minima of its hashes under 64 different multipliers, as 32-bit numbers (0 if empty)."""
    out = np.zeros((len(sets), TOKENS), dtype=np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        hashes = np.concatenate([sets[i] for i in full])
        at = np.concatenate(([0], np.cumsum([len(sets[i]) for i in full])[:-1]))
        for k, factor in enumerate(_FACTORS):
            out[full, k] = np.minimum.reduceat(hashes * factor, at) >> np.uint64(32)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = words_of(block, lower=True).shingles()
        tokens = minwise_tokens(sets)
        yield pa.RecordBatch.from_pydict({
            "doc_id": block.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "set_b": np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64).view(np.int64),
            "tokens": pa.array([row.tobytes() for row in tokens], pa.binary()),
        })


def _token_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), TOKENS)


def _children(nodes: np.ndarray, tokens: np.ndarray, branch: int) -> np.ndarray:
    """The child node of each row below its node, by the token that the node picks for this branch."""
    picked = mix(nodes + np.uint64(1 + branch))
    value = tokens[np.arange(len(nodes)), (picked % np.uint64(TOKENS)).astype(np.int64)]
    return mix(picked ^ (value.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def _member_batch(docs: pa.Array, nodes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), docs], ["node", "doc"])


def _enter_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, n = _token_rows(batch.column("tokens")), batch.num_rows
        for tree in range(TREES):
            # One token per tree, all different: a tree's first token is its own number.
            root = np.full(n, tree, np.uint64)
            value = tokens[:, tree].astype(np.uint64)
            yield _member_batch(batch.column("doc"), mix(mix(root + np.uint64(1)) ^ value))


def _branch_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)
        tokens = _token_rows(batch.column("tokens"))
        for branch in range(BRANCHES):
            yield _member_batch(batch.column("doc"), _children(nodes, tokens, branch))


def _links(tokens: np.ndarray, linked) -> Iterator[tuple[int, int]]:
    """Pairs that connect all rows with a chain of links; pairs already connected are not tried."""
    group = np.arange(len(tokens))
    for i in range(1, len(tokens)):
        equal = (tokens[:i] == tokens[i]).sum(axis=1)
        near = np.flatnonzero(equal >= LIKELY)
        near = near[np.argsort(-equal[near], kind="stable")]
        size = 2  # the most similar rows usually settle it
        while len(near := near[group[near] != group[i]]):
            tried, near, size = near[:size], near[size:], 8 * size
            for j in tried[linked(i, tried)].tolist():
                if group[i] != group[j]:
                    group[group == group[i]] = group[j]
                    yield i, j


def _pair_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = []
        for members in batch.column("members").to_pylist():
            docs = [m["doc"] for m in members]
            tokens = np.frombuffer(b"".join(m["tokens"] for m in members), np.uint32).reshape(-1, TOKENS)
            pairs += [(docs[i], docs[j]) for i, j in _links(tokens, lambda i, others: np.ones(len(others), bool))]
        yield _pair_batch(pairs)


def _compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links within each unit; the rows of a unit follow one another."""
    unit, docs, sets = None, [], []

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        own, joined = sets[i], np.concatenate([sets[j] for j in others])
        sizes = np.array([len(sets[j]) for j in others])
        at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
        shared = np.add.reduceat((own[at] == joined).astype(np.int64), np.cumsum(sizes) - sizes)
        return 100 * shared >= 75 * (len(own) + sizes - shared)

    def found() -> pa.RecordBatch:
        return _pair_batch([(docs[i], docs[j]) for i, j in _links(minwise_tokens(sets), similar)])

    for block in blocks(batches):
        units, ids = block.column("unit").to_pylist(), block.column("doc").to_pylist()
        for key, doc, shingles in zip(units, ids, words_of(block, lower=True).shingles(), strict=True):
            if key != unit:
                if len(docs) > 1:
                    yield found()
                unit, docs, sets = key, [], []
            if len(shingles):
                docs.append(doc)
                sets.append(shingles)
    if len(docs) > 1:
        yield found()


def _candidate_pairs(distinct: DataFrame) -> DataFrame:
    """Branch the distinct sets (doc, tokens) through the trees; pairs (a, b) that connect likely neighbours."""
    nodes = distinct.mapInArrow(_enter_trees, "node long, doc long")
    groups, rest = [], []
    for level in range(DEPTH + 1):
        nodes = saved(nodes, "tree-level")
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("doc").alias("least")).where("size > 1")
        shared = saved(nodes.join(sizes, "node"), "shared-nodes")
        groups.append(shared.where(F.col("size") <= SMALL_NODE).groupBy("node")
                      .agg(F.array_sort(F.collect_set("doc")).alias("docs")).select("docs"))
        large = shared.where(F.col("size") > SMALL_NODE)
        if large.isEmpty():
            break
        if level == DEPTH:
            rest.append(large.where("doc <> least").select(F.col("doc").alias("a"), F.col("least").alias("b")))
        else:
            nodes = large.select("node", "doc").join(distinct, "doc").mapInArrow(_branch_again, "node long, doc long")
    small = groups[0]
    for more in groups[1:]:
        small = small.union(more)
    # Trees often find the same few documents: each such set is compared once.
    members = (small.where(F.size("docs") > 1).distinct()
               .select(F.xxhash64("docs").alias("node"), F.explode("docs").alias("doc"))
               .join(distinct, "doc")
               .groupBy("node").agg(F.collect_list(F.struct("doc", "tokens")).alias("members")))
    pairs = members.select("members").mapInArrow(_compare_nodes, "a long, b long")
    for more in rest:
        pairs = pairs.union(more)
    return pairs


def _units(groups: DataFrame) -> DataFrame:
    """Deal the documents of each group (node, component) into units of at most two blocks.

    Every two blocks of a group meet in one unit, so each pair is compared.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.expr("if(blocks = 1, array(0L), filter(sequence(0L, blocks - 1), x -> x <> block))"))
    return (groups.join(sizes, "component").withColumn("block", block).withColumn("other", other)
            .select(F.col("node").alias("doc"),
                    F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("unit")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of non-space characters with A-Z in lower case. A document
    of fewer than five words has its whole word sequence as its only shingle;
    one without words, or a null text, is linked with nothing. ``component_id``
    is the smallest id of the document's group, and the document of that id is
    ``kept``. Rows that share an id count as one document. A row without an id
    belongs to the group of its equals and is kept only if none of them has an id.
    """
    described = saved(texts(docs).mapInArrow(
        _describe, "doc_id long, n_shingles long, set_a long, set_b long, tokens binary"), "shingle-sets")
    distinct = saved(described.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                     .agg(F.min("doc_id").alias("doc"), F.first("tokens").alias("tokens"))
                     .where("doc is not null"), "distinct-sets")
    candidates = _candidate_pairs(distinct.select("doc", "tokens"))
    units = saved(_units(connected_components(candidates)), "comparison-units")
    # The units grow with the documents, so they are never broadcast.
    links = (texts(docs).join(units.hint("merge"), F.col("doc_id") == F.col("doc")).select("unit", "doc", "text")
             .repartition("unit").sortWithinPartitions("unit")
             .mapInArrow(_compare_sets, "a long, b long"))
    groups = connected_components(links)
    labels = distinct.join(groups, F.col("doc") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "doc").alias("component"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return (described.drop("tokens").join(labels, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents of which near_duplicate_groups keeps the id, with all their columns."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
