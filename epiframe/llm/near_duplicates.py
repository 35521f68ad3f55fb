"""Near-duplicate documents: a chosen-path similarity join over sets of word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.components import connected
from epiframe.llm.tables import runs, slices, stored
from epiframe.llm.wording import shingle_sets

#: Minwise tokens kept per document; trees branch on them and small nodes compare them.
TOKENS = 128
#: Sets of a node that one task compares exhaustively, at most.
NODE_SIZE = 1 << 14
#: Shingles of full sets that a task compares at once, about: 256 MB of hashes.
CELL_SHINGLES = 1 << 25
#: Levels after which all pairs of a node that tokens cannot part are compared, in blocks.
DEEPEST = 12
#: Chance aimed at, by an estimate, that two sets just at the threshold are compared.
RECALL = 0.99


def _sketches(words: int):
    factors = np.random.default_rng(7).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, keys, tokens = [], [], []
                for own in shingle_sets(part.column("text"), words):
                    sizes.append(len(own))
                    if not len(own):
                        keys.append(None)
                        tokens.append(None)
                        continue
                    least = np.full(TOKENS, 2**64 - 1, np.uint64)
                    for begin in range(0, len(own), 4096):
                        block = own[None, begin : begin + 4096] * factors[:, None]
                        np.minimum(least, block.min(axis=1), out=least)
                    keys.append(blake2b(own.tobytes(), digest_size=16).digest())
                    tokens.append((least >> np.uint64(32)).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(tokens, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "tokens"],
                )

    return sketch


def _token(index: Column) -> Column:
    """The minwise token at a position from 0."""
    return F.substring("tokens", index * 4 + 1, F.lit(4))


def _codes() -> Column:
    """One byte of each minwise token."""
    return F.concat(*(F.substring("tokens", 4 * k + 1, 1) for k in range(TOKENS)))


def _common(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent code at each position of a node, and its share of the node in 255ths."""
    for node in runs(batches, "node"):
        codes = np.frombuffer(b"".join(node.column("codes").to_pylist()), np.uint8).reshape(-1, TOKENS)
        counts = np.array([np.bincount(column, minlength=256) for column in codes.T])
        shares = (255 * counts.max(axis=1) // len(codes)).astype(np.uint8)
        common = [counts.argmax(axis=1).astype(np.uint8).tobytes()], [shares.tobytes()]
        yield pa.RecordBatch.from_arrays([node.column("node").combine_chunks()[:1], *(pa.array(one, pa.binary()) for one in common)], ["node", "common", "shares"])


def _agreement(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a set's codes agree with those of its node, on average."""
    for batch in batches:
        codes, common, shares = (
            np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, TOKENS) for name in ("codes", "common", "shares")
        )
        means = ((codes == common) * shares.astype(np.float64)).mean(axis=1) / 255
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("rep"), pa.array(means)], ["node", "rep", "agreement"])


def _centres(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The set of each large node that agrees most with it, if that is about as much as the threshold asks: ``node``, ``centre``."""
    near = threshold - math.sqrt(threshold * (1 - threshold) / TOKENS)
    coded = stored(members.join(sets.select("rep", _codes().alias("codes")), "rep").select("node", "rep", "size", "codes"), "coded")
    sample = coded.where(F.pmod(F.xxhash64("rep", "node"), F.col("size")) < 64).select("node", "codes")
    common = sample.repartition("node").sortWithinPartitions("node").mapInArrow(_common, "node long, common binary, shares binary")
    rated = coded.join(stored(common, "common"), "node").select("node", "rep", "codes", "common", "shares")
    rated = rated.mapInArrow(_agreement, "node long, rep long, agreement double").where(F.col("agreement") >= near)
    return rated.groupBy("node").agg(F.max(F.struct("agreement", "rep"))["rep"].alias("centre"))


def _around(members: DataFrame, centres: DataFrame, node_size: int) -> DataFrame:
    """Cells that bring each centre together with all members of its nodes, in blocks."""
    pairs = stored(members.join(centres, "node").where("rep != centre").select("centre", "rep").distinct(), "pairs")
    blocks = pairs.groupBy("centre").agg(F.ceil(F.count("*") / (node_size - 1)).alias("blocks"))
    cell = lambda block: F.xxhash64("centre", block.cast("long")).alias("cell")
    others = pairs.join(blocks, "centre").select(cell(F.pmod(F.xxhash64("rep"), F.col("blocks"))), "rep")
    own = blocks.select("centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return others.union(own.select(cell(F.col("block")), "centre"))


def _block_pairs(members: DataFrame, node_size: int) -> DataFrame:
    """Nodes that bring each two members of a large node together, block by block."""
    blocks = F.ceil(2 * F.col("size") / node_size)
    dealt = members.select("node", "rep", F.pmod(F.xxhash64("rep"), blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    return dealt.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "rep")


def _links(documents: DataFrame, cells: DataFrame, words: int, percent: int) -> DataFrame:
    """The links ``a``, ``b`` that full sets confirm within cells."""
    return (
        documents.join(stored(cells, "cells").hint("merge"), "rep")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_confirmed(words, percent), "a long, b long")
    )


def _small_nodes(sets: DataFrame, documents: DataFrame, words: int, percent: int, trees: int, node_size: int) -> tuple[DataFrame, DataFrame | None]:
    """Branch the sets through random trees until no node has over ``node_size`` of them that may still need a link.

    A node splits by two of the minwise tokens, the same ones for all its sets.
    Before that, the set most like the whole node is compared with all of it; a
    node whose sets are tied by then is finished, but for a few that are compared with all. A set that took ``d`` splits
    has met a partner at the threshold ``t`` with chance ``t ** 2d`` in that tree.
    Sets go through more trees until those chances add up to ``RECALL``.

    Returns the small nodes (``node``, ``rep``) and the links found on the way, if any.
    """
    threshold = percent / 100
    missed = [math.log1p(-min(threshold ** (2 * depth), 1 - 1e-9)) for depth in range(1, DEEPEST + 1)]
    trees = max(trees, math.ceil(math.log(1 - RECALL) / missed[0]))
    small = links = tied = texts = used = None
    waiting, begin = sets.select("rep", "tokens", F.lit(0.0).alias("missed")), 0
    while True:
        roots = []
        for tree in range(begin, begin + trees):
            first = 2 * tree % TOKENS
            second = (first + 1 + 2 * tree // TOKENS) % TOKENS
            roots.append(F.xxhash64(F.lit(tree), _token(F.lit(first)), _token(F.lit(second))))
        members, split = waiting.select("rep", F.explode(F.array(*roots)).alias("node")), None
        for level in range(DEEPEST):
            sizes = members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
            members = stored(members.join(sizes, "node"), "nodes")
            done = members.where(F.col("size") <= node_size).select("node", "rep")
            small = done if small is None else small.union(done)
            members = members.where(F.col("size") > node_size)
            if members.isEmpty():
                break
            if texts is None:
                texts = stored(documents.join(members.select("rep").distinct(), "rep", "left_semi"), "crowded")
            members, beside = _open_nodes(members, tied, node_size)
            if beside is not None:
                small = small.union(beside)
                if members.isEmpty():
                    break
            centres = _centres(members, sets, threshold)
            centres = stored(centres if used is None else centres.join(used, "centre", "left_anti"), "centres")
            if not centres.isEmpty():
                now = centres.select("centre").distinct()
                used = now if used is None else used.union(now)
                found = stored(_links(texts, _around(members, centres, node_size), words, percent), "links")
                links = found if links is None else links.union(found)
                tied = stored(connected(links), "tied")
                members, beside = _open_nodes(members, tied, node_size)
                small = small.union(beside)
                if members.isEmpty():
                    break
            if level == DEEPEST - 1:
                small = small.union(_block_pairs(members, node_size))
                break
            deeper = members.select("rep", F.lit(missed[level + 1] - missed[level]).alias("missed"))
            split = deeper if split is None else split.union(deeper)
            first, second = (F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS)).cast("int") for k in (1, 2))
            branch = F.xxhash64("node", _token(first), _token(second))
            members = members.join(sets, "rep").select("rep", branch.alias("node")).distinct()
        if split is None:
            return small, links
        more = split.groupBy("rep").agg(F.sum("missed").alias("more"))
        total = F.col("missed") + trees * missed[0] + F.col("more")
        waiting = stored(waiting.join(more, "rep").withColumn("missed", total).where(F.col("missed") > math.log(1 - RECALL)).drop("more"), "waiting")
        if waiting.isEmpty():
            return small, links
        begin += trees


def _open_nodes(members: DataFrame, tied: DataFrame | None, node_size: int) -> tuple[DataFrame, DataFrame | None]:
    """Part large nodes by what known links leave to do.

    Returns the members of nodes to go on with and, for nodes that are tied together
    but for a few sets, small nodes that bring each of those few together with all.
    Nodes that are tied as a whole are in neither.
    """
    if tied is None:
        return members, None
    half = node_size // 2
    named = members.join(tied, members.rep == tied.id, "left").select("node", "rep", "size", F.coalesce("component", "rep").alias("component"))
    counts = named.groupBy("node", "component").agg(F.count("*").alias("count"))
    main = counts.groupBy("node").agg(F.max(F.struct("count", "component")).alias("main"))
    known = named.join(main, "node").withColumn("rest", F.col("size") - F.col("main.count")).where("rest > 0")
    known = stored(known.select("node", "rep", "size", "rest", (F.col("component") == F.col("main.component")).alias("inside")), "known")
    blocks = F.ceil(F.col("size") / half)
    own = F.array(F.pmod(F.xxhash64("rep"), blocks))
    dealt = known.where(F.col("rest") <= half).select("node", "rep", F.explode(F.when(F.col("inside"), own).otherwise(F.sequence(F.lit(0).cast("long"), blocks - 1))).alias("block"))
    return known.where(F.col("rest") > half).select("node", "rep", "size"), dealt.select(F.xxhash64("node", "block").alias("node"), "rep")


def _groups(codes: np.ndarray, agreeing: float) -> list[np.ndarray]:
    """Members of a node that reach each other through pairs with ``agreeing`` equal codes; groups of one are left out.

    A member once reached is not compared with others of its group again, so a group
    of copies costs little more than one comparison each.
    """
    left, rest, groups = np.arange(len(codes)), codes, []
    while len(left):
        group, waiting = [left[0]], [left[0]]
        left, rest = left[1:], rest[1:]
        while waiting and len(left):
            near = (rest == codes[waiting.pop()]).sum(axis=1) >= agreeing
            if near.any():
                group.extend(left[near])
                waiting.extend(left[near])
                left, rest = left[~near], rest[~near]
        if len(group) > 1:
            groups.append(np.array(group))
    return groups


def _within_memory(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of sets to compare with each other: all at once, or else every two blocks of them."""
    blocks = np.cumsum(sizes) * 2 // CELL_SHINGLES if sizes.sum() > CELL_SHINGLES else np.zeros(len(sizes), np.int64)
    names = np.unique(blocks)
    for k, one in enumerate(names):
        for other in names[k + 1 :] if len(names) > 1 else names:
            yield np.flatnonzero((blocks == one) | (blocks == other))


def _likely_cells(threshold: float):
    """Split each node into cells of sets whose minwise tokens agree about as often as the threshold asks."""
    agreeing = TOKENS * threshold - 4 * math.sqrt(TOKENS * threshold * (1 - threshold))

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_cells, found_reps, held = [], [], 0
        for node in runs(batches, "node"):
            reps, sizes = node.column("rep").to_numpy(), node.column("n_shingles").to_numpy()
            codes = np.frombuffer(b"".join(node.column("codes").to_pylist()), np.uint8).reshape(len(reps), TOKENS)
            for group in _groups(codes, agreeing):
                group = group[np.argsort(reps[group])]
                for some in _within_memory(sizes[group]):
                    own = reps[group[some]]
                    cell = int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)
                    found_cells.append(np.full(len(own), cell))
                    found_reps.append(own)
                    held += len(own)
            if held > 10_000:
                yield pa.RecordBatch.from_arrays([np.concatenate(found_cells), np.concatenate(found_reps)], ["cell", "rep"])
                found_cells, found_reps, held = [], [], 0
        if found_reps:
            yield pa.RecordBatch.from_arrays([np.concatenate(found_cells), np.concatenate(found_reps)], ["cell", "rep"])

    return cells


def _confirmed(words: int, percent: int):
    """Tie the members of each cell that full sets really link to the smallest id they reach."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            pa.RecordBatch.from_arrays(
                [part.column("cell"), part.column("rep"), pa.array([own.tobytes() for own in shingle_sets(part.column("text"), words)], pa.binary())],
                ["cell", "rep", "set"],
            )
            for batch in batches
            for part in slices(batch, "text")
        )
        for cell in runs(parts, "cell"):
            reps = cell.column("rep").to_numpy()
            sets = [np.frombuffer(own, np.uint64) for own in cell.column("set").to_pylist()]
            left = list(np.argsort(reps, kind="stable"))
            ends, tied = [], []
            while left:
                root, reached = left[0], [left.pop(0)]
                while reached and left:
                    own = sets[reached.pop()]
                    others = np.concatenate([sets[k] for k in left])
                    at = np.minimum(np.searchsorted(own, others), len(own) - 1)
                    sizes = np.array([len(sets[k]) for k in left])
                    shared = np.add.reduceat((own[at] == others).astype(np.int64), np.concatenate(([0], np.cumsum(sizes)[:-1])))
                    linked = 100 * shared >= percent * (sizes + len(own) - shared)
                    now = [k for k, hit in zip(left, linked) if hit]
                    left = [k for k, hit in zip(left, linked) if not hit]
                    reached += now
                    ends += [reps[k] for k in now]
                    tied += [reps[root]] * len(now)
            if ends:
                yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()), pa.array(tied, pa.int64())], ["a", "b"])

    return confirm


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, trees: int = 12, node_size: int = NODE_SIZE) -> DataFrame:
    """Link documents whose word-shingle sets overlap by ``percent`` of their union, and name each group.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents
    with equal sets count as one while ``trees`` random trees, and more for sets in
    crowded nodes, bring similar sets together in nodes of at most ``node_size``,
    whose members are compared exhaustively. The number of trees
    follows an estimate of the chance to miss a pair; the share found among texts of
    one template can be lower than ``RECALL``. A link holds only if the full sets
    confirm it.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links reach, the own one included) and ``kept`` (whether
    that is the own id). Texts that are NULL or without words have no shingles and
    link with nothing; rows without an id are returned as unlinked and kept. Rows
    that repeat an id and its text share one answer. Ids must be whole numbers.
    """
    documents = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(
        documents.mapInArrow(_sketches(words), "doc_id long, n_shingles long, set_key binary, tokens binary"), "sketches"
    )
    sets = stored(
        sketches.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "tokens", "n_shingles")).alias("one"))
        .select("set_key", F.col("one.doc_id").alias("rep"), "one.tokens", "one.n_shingles"),
        "sets",
    )
    texts = documents.withColumnRenamed("doc_id", "rep")
    nodes, links = _small_nodes(sets, texts, words, percent, trees, node_size)
    likely = (
        nodes.join(sets.select("rep", "n_shingles", _codes().alias("codes")), "rep")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_likely_cells(percent / 100), "cell long, rep long")
        .distinct()
    )
    confirmed = _links(texts, likely, words, percent)
    groups = connected(confirmed if links is None else confirmed.union(links))
    named = sets.join(groups, sets.rep == groups.id, "left").select("set_key", F.coalesce("component", "rep").alias("component_id"))
    return (
        sketches.drop("tokens")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
