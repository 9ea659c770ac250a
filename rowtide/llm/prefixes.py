"""Prefix trie of conversations: which openings are shared, and how much text their sharing saves.

A node is a distinct sequence of first turns; its members are the conversations that begin with it. The
root is the empty sequence. A node is named by its depth and its smallest member.

Each conversation becomes a path, one digest per turn, and equal paths are merged before anything is
sorted by them. Spark deals the paths out by range, and each range is worked off in blocks of bounded
size. In a block the turns are numbered and laid out as a matrix, one path a row, padded with zeros.
After a lexicographic sort, a node begins wherever a column, or one before it, changes from one row to
the next, so every depth is summed up with a few array operations.

Only nodes on the first and the last path of a block can reach into other blocks. Their sums are added
up by node. What the blocks could not know, that the first path of a block continues the last path of
the block before, is added as the difference it makes.

Turns are ordered by number (null first), then by role, the first 64 characters of the text, and digest;
a null role or text is empty. Repeated turns are turns of their own. Rows without a conversation id take
no part, and other columns are not read. Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.storage import stored
from rowtide.session import join_small

DIGEST = 16
NO_MEMBERS = hashlib.sha256().hexdigest()
# Ids of one path that are joined to one text before they meet the others.
IDS_TOGETHER = 512
# Greatest size of a block's matrix, but for a path that is longer alone.
BLOCK_CELLS = 1 << 21

# Sums of a node. ``node`` and ``parent`` are digests of nodes that may reach into other blocks.
NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                  ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                  ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
# The first and the last path of each range come along, to be compared with their neighbours.
EDGE = [("range", pa.int32()), ("side", pa.int32()), ("path", pa.binary()), ("sizes", pa.list_(pa.int64()))]
BUILT = pa.schema([*NODE, *EDGE])
SPARK_TYPES = {pa.binary(): "binary", pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.list_(pa.int64()): "array<long>"}


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"`{f.name}` {SPARK_TYPES[f.type]}" for f in schema)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: the digests of a conversation's turns, joined, and the bytes of each text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * DIGEST)
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("begin"), digest.alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
    paths = (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
             .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes")))
    if conversations is None:
        return paths
    return (conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(paths, "conv_id", "left")
            .select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes")))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each path once, with its number of conversations, the smallest, and a digest of all their ids."""
    some = (paths.groupBy("path", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part"))
            .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("sizes").alias("sizes"))
            .select("path", "part", "sizes", F.get("ids", F.lit(0)).alias("conv_id"), F.size("ids").cast("long").alias("n_convs"),
                    F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))
    return some.repartition("path").sortWithinPartitions("path", "part").mapInArrow(
        _merged, "path binary, sizes array<long>, conv_id long, n_convs long, ends string")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from rows sorted by path and id; the ids themselves are only passed through the digest."""
    names, path, row, digest = ["path", "sizes", "conv_id", "n_convs", "ends"], None, None, None

    def batch(rows: list) -> pa.RecordBatch:
        types = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for b in batches:
        done = []
        for found in b.to_pylist():
            if found["path"] == path:
                row[3] += found["n_convs"]
                digest.update(b"," + found["ids"].encode())
                continue
            if row:
                done.append([*row, digest.hexdigest()])
            path, digest = found["path"], hashlib.sha256(found["ids"].encode())
            row = [path, found["sizes"], found["conv_id"], found["n_convs"]]
        if done:
            yield batch(done)
    if row:
        yield batch([[*row, digest.hexdigest()]])


def path_digests(path: bytes) -> list[bytes]:
    """Digest of each node on a path, from the root on."""
    total = hashlib.sha256()
    out = [total.digest()]
    for i in range(0, len(path), DIGEST):
        total.update(path[i:i + DIGEST])
        out.append(total.digest())
    return out


def block_nodes(paths: list[bytes], sizes: list[list[int]], conv_ids, n_convs, ends: list[str]) -> pa.RecordBatch:
    """All nodes of a block of distinct paths, as if no other block held any of them."""
    length = np.array([len(p) // DIGEST for p in paths])
    depth = int(length.max())
    filled = np.arange(depth) < length[:, None]
    halves = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    number = np.zeros(len(halves), np.int32)
    number[order] = np.cumsum(np.concatenate([[True], (halves[order[1:]] != halves[order[:-1]]).any(1)])[:len(halves)])
    turns = np.zeros((len(paths), depth), np.int32)
    turns[filled] = number
    order = np.lexsort(turns.T[::-1]) if depth else np.arange(len(paths))
    turns, length = turns[order], length[order]
    size = np.zeros((len(paths), depth + 1), np.int64)
    size[:, 1:][filled] = np.concatenate([np.asarray(s, np.int64) for s in sizes])
    total = np.cumsum(size[order], 1)
    conv_ids, n_convs, ends = np.asarray(conv_ids)[order], np.asarray(n_convs)[order], np.asarray(ends, object)[order]

    changed = np.ones((len(paths), depth + 1), bool)
    changed[1:, 0] = False
    np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1, out=changed[1:, 1:])
    shared = depth - changed[:, 1:].sum(1)
    last = len(paths) - 1
    leaf = np.append(shared[1:] < length[:-1], True)
    every = np.arange(len(paths))
    whole = total[every, length]
    edges = path_digests(paths[order[0]]), path_digests(paths[order[last]])
    # of the node one level up: its smallest member, and whether it lies on the first (1) or last (2) path
    above, above_side = np.zeros(len(paths), np.int64), np.zeros(len(paths), np.int8)
    parts = []
    for d in range(depth + 1):
        rows = np.flatnonzero(length >= d)
        begins = np.flatnonzero(changed[rows, d])
        top = rows[begins]
        before = total[rows, max(d - 1, 0)]
        saved = n_convs[rows] * (whole[rows] - before) - (whole[rows] - np.maximum(total[rows, shared[rows]], before))
        side = np.zeros(len(top), np.int8)
        if rows[-1] == last:
            side[-1] = 2
        if rows[0] == 0:
            side[0] = 1
        smallest = np.minimum.reduceat(conv_ids[rows], begins)
        node, parent = np.full(len(top), None, object), np.full(len(top), None, object)
        for s in (1, 2):
            node[side == s] = edges[s - 1][min(d, len(edges[s - 1]) - 1)]
            if d:
                parent[above_side[top] == s] = edges[s - 1][min(d, len(edges[s - 1])) - 1]
        parts.append([node, parent, smallest, np.full(len(top), d), np.where(d > 0, above[top], -1),
                      np.add.reduceat(n_convs[rows], begins),
                      np.add.reduceat(((shared[rows] <= d) & (length[rows] > d)).astype(np.int64), begins),
                      np.add.reduceat(leaf[rows].astype(np.int64), begins), np.add.reduceat(saved, begins),
                      np.where(length[top] == d, ends[top], None)])
        repeats = np.diff(np.append(begins, len(rows)))
        above[rows], above_side[rows] = np.repeat(smallest, repeats), np.repeat(side, repeats)
    return pa.record_batch([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*parts), NODE)], schema=NODE)


def seam(before: bytes, after: bytes, sizes: list[int]) -> pa.RecordBatch:
    """What changes in the sums of shared nodes because path ``after`` follows ``before`` in another block."""
    common = 0
    while before[common:common + DIGEST] == after[common:common + DIGEST] and common < len(before):
        common += DIGEST
    common //= DIGEST
    nodes = path_digests(after[:common * DIGEST])
    total = np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))])
    depth = np.arange(common + 1)
    zero = np.zeros(common + 1, np.int64)
    return pa.record_batch([
        pa.array(nodes), pa.array([None, *nodes[:-1]], pa.binary()), pa.nulls(common + 1, pa.int64()), pa.array(depth),
        pa.nulls(common + 1, pa.int64()), pa.array(zero), pa.array(np.where(depth < common, -1, 0)),
        pa.array(zero - (common * DIGEST == len(before))), pa.array(total[common] - total[np.maximum(depth - 1, 0)]),
        pa.nulls(common + 1, pa.string())], schema=NODE)


def _built(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch([*batch.columns, *[pa.nulls(batch.num_rows, t) for _, t in EDGE]], schema=BUILT)


def _edge(side: int, row: dict) -> pa.RecordBatch:
    values = [TaskContext.get().partitionId(), side, row["path"], row["sizes"]]
    return pa.record_batch([*[pa.nulls(1, f.type) for f in NODE], *[pa.array([v], t) for v, (_, t) in zip(values, EDGE)]], schema=BUILT)


def range_nodes(batches: Iterator[pa.RecordBatch], block_cells: int) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of sorted paths, block by block, and the range's first and last path."""
    block, longest, previous = [], 0, None

    def nodes() -> pa.RecordBatch:
        return _built(block_nodes(*[[r[c] for r in block] for c in ("path", "sizes", "conv_id", "n_convs", "ends")]))

    for batch in batches:
        for row in batch.to_pylist():
            if previous is None:
                yield _edge(0, row)
            longest = max(longest, len(row["path"]) // DIGEST)
            if block and (len(block) + 1) * longest > block_cells:
                yield nodes()
                yield _built(seam(previous["path"], row["path"], row["sizes"]))
                block, longest = [], len(row["path"]) // DIGEST
            block.append(row)
            previous = row
    if block:
        yield nodes()
        yield _edge(1, previous)


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield seam(row["before"], row["path"], row["sizes"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id, turn, role, text``), one row each.

    ``conversations`` lists more ids, which may have no turns. A row holds the node's smallest member
    ``conv_id`` and its ``depth``, its parent's smallest member, the numbers of members, children and leaves
    below, the bytes that its subtree saves when each node's last text is kept once, and a SHA-256 of the
    members that end here, ascending and joined by commas.
    """
    paths = stored(distinct_paths(conversation_paths(turns, conversations)), "paths")
    ranged = paths.repartitionByRange("path").sortWithinPartitions("path")
    built = stored(ranged.mapInArrow(lambda batches: range_nodes(batches, block_cells), ddl(BUILT)), "trie")
    # two rows for each range, however many paths there are
    edges = built.where(F.col("range").isNotNull()).select("range", "side", "path", "sizes")
    neighbours = edges.withColumn("before", F.lag("path").over(Window.orderBy("range", "side"))).where((F.col("side") == 0) & F.col("before").isNotNull())
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = stored(built.where(F.col("node").isNotNull()).select(*NODE.names)
                    .unionByName(neighbours.mapInArrow(_seams, ddl(NODE)))
                    .groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")),
                    "shared-nodes")
    own = built.where(F.col("node").isNull() & F.col("range").isNull())
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = own.where(F.col("parent").isNotNull()).drop("parent_conv_id").unionByName(shared, allowMissingColumns=True)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")]
    return own.where(F.col("parent").isNull()).select(*columns).unionByName(join_small(below, parents, "parent", "left").select(*columns))
