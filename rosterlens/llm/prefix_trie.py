"""The prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

Every distinct opening of a conversation is a node. Conversations become rows
of turn digests and are sorted; those that share an opening then stand next to
each other. Within a block of the order, a sparse table over the lengths that
neighbours share answers range minimums at once, so each opening finds the
first and the last conversation that has it by two binary searches of its own.
Sums over the block give the figures of the subtree below it. Only openings
that reach over the edge of a block need a second look: their parts are added
up by node, a few rows for each block.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.frames import stored, table

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Turns in a block of sorted conversations: at most, and enough for a task of its own.
BLOCK_TURNS, TASK_TURNS = 250_000, 2_000
#: Conversations in a family, and how many openings there can be from its first one (0 to 3 turns).
FAMILY, OPENINGS = 20, 4
#: Bytes of a turn's digest.
DIGEST = 16

_PART = "node binary, parent binary, block int, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary, ends_sha256 string"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turns: each conversation's turns in order, as digests of role and text with their word counts.

    Turns are ordered by number (null first), then by role and text. A null
    role or text is empty. Only turns that share a number carry their text
    into the sort.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    shared = rows.groupBy("conv_id", "turn").count().where("count > 1").select(F.col("conv_id").alias("c"), F.col("turn").alias("t"))
    rows = rows.join(shared, (F.col("conv_id") == F.col("c")) & F.col("turn").eqNullSafe(F.col("t")), "left")
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    turn = F.struct("turn", F.when(F.col("c").isNotNull(), F.struct("role", "text")).alias("tie"), digest.alias("digest"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


def with_family_openings(turns: DataFrame, family: int = FAMILY, openings: int = OPENINGS) -> DataFrame:
    """Conversations whose first turns are those of the first conversation of their family.

    The number of turns taken over, 0 to ``openings - 1``, follows from the id.
    """
    taken = (F.crc32(F.col("conv_id").cast("string")) % openings).cast("int")
    heads = turns.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("first"), F.slice("turns", 1, openings - 1).alias("head"))
    rows = turns.withColumn("first", F.col("conv_id") - F.col("conv_id") % family).withColumn("h", taken).join(heads, "first", "left")
    head = F.coalesce(F.slice("head", F.lit(1), F.col("h")), F.slice("turns", 1, 0))
    return rows.select("conv_id", F.concat(head, F.expr("slice(turns, h + 1, size(turns))")).alias("turns"))


def range_minimums(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry k holds the minimums of all runs of 2**k values."""
    levels = [values]
    while 2 << len(levels) - 1 <= len(values):
        half = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def extents(levels: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first ``depths`` turns of ``rows``.

    The table is over the lengths that each row shares with the one before
    it. Both ends are searched on their own, by steps of halving length.
    """
    first, last, n = rows.copy(), rows.copy(), len(levels[0])
    for k in range(len(levels) - 1, -1, -1):
        step, level = 1 << k, levels[k]
        start = first - step + 1
        can = start > 0
        can[can] = level[start[can]] >= depths[can]
        first[can] -= step
        start = last + 1
        can = start + step <= n
        can[can] = level[start[can]] >= depths[can]
        last[can] += step
    return first, last


def _shared(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the one before it (-1 for the first row)."""
    shared = np.full(len(lengths), -1, np.int64)
    common = np.minimum(lengths[1:], lengths[:-1])
    shared[1:] = common
    rows = np.repeat(np.arange(1, len(lengths)), common)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(common) - common, common)
    differ = (digests[starts[rows] + place] != digests[starts[rows - 1] + place]).any(axis=1)
    np.minimum.at(shared, rows[differ], place[differ])
    return shared


def _chained(key: bytes, depth: int) -> list[bytes]:
    """Ids of the nodes of depth 0 to ``depth`` on the way to ``key``."""
    chain, ids = hashlib.md5(), []
    for d in range(depth + 1):
        ids.append(chain.digest())
        chain.update(key[d * DIGEST : (d + 1) * DIGEST])
    return ids


def block_nodes(block: pa.Table) -> pa.Table:
    """The nodes of a block of sorted conversations.

    ``side`` is 0 for the block's own rows, -1 for the row before it and 1
    for the one after. A node that these share too comes as a part, with ids
    of its own and of its parent; for all others the figures are final.
    """
    order = pa.compute.sort_indices(block, [("side", "ascending"), ("key", "ascending"), ("conv_id", "ascending")])
    block = block.take(order)
    side = block.column("side").to_numpy()
    keys = block.column("key").to_pylist()
    ids = block.column("conv_id").to_numpy().astype(np.int64)
    lengths = np.array([len(k) // DIGEST for k in keys], np.int64)
    starts = np.cumsum(lengths) - lengths
    digests = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    words = np.concatenate([[0], np.cumsum(np.concatenate([np.asarray(w, np.int64) for w in block.column("words").to_pylist()] or [[]]))]).astype(np.int64)
    shared = _shared(digests, starts, lengths)
    own = np.flatnonzero(side == 0)
    before, after = int(shared[own[0]]), int(shared[own[-1] + 1]) if own[-1] + 1 < len(side) else -1

    # from here on, rows are the block's own
    keys, ids, lengths, starts = [keys[i] for i in own], ids[own], lengths[own], starts[own]
    shared, n = shared[own].copy(), len(own)
    following = np.append(shared[1:], after)
    tokens = lambda row, depth: words[starts[row] + np.maximum(depth, 0)] - words[starts[row]]

    # a node for every opening that the row before doesn't have; the first row lists all of its openings
    listed = shared.copy()
    listed[0] = -1
    count = lengths - listed
    offset = np.cumsum(count) - count
    row = np.repeat(np.arange(n), count)
    depth = np.arange(len(row)) - offset[row] + listed[row] + 1
    inner = shared.copy()
    inner[0] = -1
    levels = range_minimums(inner)
    first, last = extents(levels, row, depth)

    # rows after the first one save what they share with the row before, beyond the node's own way
    saves = np.concatenate([[0], np.cumsum(tokens(np.arange(n), shared))])
    repeats = last - first
    saved = saves[last + 1] - saves[first + 1] - repeats * tokens(row, depth - 1)
    continued = (first == 0) & (depth <= before)
    saved += np.where(continued, saves[1] - tokens(row, depth - 1), 0)

    ends = np.concatenate([[0], np.cumsum(following < lengths)])
    leaves = ends[last + 1] - ends[first]
    children = ((depth < lengths[row]) & ~(continued & (depth < before))).astype(np.int64)
    grown = np.flatnonzero(lengths[1:] > shared[1:]) + 1
    parent_row = extents(levels, grown, shared[grown])[0]
    np.add.at(children, offset[parent_row] + shared[grown] - listed[parent_row] - 1, 1)

    least = range_minimums(ids)
    size = np.frexp(last - first + 1)[1] - 1
    smallest = np.empty(len(row), np.int64)
    for k, level in enumerate(least):
        at = size == k
        smallest[at] = np.minimum(level[first[at]], level[last[at] + 1 - (1 << k)])

    # parents: the opening one turn shorter, listed with the first row that has it
    parent_first = extents(levels, row, depth - 1)[0]
    parent = np.where(depth > 0, offset[parent_first] + depth - 2 - listed[parent_first], 0)
    open_ = continued | ((last == n - 1) & (depth <= after))
    left, right = _chained(keys[0], before), _chained(keys[-1], after)
    node = [left[d] if c else right[d] if o else None for d, c, o in zip(depth.tolist(), continued.tolist(), open_.tolist(), strict=True)]

    # members that end at a node are equal conversations, next to each other in the order of their ids
    texts, hashes = [None] * len(row), [hashlib.sha256().hexdigest()] * len(row)
    groups = np.flatnonzero(np.append(True, (shared[1:] < lengths[1:]) | (lengths[:-1] != lengths[1:])))
    for a, b in itertools.pairwise([*groups.tolist(), n]):
        at, text = int(offset[a] + lengths[a] - listed[a] - 1), ",".join(map(str, ids[a:b].tolist())).encode()
        if open_[at]:
            texts[at] = text
        else:
            hashes[at] = hashlib.sha256(text).hexdigest()
    known = (depth > 0) & ~open_[parent]
    return pa.table({
        "node": pa.array(node, pa.binary()),
        "parent": pa.array([node[p] if d else None for p, d in zip(parent.tolist(), depth.tolist(), strict=True)], pa.binary()),
        "block": pa.array(np.full(len(row), block.column("block")[0].as_py()), pa.int32()),
        "depth": pa.array(depth, pa.int32()),
        "conv_id": smallest,
        "parent_conv_id": pa.array(smallest[parent], pa.int64(), mask=~known),
        "n_convs": last - first + 1,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends": pa.array(texts, pa.binary()),
        "ends_sha256": pa.array(hashes, pa.string()),
    })


def joined_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of nodes, sorted by node and block, added up; the ids of ending members are hashed as they pass."""
    total, ends = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([total | {"ends_sha256": ends.hexdigest()}], schema=batch.schema)

    for batch in batches:
        for part in batch.to_pylist():
            if total is None or part["node"] != total["node"]:
                if total is not None:
                    yield finished()
                total, ends, some = part | {"ends": None}, hashlib.sha256(part["ends"] or b""), part["ends"] is not None
                continue
            total["conv_id"] = min(total["conv_id"], part["conv_id"])
            for column in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                total[column] += part[column]
            if part["ends"] is not None:
                ends.update(b"," * some + part["ends"])
                some = True
    if total is not None:
        yield finished()


def prefix_trie(turns: DataFrame, block_turns: int = BLOCK_TURNS, task_turns: int = TASK_TURNS) -> DataFrame:
    """conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256: a row per distinct opening.

    ``turns`` has conv_id (unique) and turns, an array of (digest in hex, words).
    conv_id is the smallest member of the node, depth its number of turns; the
    root has none. saved_tokens is what storing each opening of the subtree
    once saves in words. ends_sha256 hashes the ids, ascending and joined by
    commas, of members that end there. A conversation without turns ends at
    the root. No conversations give no rows.
    """
    spark = turns.sparkSession
    rows = turns.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("key"), F.col("turns.words").alias("words"))
    rows = stored(rows, "trie-conversations")
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = rows.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    blocks = 1 + max(total // block_turns, min(total // task_turns, width))
    ordered = rows.repartitionByRange(blocks, "key", "conv_id").withColumn("block", F.spark_partition_id())
    ordered = stored(ordered, "trie-blocks")
    edge = F.struct("key", "conv_id", "words")
    edges = ordered.groupBy("block").agg(F.min(edge).alias("low"), F.max(edge).alias("high"))
    along = Window.orderBy("block")  # one row for each block
    edges = edges.select("block", F.lag("high").over(along).alias("before"), F.lead("low").over(along).alias("after"))
    beside = edges.select("block", F.explode(F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("row")), F.struct(F.lit(1).alias("side"), F.col("after").alias("row")))).alias("x"))
    beside = beside.where("x.row IS NOT NULL").select("x.row.*", "block", "x.side")
    both = ordered.select("key", "conv_id", "words", "block", F.lit(0).alias("side")).unionByName(beside)
    nodes = stored(both.repartition(blocks, "block").groupBy("block").applyInArrow(block_nodes, _PART), "trie-nodes")

    parts = nodes.where("node IS NOT NULL")
    joined = stored(parts.repartition(width, "node").sortWithinPartitions("node", "block").mapInArrow(joined_parts, _PART), "trie-edges")
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    everyone = nodes.where("node IS NULL").unionByName(joined).join(parents, "parent", "left")
    return everyone.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )


def conversation_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all ``conversations``, each begun with turns of its family's first one."""
    return prefix_trie(with_family_openings(conversation_turns(table(spark, folder, "conversations"))))
