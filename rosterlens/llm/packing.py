"""Packing tokenized documents into sequences of a fixed length, by bin completion.

Only the number of pieces of each length matters for how full the sequences
get, and there are fewer lengths than the sequence has tokens. So Spark
tokenizes and counts lengths, a small search on the counts decides which
lengths share a sequence and how often, and Spark deals the pieces out.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.frames import stored, table, vocabulary_folder
from rosterlens.llm.quality_rules import byte_vocabulary

SEQUENCE_TOKENS = 2048
#: Id after each document.
END_ID = 0
#: Steps of the search before the best packing so far is taken.
SEARCH_STEPS = 20_000

#: Sequences of one kind: how many, and the lengths in each.
Pattern = tuple[int, tuple[int, ...]]


def lower_bound(counts: np.ndarray) -> int:
    """Sequences that any packing needs: large pieces can't share, and small ones need the room left over."""
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    number, tokens = np.append(counts.cumsum(), 0), np.append((counts * sizes).cumsum(), 0)
    half, best = capacity // 2, 0
    for small in range(half + 1):  # pieces below `small` are left out
        large = number[capacity] - number[half]
        room = (number[capacity - small] - number[half]) * capacity - (tokens[capacity - small] - tokens[half])
        rest = tokens[half] - tokens[small - 1]
        best = max(best, int(large + max(0, -(-(rest - room) // capacity))))
    return best


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Best-fit decreasing: each piece, longest first, goes where it leaves the least room."""
    capacity = len(counts) - 1
    open_: dict[int, Counter] = {}  # room left: patterns and how many sequences have them
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            room = min((r for r, found in open_.items() if r >= size and found), default=None)
            if room is None:
                room, base, many = capacity, (), -(-left // (capacity // size))
            else:
                base, many = open_[room].popitem()
            each = min(room // size, left)
            full = min(many, left // each)
            open_.setdefault(room - each * size, Counter())[(*base, *[size] * each)] += full
            if base and many > full:
                open_[room][base] += many - full
            left -= full * each
    return [(many, sizes) for found in open_.values() for sizes, many in found.items()]


def fillings(counts: np.ndarray, room: int, waste: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with what is left, wasting ``waste`` at most, fullest first.

    One piece that fits exactly dominates every other filling. Otherwise, for
    each total, fillings with fewer and larger pieces come first, since they
    leave the small pieces, which fit anywhere, for later.
    """
    there = np.flatnonzero(counts[: room + 1])
    there = there[there > 0]
    if not len(there):
        if room <= waste:
            yield ()
        return
    for total in range(room, max(room - waste, 0) - 1, -1):
        if total and counts[total]:
            yield (total,)
            if total == room:
                return
        if total < 2 * there[0]:
            if total == 0:
                yield ()
            continue
        if pair := _pair(counts, there, total):
            yield pair
            continue
        for first in there[there < total][::-1][:24].tolist():
            counts[first] -= 1
            pair = _pair(counts, there, total - first)
            counts[first] += 1
            if pair:
                yield (first, *pair)
                break
        else:
            if filling := _greedy(counts, there, total):
                yield filling


def _pair(counts: np.ndarray, there: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two pieces left that make up ``total``, the larger as large as can be."""
    large = there[(there < total) & (2 * there >= total)]
    fits = large[(counts[large] > 0) & (counts[total - large] > (2 * large == total))]
    return (int(fits[-1]), total - int(fits[-1])) if len(fits) else None


def _greedy(counts: np.ndarray, there: np.ndarray, total: int) -> tuple[int, ...] | None:
    """Pieces left that make up ``total``, each as large as fits."""
    taken: Counter = Counter()
    for size in there[there <= total][::-1].tolist():
        many = min(int(counts[size]), total // size)
        if many:
            taken[size] = many
            total -= many * size
        if not total:
            return tuple(taken.elements())
    return None


def complete_bins(counts: np.ndarray, steps: int = SEARCH_STEPS) -> list[Pattern]:
    """Fewest sequences found for ``counts[length]`` pieces of each length below ``len(counts)``.

    Depth-first: the longest piece left is joined by each undominated filling
    in turn, as often as the pieces last. A branch ends when its waste exceeds
    what a packing better than the best known may waste. The search starts
    from the best-fit packing and stops at the lower bound or after ``steps``.
    """
    capacity, counts = len(counts) - 1, np.asarray(counts, np.int64).copy()
    best = best_fit(counts)
    used = sum(many for many, _ in best)
    bound, tokens = lower_bound(counts), int((counts * np.arange(capacity + 1)).sum())
    path: list[tuple[Pattern, Iterator, int]] = []
    waste, fresh = 0, True
    while used > bound and steps:
        steps -= 1
        allowed = (used - 1) * capacity - tokens - waste
        if fresh:
            left = np.flatnonzero(counts)
            if not len(left):
                best = [pattern for pattern, _, _ in path]
                used = sum(many for many, _ in best)
                fresh = False
                continue
            longest = int(left[-1])
            counts[longest] -= 1
            options = fillings(counts.copy(), capacity - longest, max(0, allowed))
            counts[longest] += 1
        else:
            if not path:
                break
            (many, sizes), options, _ = path.pop()
            for size in sizes:
                counts[size] += many
            waste -= many * (capacity - sum(sizes))
            allowed = (used - 1) * capacity - tokens - waste
            longest = sizes[0]
        filling = next(options, None)
        if filling is None or (lost := capacity - longest - sum(filling)) > allowed:
            fresh = False
            continue
        sizes = (longest, *filling)
        many = min(int(counts[size]) // copies for size, copies in Counter(sizes).items())
        if lost:
            many = min(many, allowed // lost)
        for size in sizes:
            counts[size] -= many
        waste += many * lost
        path.append(((many, sizes), options, lost))
        fresh = True
    return best


def token_pieces(docs: DataFrame, vocabularies: str | None = None, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 of the pieces that ``docs`` are cut into.

    A document is the ids of its text and an end id. One longer than a
    sequence is cut so that all pieces but the first are full. A null text is
    an empty one; repeated rows are packed each.
    """
    folder = vocabulary_folder(vocabularies)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_vocabulary(folder).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.asarray([*encode(text.as_py() or ""), END_ID], "<u4")
                ends = range((len(ids) - 1) % tokens + 1, len(ids) + 1, tokens)
                for piece, end in enumerate(ends):
                    start = max(0, end - tokens)
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: which sequence each is in, and where.

    ``pieces`` is read more than once, so it should be a stored table.
    """
    spark = pieces.sparkSession
    lengths = {r["length"]: r["count"] for r in pieces.where(F.col("length") < tokens).groupBy("length").count().collect()}
    counts = np.zeros(tokens + 1, np.int64)
    counts[list(lengths)] = list(lengths.values())
    places, taken, sequences = [], Counter(), 0
    for many, sizes in complete_bins(counts):
        offset = 0
        for size, copies in Counter(sizes).items():
            places.append((size, taken[size], taken[size] + many * copies, copies, sequences, offset))
            taken[size] += many * copies
            offset += size * copies
        sequences += many
    places = spark.createDataFrame(places, "length long, low long, high long, copies long, first long, offset0 long")

    # number the pieces of each length: within small groups, then from where each group starts
    groups = max(1, sum(lengths.values()) // 1000)
    short = pieces.where(F.col("length") < tokens).withColumn("_group", F.pmod(F.xxhash64("doc_id", "ids_crc32", "start"), F.lit(groups)))
    sizes = short.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    starts = sizes.select("length", "_group", (F.sum("_size").over(Window.partitionBy("length").orderBy("_group")) - F.col("_size")).alias("_before"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = short.withColumn("_rank", F.row_number().over(order) - 1).join(starts, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    # one row per length and kind of sequence: bounded by the sequence length, whatever the corpus
    dealt = ranked.join(F.broadcast(places), "length").where("_rank >= low AND _rank < high")
    columns = [*pieces.columns]
    nth = F.col("_rank") - F.col("low")
    packed = dealt.select(
        *columns,
        (F.col("first") + F.floor(nth / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("offset0") + nth % F.col("copies") * F.col("length")).cast("long").alias("offset"),
    )
    full = pieces.where(F.col("length") >= tokens)
    return packed.unionByName(full.select(*columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts of ``docs``: a row per piece with its place in a sequence."""
    return pack_pieces(stored(token_pieces(docs), "token-pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` packed into sequences."""
    return pack_documents(spark, table(spark, folder, "documents"), folder)
