"""Removing passages that repeat, within a text or across the corpus, by suffix sorting.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts
somewhere else. Only suffixes that could repeat are sorted:

1. Each string of ``LENGTH`` bytes is known by the least hash of the short
   strings in it. Neighbouring strings share it, so a text falls into
   stretches, and equal strings lie in stretches with the same hash.
2. Stretches whose hash occurs once can't repeat. Those that repeat whole are
   settled by comparing hashes of all their bytes.
3. What is left lies at the borders of repeats. Its suffixes are sorted:
   prefix hashes and binary search find how far two suffixes agree, and equal
   strings are verified byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.byte_hashes import BASES, PrefixHashes, text_bytes
from rosterlens.llm.frames import own_names, slices, table
from rosterlens.session import RunTables

#: Bytes of a string that counts as repeated, and of the short strings that place it.
LENGTH, SHORT = 200, 50
#: Stretches with one hash that are sorted together; more are split by where the short string lies.
TOGETHER = 2000
#: Bytes whose strings are hashed, and whose suffixes are sorted, at once; each byte takes about a hundred in memory.
HASHED_BYTES = POOL_BYTES = 1 << 19


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def stretches(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first start, starts, hash, hash of all bytes, and whether the hash repeats in ``data``."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = PrefixHashes.of(data)
    at = np.arange(len(data) - SHORT + 1)
    short = hashes.part(at, at + SHORT)
    least = sliding_least(short, LENGTH - SHORT + 1)
    inside = np.zeros(len(data) + 1, np.int64)
    long_enough = np.diff(starts) >= LENGTH
    np.add.at(inside, starts[:-1][long_enough], 1)
    np.add.at(inside, starts[1:][long_enough] - LENGTH + 1, -1)
    inside = inside.cumsum()[: len(least)] > 0
    change = np.append(True, least[1:] != least[:-1])
    change[starts[starts < len(least)]] = True
    change[1:] |= inside[1:] & ~inside[:-1]
    first = np.flatnonzero(change & inside)
    stop = np.append(change[1:] | ~inside[1:], True)
    sizes = np.flatnonzero(stop & inside) - first + 1
    ordered = np.sort(short)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    place = np.minimum(np.searchsorted(repeated, least[first]), max(len(repeated) - 1, 0))
    again = repeated[place] == least[first] if len(repeated) else np.zeros(len(first), bool)
    whole = PrefixHashes.of(data, BASES[1]).part(first, first + sizes + LENGTH - 1)
    text = np.searchsorted(starts, first, side="right") - 1
    return text, first - starts[text], sizes, least[first].view(np.int64), whole.view(np.int64), again


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes from ``a`` and ``b`` on agree, up to ``LENGTH``, by binary search on hashes."""
    agree = np.zeros(len(a), np.int64)
    step = 1 << (LENGTH.bit_length() - 1)
    while step:
        end = agree + step
        fits = end <= LENGTH
        end = np.where(fits, end, agree)
        same = fits & (hashes.part(a + agree, a + end) == hashes.part(b + agree, b + end))
        agree = np.where(same, end, agree)
        step //= 2
    return agree


def repeated_suffixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Which of the suffixes (positions in ``data``) share their first ``LENGTH`` bytes with another.

    Suffixes are sorted in rounds. A group that agrees so far is ordered by a
    stable merge sort on the eight bytes after its common extension; hashes
    then tell how far neighbours agree, so a round skips all agreeing bytes.
    """
    hashes = PrefixHashes.of(data)
    eight = np.lib.stride_tricks.as_strided(np.append(data, np.zeros(8, np.uint8)), (len(data) + 1, 8), (1, 1))
    words = lambda at: np.ascontiguousarray(eight[at]).view(">u8").ravel().astype(np.uint64)
    repeated = np.zeros(len(suffixes), bool)
    order, group, depth = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64), np.zeros(len(suffixes), np.int64)
    while len(order):
        keys = words(np.minimum(suffixes[order] + depth, len(data)))
        by = np.argsort(keys, kind="stable")
        by = by[np.argsort(group[by], kind="stable")]
        order, group, keys, depth = order[by], group[by], keys[by], depth[by]
        same = (group[1:] == group[:-1]) & (keys[1:] == keys[:-1])
        agree = np.full(len(order), LENGTH)
        pairs = np.flatnonzero(same)
        agree[pairs + 1] = common_extension(hashes, suffixes[order[pairs]], suffixes[order[pairs + 1]])
        first = np.flatnonzero(np.append(True, ~same))
        sizes = np.diff(np.append(first, len(order)))
        extension = np.repeat(np.minimum.reduceat(agree, first), sizes)
        done = (extension >= LENGTH) & (np.repeat(sizes, sizes) > 1)
        ends = np.flatnonzero(done[1:] & same)
        a, b = suffixes[order[ends]], suffixes[order[ends + 1]]
        equal = np.ones(len(ends), bool)
        for i in [*range(0, LENGTH - 8, 8), LENGTH - 8]:  # hashes can agree by chance
            equal &= words(a + i) == words(b + i)
        repeated[order[ends[equal]]] = repeated[order[ends[equal] + 1]] = True
        left = ~done & (np.repeat(sizes, sizes) > 1)
        group = np.repeat(np.arange(len(first)), sizes)[left]
        order, depth = order[left], np.minimum(extension[left], LENGTH - 8)  # bytes after the string don't count
    return repeated


def merged_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, overlapping and adjoining ones as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """row, ranges: byte ranges of repeated text, for the rows of ``docs`` that have any.

    ``docs`` has columns row and text. Rows with the same key must have the same text.
    """
    tables = RunTables(docs.sparkSession, "repeated-text")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", HASHED_BYTES):
            text, start, size, least, whole, again = stretches(*text_bytes(batch.column("text")))
            rows = batch.column("row").take(pa.array(text))
            yield pa.RecordBatch.from_arrays([rows, *(pa.array(x, pa.int32()) for x in (start, size)), pa.array(least), pa.array(whole), pa.array(again.astype(bool))], names=["row", "start", "size", "least", "whole", "again"])

    found = docs.mapInArrow(listed, "row long, start int, size int, least long, whole long, again boolean")
    repeated = found.groupBy("least").agg((F.count("*") + F.max("again").cast("int")).alias("n")).where("n > 1").select("least")
    shared = tables.store(found.join(repeated, "least"), "shared")

    # one of each distinct stretch stands for its copies
    distinct = shared.groupBy("least", "whole").agg(F.count("*").alias("copies"), F.max("again").alias("again"), F.min(F.struct("row", "start", "size")).alias("one"))
    variants = distinct.groupBy("least").agg(F.count("*").alias("variants"), F.max("again").alias("any_again")).where("variants > 1 OR any_again")
    copied = distinct.where("copies > 1").select("least", "whole")
    settled = shared.join(copied, ["least", "whole"], "left_semi").select("row", F.col("start").alias("from"), (F.col("start") + F.col("size") + (LENGTH - 1)).alias("to"))

    open_ = distinct.join(variants, "least").select("one.*", "least", F.ceil(F.col("variants") / TOGETHER).cast("int").alias("parts"))
    by_row = open_.groupBy("row").agg(F.collect_list(F.struct("start", "size", "least", "parts")).alias("open"))
    pieces = docs.join(by_row, "row").select("row", "text", "open").mapInArrow(_cut_out, "row long, start int, least long, part int, bytes binary")
    pieces = pieces.dropDuplicates(["row", "start", "least", "part"])
    borders = pieces.repartition("least", "part").sortWithinPartitions("least", "part").mapInArrow(_sorted_pools, "row long, from int, to int")
    ranges = settled.union(borders)
    return tables.store(ranges.groupBy("row").agg(F.collect_list(F.struct("from", "to")).alias("ranges")), "ranges")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of open stretches; where there are many with one hash, in parts by where that short string lies."""
    for batch in batches:
        rows = []
        for row, text, stretches_ in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), batch.column("open").to_pylist(), strict=True):
            data = text.encode()
            for one in stretches_:
                start, size, least, parts = one["start"], one["size"], one["least"], min(one["parts"], LENGTH - SHORT + 1)
                if parts == 1:
                    rows.append((row, start, least, 0, data[start : start + size + LENGTH - 1]))
                    continue
                piece = np.frombuffer(data[start : start + size + LENGTH - 1], np.uint8)
                at = np.arange(len(piece) - SHORT + 1)
                places = np.flatnonzero(PrefixHashes.of(piece).part(at, at + SHORT).view(np.int64) == least)
                starts = np.arange(size)
                part = (places[np.searchsorted(places, starts)] - starts) * parts // (LENGTH - SHORT + 1)
                firsts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                for first, end in zip(firsts.tolist(), [*firsts[1:].tolist(), size], strict=True):
                    rows.append((row, start + first, least, int(part[first]), piece[first : end + LENGTH - 1].tobytes()))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["row", "start", "least", "part", "bytes"])


def _sorted_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of the pieces, which come in order of hash and part; one hash and part stay together."""
    pool: list[tuple] = []
    size, last = 0, None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "bytes", "least", "part")), strict=True):
            if size >= POOL_BYTES and row[3:] != last:
                yield _pool_ranges(pool)
                pool, size = [], 0
            pool.append(row[:3])
            size, last = size + len(row[2]), row[3:]
    yield _pool_ranges(pool)


def _pool_ranges(pool: list[tuple]) -> pa.RecordBatch:
    rows, starts, pieces = zip(*pool, strict=True) if pool else ((), (), ())
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces], np.int64)
    places, sizes = np.cumsum(lengths) - lengths, lengths - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), sizes)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    repeated = np.flatnonzero(repeated_suffixes(data, places[piece] + within)) if len(piece) else np.zeros(0, np.int64)
    new = np.append(True, (np.diff(repeated) != 1) | (np.diff(piece[repeated]) != 0)) if len(repeated) else np.zeros(0, bool)
    first, last = repeated[new], repeated[np.append(new[1:], True)] if len(repeated) else repeated
    at = np.array(starts, np.int64)[piece[first]] if len(first) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(rows, np.int64)[piece[first]] if len(first) else [], pa.int64()), pa.array(at + within[first], pa.int32()), pa.array(at + within[last] + LENGTH, pa.int32())],
        names=["row", "from", "to"],
    )


def _with_ranges(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_ranges`` of the byte ranges to remove, null if there are none."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(keyed.select(F.col("_row").alias("row"), "text")).toDF("_row", "_ranges")
    return keyed.join(ranges, "_row", "left").drop("_row")


@own_names
def drop_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without repeated passages, in all their other columns as they were; ``n_chars`` follows the text.

    Where a cut leaves part of a character, that part goes too. A document that was one repeated passage has an empty text.
    """

    @F.pandas_udf("string")
    def shortened(texts, ranges):
        import pandas as pd

        return pd.Series([text if found is None or text is None else remaining(text.encode(), [(r["from"], r["to"]) for r in found])[0].decode(errors="ignore") for text, found in zip(texts, ranges, strict=True)])

    changed = _with_ranges(docs).withColumn("text", shortened("text", "_ranges"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("_ranges").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def remaining(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of ``data`` without the ranges, and how many separate runs were removed."""
    parts, end, ranges = [], 0, merged_ranges(ranges)
    for start, stop in ranges:
        parts.append(data[end:start])
        end = stop
    return b"".join([*parts, data[end:]]), len(ranges)


def measure_repeated_text(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 of every row of ``docs``; a null text is empty."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def measured(texts, ranges):
        import pandas as pd

        out = []
        for text, found in zip(texts, ranges, strict=True):
            data = text.encode()
            kept, spans = remaining(data, [] if found is None else [(r["from"], r["to"]) for r in found])
            out.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_ranges(rows).select("doc_id", measured("text", "_ranges").alias("m")).select("doc_id", "m.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every row of ``documents``."""
    return measure_repeated_text(table(spark, folder, "documents"))
