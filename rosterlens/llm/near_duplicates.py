"""Near-duplicate texts by consistent weighted sampling of their word shingles.

A text is its shingles of five lower-case words, weighted by how often they
occur in it and how rare they are in the corpus (TF-IDF). Weighted samples
agree between two texts with a probability equal to their weighted Jaccard
similarity. Texts whose samples agree in a whole band are compared exactly,
and texts linked by a similarity of at least ``SIMILARITY`` form a group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.functions.sizing import broadcast_if_small
from rosterlens.llm.byte_hashes import LOWER, Words, mixed, text_bytes
from rosterlens.llm.frames import own_names, slices, table
from rosterlens.operators.components import connected_components
from rosterlens.session import RunTables

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: A pair at the least similarity agrees in one of these bands with a probability of 0.9998.
BANDS, BAND_SAMPLES = 16, 4
#: Shingles of the texts whose samples are drawn together, and of all texts in one range of hashes counted together.
BLOCK_SHINGLES, RANGE_SHINGLES = 1 << 20, 1 << 22
#: Shingles of a range whose counts are added up at once.
SUMMED_SHINGLES = 1 << 19
#: Buckets of up to so many texts are compared in all pairs; larger ones with a central text first.
SMALL_BUCKET = 6

_rng = np.random.default_rng(20)
#: Draws of the sampling scheme by 16 bits of a hash: two Gamma(2, 1) and a uniform variable.
R, LOG_C, BETA = _rng.gamma(2, 1, 1 << 16), np.log(_rng.gamma(2, 1, 1 << 16)), _rng.random(1 << 16)
FACTORS = mixed(np.arange(1, BANDS * BAND_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def hashed_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, their hashes, their places in the text, and for each text a hash of its words in order."""
    data, starts = text_bytes(texts)
    data = LOWER[data]
    words = Words.of(data, starts)
    hashes = words.hashes(data)
    first = np.searchsorted(words.text, np.arange(len(texts)))
    nth = np.arange(len(hashes)) - first[words.text]
    total = np.append(np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ mixed(nth.astype(np.uint64) + np.uint64(1)))))
    keys = total[np.append(first[1:], len(hashes))] - total[first]
    return words, hashes, nth, keys.view(np.int64)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each text its distinct shingles: text number, shingle (32 bits), occurrences; and a hash of each text's words.

    A text of fewer words is one shingle, a text without words none.
    """
    words, hashes, nth, keys = hashed_words(texts)
    whole = np.zeros(len(hashes), np.uint64)
    full = np.zeros(len(hashes), bool)
    for i in range(SHINGLE_WORDS):
        n = max(0, len(hashes) - i)
        same = words.text[i:] == words.text[:n]
        whole[:n] += np.where(same, hashes[i:] * FACTORS[i], np.uint64(0))
        if i == SHINGLE_WORDS - 1:
            full[:n] = same
    full |= nth == 0
    packed = words.text[full].astype(np.uint64) << np.uint64(32) | mixed(whole[full]) >> np.uint64(32)
    unique, counts = np.unique(packed, return_counts=True)
    return (unique >> np.uint64(32)).astype(np.int64), unique & np.uint64(0xFFFFFFFF), counts, keys


def tf_idf(counts: np.ndarray, frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Weights of shingles that occur ``counts`` times in a text and in ``frequencies`` of all documents."""
    return (np.log1p(documents / frequencies) * counts).astype(np.float32)


def ordered_draws(log_weights: np.ndarray | float, draw: np.ndarray) -> np.ndarray:
    """The sampling scheme's value for each weight as an integer in the same order, in the upper 32 bits."""
    r, beta = R[draw], BETA[draw]
    log_y = r * (np.floor(log_weights / r + beta) - beta)
    bits = (LOG_C[draw] - log_y - r).astype(np.float32).view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64) << np.uint64(32)


def sample_bands(text: np.ndarray, ids: np.ndarray, weights: np.ndarray, rare: np.float32, texts: int) -> np.ndarray:
    """Hashes of ``BANDS`` bands of samples for each text; most weights are ``rare``."""
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    usual = ordered_draws(np.log(float(rare)), np.arange(1 << 16))
    other = np.flatnonzero(weights != rare)
    logs = np.log(weights[other].astype(float))
    spread, out = mixed(ids), np.zeros((texts, BANDS), np.uint64)
    for k, factor in enumerate(FACTORS):
        draw = (spread * factor) >> np.uint64(48)
        values = usual[draw]
        values[other] = ordered_draws(logs, draw[other])
        # the sample is the shingle with the least value; both together, so that the drawn value counts too
        least = np.minimum.reduceat(values | ids, first)
        band = k // BAND_SAMPLES
        out[text[first], band] = mixed(out[text[first], band] + least * factor)
    return out


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two texts, given as sorted shingles and their weights."""
    place = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    both = b[0][place] == a[0]
    shared = np.minimum(a[1][both], b[1][place[both]]).sum(dtype=float)
    return float(shared / (a[1].sum(dtype=float) + b[1].sum(dtype=float) - shared))


def _keyed_rows(rows: DataFrame) -> DataFrame:
    """doc_id, row, text_key, words: the hash of the text's words and their number in place of the text."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, _, _, keys = hashed_words(batch.column("text"))
            many = np.bincount(words.text, minlength=len(batch))
            columns = [batch.column("doc_id"), batch.column("row"), pa.array(keys), pa.array(many, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "text_key", "words"])

    return rows.mapInArrow(keyed, rows.select("doc_id", "row").selectExpr("*", "0L AS text_key", "0L AS words").schema)


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their lowest bytes first, then the next ones: the zeros of small numbers compress away."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes | pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def added_up(ids: list[np.ndarray], further: list[np.ndarray]) -> list[np.ndarray]:
    """For each block's sorted shingles, in how many documents of all blocks each occurs besides one.

    ``further`` has the same for the documents of the block alone.
    """
    steps = sum(map(len, ids)) // SUMMED_SHINGLES + 1
    low, high = min(int(x[0]) for x in ids), max(int(x[-1]) for x in ids)
    edges = np.array([low + (high - low) * i // steps for i in range(1, steps)], np.uint32)
    ends = [[0, *np.searchsorted(x, edges).tolist(), len(x)] for x in ids]
    out = [np.empty(len(x), np.uint32) for x in ids]
    for step in range(steps):
        parts = [slice(*x[step : step + 2]) for x in ends]
        _, place = np.unique(np.concatenate([x[part] for x, part in zip(ids, parts, strict=True)]), return_inverse=True)
        total = np.bincount(place, np.concatenate([x[part] for x, part in zip(further, parts, strict=True)]) + 1.0)[place] - 1
        at = 0
        for x, part in zip(out, parts, strict=True):
            x[part] = total[at : at + part.stop - part.start]
            at += part.stop - part.start
    return out


def _blocks_of_texts(rows: DataFrame, blocks: int) -> DataFrame:
    """block, text_key, copies, ids, counts: the shingles of each different text, once for each partition of ``rows``.

    Copies of a text meet in one block. Further ones in a partition only add to
    ``copies``, so a text of a third of all rows is sent once by each partition.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in slices(batches, "text"):
            text, ids, counts, keys = shingles(batch.column("text"))
            ends = np.searchsorted(text, np.arange(len(batch) + 1))
            different, first, copies = (x[1:] if 0 in keys else x for x in _counted_keys(keys))
            new = [k not in sent for k in different.tolist()]
            sent.update(different.tolist())
            lists = [[x[ends[i] : ends[i + 1]].astype("<u4").tobytes() if n else b"" for i, n in zip(first, new, strict=True)] for x in (ids, counts)]
            columns = [pa.array((mixed(different.view(np.uint64)) % np.uint64(blocks)).astype(np.int64)), pa.array(different), pa.array(copies, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x, pa.binary()) for x in lists)], names=["block", "text_key", "copies", "ids", "counts"])

    return rows.select("text").mapInArrow(listed, "block long, text_key long, copies long, ids binary, counts binary")


def _counted_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, the place of the first of each, and how many there are; texts without words (key 0) come first."""
    unique, first, counts = np.unique(keys.view(np.uint64), return_index=True, return_counts=True)
    return unique.view(np.int64), first, counts


class Block:
    """The different texts of one block, and the different shingles in them."""

    def __init__(self, rows: pa.Table) -> None:
        keys, copies = (rows[c].to_numpy() for c in ("text_key", "copies"))
        size = pa.compute.binary_length(rows["ids"]).to_numpy()
        order = np.lexsort((-size, keys))
        first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        self.keys, self.copies = keys[order[first]], np.add.reduceat(copies[order], first)
        self.ids, self.counts = (_joined(rows[c].take(pa.array(order[first]))) for c in ("ids", "counts"))
        self.ends = np.append(0, np.cumsum(size[order[first]] // 4))
        self.text = np.repeat(np.arange(len(first)), np.diff(self.ends))
        self.different, self.place = np.unique(self.ids, return_inverse=True)

    def frequencies(self) -> np.ndarray:
        """In how many documents of the block each different shingle occurs."""
        return np.bincount(self.place, self.copies[self.text])


def _joined(lists: pa.ChunkedArray | pa.Array, kind: str = "<u4") -> np.ndarray:
    return np.frombuffer(b"".join(lists.to_pylist()), kind)


def _weighted_texts(rows: DataFrame, documents: int, words: int) -> DataFrame:
    """text_key, ids, weights, bands: the shingles of each different text with their TF-IDF weights, and its samples.

    Each block of texts sends its different shingles with their counts to the
    tasks that add them up, by ranges of hashes, and gets the sums back in the
    same order. So a common shingle costs a block one entry, not a row for
    each text.
    """
    blocks, ranges = words // BLOCK_SHINGLES + 1, words // RANGE_SHINGLES + 1
    rare = tf_idf(np.ones(1), np.ones(1), documents)[0]

    def count(block: pa.Table) -> pa.Table:
        texts = Block(block)
        found = texts.frequencies()
        ends = np.searchsorted(texts.different.astype(np.uint64) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
        parts = [(i, slice(ends[i], ends[i + 1])) for i in range(ranges) if ends[i] < ends[i + 1]]
        return pa.table({
            "range": pa.array([i for i, _ in parts], pa.int64()),
            "block": pa.array([block["block"][0].as_py()] * len(parts), pa.int64()),
            "ids": pa.array([packed(np.diff(texts.different[part], prepend=np.uint32(0))) for _, part in parts], pa.binary()),
            "n": pa.array([packed(found[part] - 1) for _, part in parts], pa.binary()),
        })

    def add(parts: pa.Table) -> pa.Table:
        ids = [np.cumsum(unpacked(x.as_buffer()), dtype=np.uint32) for x in parts["ids"]]
        sums = added_up(ids, [unpacked(x.as_buffer()) for x in parts["n"]])
        return parts.select(["block", "range"]).append_column("n", pa.array([packed(x) for x in sums], pa.binary()))

    def sample(block: pa.Table, sums: pa.Table) -> pa.Table:
        texts = Block(block)
        found = np.concatenate([unpacked(x) for x in sums.sort_by("range")["n"].to_pylist()]) + 1.0
        weights = tf_idf(texts.counts, found[texts.place], documents)
        bands = []
        for i in range(0, len(texts.keys), 256):
            many = min(256, len(texts.keys) - i)
            part = slice(texts.ends[i], texts.ends[i + many])
            bands.append(sample_bands(texts.text[part] - i, texts.ids[part].astype(np.uint64), weights[part], rare, many))
        lists = [[x[a:b].tobytes() for a, b in itertools.pairwise(texts.ends)] for x in (texts.ids, weights)]
        bands = pa.ListArray.from_arrays(pa.array(np.arange(0, len(texts.keys) * BANDS + 1, BANDS, dtype=np.int32)), pa.array(np.concatenate(bands).view(np.int64).ravel()))
        return pa.table({"text_key": texts.keys, "ids": pa.array(lists[0], pa.binary()), "weights": pa.array(lists[1], pa.binary()), "bands": bands})

    texts = _blocks_of_texts(rows, blocks)
    sums = texts.groupBy("block").applyInArrow(count, "range long, block long, ids binary, n binary")
    sums = sums.groupBy("range").applyInArrow(add, "block long, range long, n binary")
    return texts.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(sample, "text_key long, ids binary, weights binary, bands array<long>")


def duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, group_id, n_joining_links: the near-duplicate group of each row of ``docs``.

    ``group_id`` is the least doc_id of the group, null if none has one.
    ``n_joining_links`` counts the links of this text that were used to form
    the group. In large groups few pairs are compared, so it is not the number
    of similar texts. Texts with the same words in the same order are one text; so are all
    texts without words. Null texts have no words.
    """
    return _placed(docs, similarity).select("doc_id", "group_id", "n_joining_links")


def _row_key() -> Column:
    """Tells rows apart whose ids are missing or shared; rows with the same id and text are one."""
    return F.xxhash64("doc_id", "text")


def _placed(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``duplicate_groups`` with row, the key of each row, and kept, the key of the row that stands for its group."""
    tables = RunTables(docs.sparkSession, "near-duplicates")
    rows = docs.select("doc_id", "text", _row_key().alias("row"))
    signatures = tables.store(_keyed_rows(rows), "rows")
    size = signatures.agg(F.count("*").alias("documents"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    texts = tables.store(_weighted_texts(rows, size.documents, size.words), "weighted-texts")
    members = tables.store(texts.select("text_key", F.posexplode("bands").alias("band", "value")).select("text_key", F.xxhash64("band", "value").alias("bucket")), "members")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = tables.store(members.join(sizes, "bucket"), "shared-buckets")
    shared = tables.store(members.select("text_key").distinct(), "sharing-texts")
    vectors = tables.store(texts.select("text_key", "ids", "weights").join(broadcast_if_small(shared), "text_key", "left_semi"), "vectors")

    small = members.where(F.col("size") <= SMALL_BUCKET)
    small = small.groupBy("bucket").agg(F.sort_array(F.collect_list("text_key")).alias("keys"))
    pairs = small.select("keys", F.explode("keys").alias("a")).select("a", F.explode("keys").alias("b")).where("a < b").distinct()
    links = tables.store(_similar(pairs, vectors, similarity), "links-small")
    found, step = [links], 0
    # texts that share most buckets are the most central ones
    degree = members.where(F.col("size") > SMALL_BUCKET).groupBy("text_key").agg(F.sum("size").alias("degree"))
    open_ = members.where(F.col("size") > SMALL_BUCKET).select("bucket", "text_key").join(degree, "text_key")
    while True:
        # a bucket's texts are compared with its most central one, then those outside its main group with the most
        # central one of them, until a step links nothing new. All pairs would grow with the square of the bucket
        step += 1
        group = tables.store(connected_components(_union(found)), f"groups-{step}")
        placed = open_.join(group, open_["text_key"] == group["node"], "left").select("bucket", "text_key", "degree", F.coalesce("component", "text_key").alias("component"))
        main = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
        open_ = tables.store(placed.join(main.where("groups > 1"), "bucket"), f"open-{step}")
        order = Window.partitionBy("bucket").orderBy(F.desc("degree"), "text_key")
        outside = open_.where("component <> main")
        centre = (open_ if step == 1 else outside).withColumn("nth", F.row_number().over(order)).where("nth = 1")
        centre = centre.select("bucket", F.col("text_key").alias("centre"), F.col("component").alias("centre_component"))
        pairs = outside.join(centre, "bucket").where("component <> centre_component")
        pairs = tables.store(pairs.select(F.least("text_key", "centre").alias("a"), F.greatest("text_key", "centre").alias("b")).distinct(), f"pairs-{step}")
        if pairs.isEmpty():
            break
        links = tables.store(_similar(pairs, vectors, similarity), f"links-{step}")
        if step > 1 and links.isEmpty():
            break
        found.append(links)
        open_ = open_.select("bucket", "text_key", "degree")

    # whatever the steps left apart
    pairs = tables.store(_possible_pairs(open_, vectors, similarity), "pairs-rest")
    found.append(tables.store(_similar(pairs, vectors, similarity), "links-rest"))
    links = _union(found).distinct()
    counts = links.union(links.select("b", "a")).groupBy(F.col("a").alias("text_key")).agg(F.count("*").alias("n_joining_links"))
    groups = connected_components(links).withColumnsRenamed({"node": "text_key", "component": "group_key"})
    placed = signatures.select("doc_id", "row", "text_key").join(groups, "text_key", "left").withColumn("group_key", F.coalesce("group_key", "text_key"))
    placed = placed.join(counts, "text_key", "left")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    names = placed.groupBy("group_key").agg(F.min("doc_id").alias("group_id"), F.min_by("row", first).alias("kept"))
    return placed.join(names, "group_key").select("doc_id", "row", "group_id", "kept", F.coalesce("n_joining_links", F.lit(0)).alias("n_joining_links"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


def _possible_pairs(texts: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """Pairs a, b of ``texts`` that may be similar, each with a text outside the main group of its bucket.

    Loses no similar pair of different groups. All texts list their shingles
    in one order, those of the fewest texts first. Before the first shingle
    that two texts share they share nothing, so the weight from there on bounds
    their overlap. Texts outside a group mostly begin with many shingles of
    their own, which leaves too little.
    """
    kinds = texts.groupBy("text_key").agg(F.first("component").alias("component"), F.bool_or(F.col("component") != F.col("main")).alias("outside"))

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, len(whole), 256)):
                ids, values = _joined(batch.column("ids"), "<i4"), _joined(batch.column("weights"), "<f4").astype(float)
                text = np.repeat(np.arange(len(batch)), pa.compute.binary_length(batch.column("ids")).to_numpy() // 4)
                totals = np.bincount(text, values, len(batch))
                columns = [batch.column(c).take(pa.array(text)) for c in ("text_key", "component", "outside")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids), pa.array(values), pa.array(totals[text])], names=["text_key", "component", "outside", "shingle", "weight", "total"])

    rows = vectors.join(kinds, "text_key").mapInArrow(weighted, "text_key long, component long, outside boolean, shingle int, weight double, total double")
    tables = RunTables(texts.sparkSession, "possible-pairs")
    rows = tables.store(rows, "shingles")
    rows = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    order = Window.partitionBy("text_key").orderBy("n", "shingle")
    left = F.col("total") - F.sum("weight").over(order) + F.col("weight")
    # the overlap of similar texts is at least this share of either's weight
    rows = rows.withColumn("left", left).where((F.col("n") > 1) & (F.col("left") >= similarity * F.col("total") - 1e-6))
    rows = tables.store(rows.select("shingle", "text_key", "component", "outside", "total", "left"), "beginnings")
    other = rows.drop("outside").toDF("shingle", "other_key", "other_component", "other_total", "other_left")
    enough = F.least("left", "other_left") >= similarity / (1 + similarity) * (F.col("total") + F.col("other_total")) - 1e-6
    shared = rows.where("outside").join(other, (rows["shingle"] == other["shingle"]) & (F.col("component") != F.col("other_component")) & enough)
    return shared.select(F.least("text_key", "other_key").alias("a"), F.greatest("text_key", "other_key").alias("b")).distinct()


def _similar(pairs: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """The pairs a, b whose texts are similar enough."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("ids", "weights", "other_ids", "other_weights")]
            alike = []
            for row in zip(*columns, strict=True):
                ids, values, other_ids, other_values = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(row, ("<u4", "<f4") * 2, strict=True))
                alike.append(weighted_jaccard((ids, values), (other_ids, other_values)) >= similarity)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    first = vectors.withColumnRenamed("text_key", "a")
    second = vectors.toDF("b", "other_ids", "other_weights")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "ids", "weights", "other_ids", "other_weights").mapInArrow(compared, "a long, b long")


@own_names
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that with the least doc_id, or one without if none has any.

    Rows with the same id and text are one document.
    """
    kept = _placed(docs).where("row = kept").select(F.col("row").alias("_row")).distinct()
    found = docs.withColumn("_row", _row_key()).join(kept, "_row", "left_semi")
    return found.dropDuplicates(["_row"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return duplicate_groups(table(spark, folder, "documents"))
