"""Hard negatives for contrastive training: rows of another label that score almost as well as a positive.

Rows lie in shards, each with an inverted index over the components, the
strongest first. The last components of a row are left out of the index as
long as their norm shows that they can't lift a score to the threshold alone.
A search adds up partial scores from the index, drops rows that can't reach
the threshold with what remains, and scores the others exactly. It starts
with a high threshold and lowers it for the queries whose windows of scores
aren't full yet, down to the window's own limit. So no match is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.frames import stored, table

ANCHOR_EVERY, RELABEL_EVERY, LABELS = 50, 7, 10
POSITIVES, NEGATIVES = 5, 3
#: Scores of negatives, in percent of the positive's.
LOW_PCT, HIGH_PCT = 50, 95
#: Rows in a shard, queries that search it together, and components in one run of the index.
SHARD_ROWS, QUERY_BLOCK, RUN = 4096, 256, 8
#: Thresholds tried one after the other, as shares of the highest score a query can have or may have.
THRESHOLDS = (0.9, 0.7, 0.5, 0.3, 0.0)
#: Pairs scored exactly at once.
PAIRS = 1 << 16
LIMIT = 1 << 62


def _matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix, at least ``width`` wide; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _rest_norms(values: np.ndarray) -> np.ndarray:
    """Norm of what remains of each vector from run 0, 1, ... on; the last column is zero."""
    squares = np.add.reduceat(np.square(values, dtype=np.float64), np.arange(0, values.shape[1], RUN), axis=1)
    return np.sqrt(np.hstack([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(values), 1))]))


def candidate_pairs(points: np.ndarray, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Query and point of every pair whose inner product can reach the query's threshold."""
    rest, query_rest = _rest_norms(points), _rest_norms(queries)
    runs = rest.shape[1] - 1
    # a point's last runs stay out of the index while no query could reach its threshold by them alone
    needed = rest[:, :runs] * query_rest[:, :runs].max(axis=0) >= thresholds.min()
    indexed = np.where(needed.all(axis=1), runs, np.argmin(needed, axis=1))
    order = np.argsort(-indexed, kind="stable")
    indexed, listed = indexed[order], points[order].astype(np.float64)
    partial = np.zeros((len(queries), len(points)))
    for run in range(runs):
        part, many = slice(run * RUN, (run + 1) * RUN), int(np.searchsorted(-indexed, -run))
        partial[:, :many] += queries[:, part].astype(np.float64) @ listed[:many, part].T
    reach = partial + query_rest[:, indexed] * rest[order, indexed]
    slack = 1 + 1e-9 * np.abs(thresholds)[:, None]
    query, place = np.nonzero(reach >= thresholds[:, None] - slack)
    return query, order[place]


def windows_filled(
    ids: np.ndarray, labels: np.ndarray, points: np.ndarray,
    query_ids: np.ndarray, query_labels: np.ndarray, queries: np.ndarray,
    low: np.ndarray, high: np.ndarray, same_label: bool, wanted: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query, window, point and score of the ``wanted`` best points in each query's windows.

    ``low`` and ``high`` hold the windows' limits, a column for each window.
    Points of the query's own label are searched, or only of other labels.
    """
    strength = np.argsort(-np.square(points, dtype=np.float64).sum(axis=0), kind="stable")
    points, queries = points[:, strength], queries[:, strength]
    peak = np.linalg.norm(queries.astype(np.float64), axis=1) * np.linalg.norm(points.astype(np.float64), axis=1).max(initial=0) + 1
    floor = np.maximum(low.min(axis=1), -peak)
    top = np.minimum(high.min(axis=1), peak)
    found, left = [], np.arange(len(queries))
    for share in (*THRESHOLDS, None):
        thresholds = floor[left] if share is None else np.maximum(top[left] * share, floor[left])
        query, point = candidate_pairs(points, queries[left], thresholds)
        query = left[query]
        fits = ((labels[point] == query_labels[query]) == same_label) & (ids[point] != query_ids[query])
        query, point = query[fits], point[fits]
        scores = [(queries[query[i : i + PAIRS]] * points[point[i : i + PAIRS]]).sum(axis=1) for i in range(0, len(query), PAIRS)]
        score = np.concatenate(scores) if scores else np.zeros(0, np.int64)
        limit = np.full(len(queries), np.inf)
        limit[left] = thresholds
        full, chosen = np.ones(len(queries), bool), []
        for window in range(low.shape[1]):
            inside = np.flatnonzero((score >= np.maximum(low[query, window], limit[query])) & (score <= high[query, window]))
            inside = inside[np.lexsort((ids[point[inside]], -score[inside], query[inside]))]
            start = np.searchsorted(query[inside], query[inside])
            inside = inside[np.arange(len(inside)) - start < wanted]
            full &= (np.bincount(query[inside], minlength=len(queries)) >= wanted) | (limit <= low[:, window])
            chosen.append((inside, window))
        done = full | (limit <= floor)
        for inside, window in chosen:
            inside = inside[done[query[inside]]]
            found.append((query[inside], np.full(len(inside), window), point[inside], score[inside]))
        left = left[~done[left]]
        if not len(left):
            break
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def best_in_windows(rows: DataFrame, queries: DataFrame, same_label: bool, wanted: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """query_id, window, rank, vec_id, score: the ``wanted`` best rows in each window of each query.

    ``rows`` has vec_id, label and a whole-number vector; ``queries`` also
    has low and high, the limits of its windows. Higher scores come first,
    ties by smaller id.
    """
    rows, queries = stored(rows, "negatives-rows"), stored(queries, "negatives-queries")
    shards = 1 + rows.count() // shard_rows
    blocks = 1 + queries.count() // QUERY_BLOCK
    dealt = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    index = rows.groupBy(dealt("vec_id", shards).alias("shard")).agg(F.collect_list(F.struct("vec_id", "label", "vector")).alias("rows"))
    asked = queries.groupBy(dealt("vec_id", blocks).alias("block")).agg(F.collect_list(F.struct("vec_id", "label", "vector", "low", "high")).alias("queries"))
    # each block of queries goes to every shard; a fixed number of partitions keeps the shards apart
    asked = asked.select("queries", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).repartition(shards, "shard")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block in zip(batch.column("rows"), batch.column("queries"), strict=True):
                shard, block = shard.values, block.values
                width = max(int(pa.compute.max(s.field("vector").value_lengths()).as_py()) for s in (shard, block))
                ids, query_ids = (s.field("vec_id").to_numpy() for s in (shard, block))
                labels = [s.field("label").to_numpy() for s in (shard, block)]
                query, window, point, score = windows_filled(
                    ids, labels[0], _matrix(shard.field("vector"), width), query_ids, labels[1], _matrix(block.field("vector"), width),
                    _matrix(block.field("low")), _matrix(block.field("high")), same_label, wanted,
                )
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[query], "window": window.astype(np.int32), "vec_id": ids[point], "score": score})

    pairs = asked.join(index.repartition(shards, "shard"), "shard").select("rows", "queries")
    found = pairs.mapInArrow(searched, "query_id long, window int, vec_id long, score long")
    order = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, low_pct: int = LOW_PCT, high_pct: int = HIGH_PCT, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``rows`` has vec_id, label and vector, an array of whole numbers, none of
    them null; ``anchors`` tells which rows are anchors. An anchor's positives
    are the ``positives`` best other rows of its label. For each of them, the
    ``negatives`` best rows of other labels are returned whose scores lie
    between the two shares of the positive's. A shorter vector counts as if
    it ended in zeros. Anchors without a match have no rows.
    """
    asked = rows.where(anchors)
    everything = asked.withColumn("low", F.array(F.lit(-LIMIT))).withColumn("high", F.array(F.lit(LIMIT)))
    near = stored(best_in_windows(rows, everything, True, positives, shard_rows), "negatives-positives")
    positive = F.col("score")
    limits = F.struct(
        "rank", F.col("vec_id").alias("positive_id"), positive.alias("positive_score"),
        F.expr(f"({low_pct} * score + 99) div 100").alias("low"), F.expr(f"{high_pct} * score div 100").alias("high"),
    )
    # a negative score times the two shares leaves no room between them
    windows = near.where(positive >= 0).groupBy(F.col("query_id").alias("vec_id")).agg(F.sort_array(F.collect_list(limits)).alias("w"))
    windows = stored(windows, "negatives-windows")
    queries = asked.join(windows, "vec_id").select("vec_id", "label", "vector", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = best_in_windows(rows, queries, False, negatives, shard_rows)
    chosen = F.col("w")[F.col("window")]
    return found.join(windows.select(F.col("vec_id").alias("query_id"), "w"), "query_id").select(
        F.col("query_id").alias("anchor_id"), chosen["positive_id"].alias("positive_id"), "rank",
        F.col("vec_id").alias("negative_id"), chosen["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )


def whole_number_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label, vector: components times ``scale``, rounded down.

    Rows without an id, a label or a vector take no part, nor do vectors that
    hold a null, a non-finite component or one beyond half a million, whose
    scores would not fit 64 bits.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < 5e5)"
    return vectors.where(usable).select("vec_id", F.col("label").cast("long").alias("label"), F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives from ``embeddings`` for every row whose id is divisible by 50.

    Every seventh row takes the next label, as wrongly labelled rows do in practice.
    """
    rows = whole_number_vectors(table(spark, folder, "embeddings"))
    label = F.when(F.col("vec_id") % RELABEL_EVERY == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % ANCHOR_EVERY == 0)
