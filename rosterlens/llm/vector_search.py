"""Nearest vectors by inner product, with a robust-pruned neighbour graph per shard.

Equal vectors are indexed once. Each shard holds a few thousand vectors and
a graph over them: greedy searches propose neighbours, and pruning keeps a
neighbour only if no kept one is much nearer to it, so edges point in many
directions. Every query walks every shard's graph with a beam, and the
shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.frames import stored, table

NEIGHBOURS = 20
QUERY_EVERY = 20
#: Vectors per shard, edges per vector, beam width, and how much nearer a kept neighbour must be to replace another.
SHARD_ROWS, DEGREE, BEAM, ALPHA = 4096, 32, 64, 1.2
#: Queries that walk a shard together.
QUERY_BLOCK = 2048


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all the same length: the nearest has the largest inner product."""
    squares = (vectors**2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))[:, None]]).astype(np.float32)


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``beam`` best points met and their inner products, best first (-1: none).

    All queries take a step together: each visits its best unvisited point and meets that point's neighbours.
    """
    rows = np.arange(len(queries))
    ids = np.full((len(queries), beam), -1, np.int64)
    scores = np.full((len(queries), beam), -np.inf, np.float32)
    visited = np.ones((len(queries), beam), bool)
    # the last column stands for missing neighbours
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    ids[:, 0], scores[:, 0], visited[:, 0], seen[:, start] = start, queries @ points[start], False, True
    while len(active := np.flatnonzero(~visited.all(axis=1))):
        best = np.argmin(visited[active], axis=1)
        visited[active, best] = True
        near = graph[ids[active, best]]
        near = np.where(seen[active[:, None], near], -1, near)
        seen[active[:, None], near] = True
        found = np.einsum("qd,qnd->qn", queries[active], points[near])
        found[near < 0] = -np.inf
        all_ids = np.hstack([ids[active], near])
        all_scores = np.hstack([scores[active], found])
        all_visited = np.hstack([visited[active], near < 0])
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        take = rows[: len(active), None]
        ids[active], scores[active], visited[active] = all_ids[take, order], all_scores[take, order], all_visited[take, order]
    return ids, scores


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Diverse neighbours of the points ``own`` from rows of candidates (-1: none)."""
    missing = (candidates < 0) | (candidates == own[:, None])
    far = np.square(points[candidates] - points[own][:, None]).sum(axis=2)
    far[missing] = np.inf
    order = np.argsort(far, axis=1, kind="stable")
    candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
    edges, rows = np.full((len(own), degree), -1, np.int64), np.arange(len(own))
    vectors, left = points[candidates], far.copy()
    squares = np.square(vectors).sum(axis=2)
    apart = squares[:, :, None] + squares[:, None] - 2 * (vectors @ vectors.transpose(0, 2, 1))
    for k in range(degree):
        best = np.argmin(left, axis=1)
        there = np.isfinite(left[rows, best])
        if not there.any():
            break
        edges[there, k] = candidates[rows, best][there]
        left[alpha**2 * apart[rows, best] <= far] = np.inf
        left[rows, best] = np.inf
    return edges


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, alpha: float = ALPHA) -> tuple[np.ndarray, int]:
    """Neighbour lists of the points and the point to start from.

    Starts from random edges; twice, every point searches for itself, keeps
    diverse neighbours of what it met, and becomes a candidate of theirs.
    """
    n = len(points)
    rng = np.random.default_rng(n)
    start = int(np.argmin(np.square(points - points.mean(axis=0)).sum(axis=1)))
    graph = rng.integers(0, n, (n, min(degree, max(n - 1, 1))))
    graph = np.hstack([graph, np.full((n, degree - graph.shape[1]), -1)]).astype(np.int64)
    for slack in (1.0, alpha):
        order = rng.permutation(n)
        for block in np.array_split(order, -(-n // 512)):
            met, _ = beam_search(points, graph, start, points[block], beam)
            graph[block] = prune(points, block, np.hstack([met, graph[block]]), degree, slack)
            sources, targets = np.repeat(block, degree), graph[block].ravel()
            sources, targets = sources[targets >= 0], targets[targets >= 0]
            by = np.argsort(targets, kind="stable")
            sources, targets = sources[by], targets[by]
            points_to, first, many = np.unique(targets, return_index=True, return_counts=True)
            back = np.full((len(points_to), int(many.max(initial=0))), -1, np.int64)
            back[np.repeat(np.arange(len(points_to)), many), np.arange(len(sources)) - np.repeat(first, many)] = sources
            for part in np.array_split(np.arange(len(points_to)), -(-len(points_to) // 512) or 1):
                wide = int(many[part].max(initial=0))
                graph[points_to[part]] = prune(points, points_to[part], np.hstack([graph[points_to[part]], back[part, :wide]]), degree, slack)
    return graph, start


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding: the rows that can take part, in double precision."""
    usable = "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)"
    # adding zero turns -0.0 into 0.0, so equal vectors group together
    return vectors.where(usable).select("vec_id", F.expr("transform(embedding, x -> double(x) + 0D)").alias("embedding"))


def searchable(vectors: DataFrame, neighbours: int) -> DataFrame:
    """Distinct usable vectors with their smallest ids, one more than ``neighbours`` at most (a query skips itself)."""
    rows = usable_vectors(vectors).withColumn("nth", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("nth") <= neighbours + 1)
    return rows.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def as_rows(vectors: list[list[float]], width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix, cut or filled up with zeros to ``width`` (0: that of the longest)."""
    width = width or max(map(len, vectors))
    return np.array([v if len(v) == width else (v + [0.0] * width)[:width] for v in vectors], np.float64)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, beam: int = BEAM, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """query_id, rank, vec_id, score: the vectors with the largest inner products with each query.

    Both inputs have vec_id and embedding; a query never finds its own id.
    Ties go to the smaller id. Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do rows without an id. A shorter
    vector counts as if it ended in zeros.
    """
    indexed = stored(searchable(vectors, neighbours), "vectors")
    asked = stored(usable_vectors(queries).withColumnRenamed("vec_id", "query_id"), "vector-queries")
    shards = max(1, -(-indexed.count() // shard_rows))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    wanted = max(beam, neighbours + 1)

    def indexed_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        points = as_rows(rows.column("embedding").to_pylist())
        graph, start = build_graph(lifted(points))
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "start": pa.array([start], pa.int32()), "size": pa.array([len(points)], pa.int32()), "points": [points.tobytes()], "graph": [graph.astype("<i4").tobytes()], "ids": [rows.column("ids").to_pylist()]})

    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")
    # few bytes but much work: a fixed number of partitions keeps adaptive execution from merging the shards into one task
    index = indexed.withColumn("shard", shard).repartition(shards, "shard").groupBy("shard").applyInArrow(indexed_shard, "shard int, start int, size int, points binary, graph binary, ids array<array<long>>")
    index = stored(index, "vector-index")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points = np.frombuffer(row["points"], np.float64).reshape(row["size"], -1)
                graph = np.frombuffer(row["graph"], "<i4").reshape(row["size"], -1).astype(np.int64)
                asked_ids = np.array([q["query_id"] for q in row["queries"]])
                asked_for = as_rows([q["embedding"] for q in row["queries"]], points.shape[1])
                zeros = np.zeros((len(asked_for), 1))
                places = beam_search(lifted(points), graph, row["start"], np.hstack([asked_for, zeros]).astype(np.float32), wanted)[0]
                out: list[tuple[int, int, float]] = []
                for query, vector, found in zip(asked_ids.tolist(), asked_for, places, strict=True):
                    found = np.unique(found[found >= 0])
                    scores = (points[found] * vector).sum(axis=1)
                    close = sorted((-s, i) for s, p in zip(scores.tolist(), found.tolist(), strict=True) for i in row["ids"][p] if i != query)
                    out += [(query, i, -s) for s, i in close[:neighbours]]
                ids, found_ids, scores = zip(*out, strict=True) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found_ids, pa.int64()), pa.array(scores, pa.float64())], names=["query_id", "vec_id", "score"])

    # queries in blocks, each against every shard
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    gathered = asked.groupBy(block.alias("block")).agg(F.collect_list(F.struct("query_id", "embedding")).alias("queries"))
    pairs = gathered.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).repartition(shards, "shard").join(index.repartition(shards, "shard"), "shard")
    found = pairs.select("start", "size", "points", "graph", "ids", "queries").mapInArrow(searched, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every row whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
