"""Exact nearest neighbours of a query set by a block matrix join on int8 tiles.

Vectors travel in blocks. For each pair of a query block and a candidate block, one matrix
product of vectors rounded to int8 gives every cosine within a proven error. Pairs that this
error keeps in the running for a query's nearest are computed again in double precision and
go into a heap per query; the tasks' heaps are merged at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise.llm.vectors import cosines, matrix, usable

BLOCK_ROWS = 4096
#: Candidates searched by one task; each such share gets a copy of the query blocks.
SHARE_ROWS = 64 * BLOCK_ROWS
#: Heaps held by a task before they are passed on.
HEAPS = 200_000
#: Pairs computed again at once.
PAIRS = 1 << 17


class RoundedBlock:
    """Unit vectors as int8 with a scale per row, and the length of what rounding took."""

    def __init__(self, vectors: np.ndarray):
        unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        self.scale = np.abs(unit).max(axis=1) / 127
        rounded = np.rint(unit / self.scale[:, None])
        self.error = np.sqrt(((unit - rounded * self.scale[:, None]) ** 2).sum(axis=1)) + 1e-12
        # products of int8 sum exactly in single precision up to 1,040 dimensions
        self.codes = rounded.astype(np.int8).astype(np.float32 if vectors.shape[1] <= 1040 else np.float64)


def tile(queries: RoundedBlock, candidates: RoundedBlock) -> tuple[np.ndarray, np.ndarray]:
    """Approximate cosines of all pairs, and a bound on each one's error."""
    product = (queries.codes @ candidates.codes.T) * queries.scale[:, None] * candidates.scale
    bound = queries.error[:, None] + candidates.error + queries.error[:, None] * candidates.error
    return product, bound


def contenders(near: np.ndarray, bound: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that may be among a query's ``k`` nearest; ``floor`` is a score that each must reach."""
    least = near - bound
    if least.shape[1] > k:
        floor = np.maximum(floor, np.partition(least, -k, axis=1)[:, -k])
    return np.nonzero((near + bound >= floor[:, None]) & (near > -np.inf))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by cosine.

    Both have vec_id (long) and embedding. A query is not compared with rows of its own
    vec_id. Returns query_id, rank from 1, vec_id and score, the cosine in double precision;
    ties go to the smaller vec_id, and a query with fewer candidates gets them all. Vectors
    that are null, zero or hold null or non-finite components take no part, and vectors of
    different lengths are not compared. Repeated rows, equal in both columns, count once.

    Of equal vectors only the first k + 1 ids can be in a result, so only those are compared,
    however many copies there are.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (usable(vectors).distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                .drop("copy"))
    shares = max(spark.sparkContext.defaultParallelism, -(-vectors.count() // SHARE_ROWS))
    block = "size int, ids binary, vectors binary"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                for start in range(0, own.num_rows, BLOCK_ROWS):
                    part = own.slice(start, BLOCK_ROWS)
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array([size], pa.int32()), "ids": [part.column("vec_id").to_numpy().tobytes()],
                        "vectors": [matrix(part.column("embedding")).tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}

        def emptied() -> pa.RecordBatch:
            rows = [(query, -lower, score) for query, heap in heaps.items() for score, lower in heap]
            heaps.clear()
            query, found, score = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int64()), pa.array(found, pa.int64()), pa.array(score, pa.float64())],
                names=["query_id", "vec_id", "score"])

        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                own = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                asked = np.frombuffer(row["query_vectors"]).reshape(len(query_ids), -1)
                near, bound = tile(RoundedBlock(asked), RoundedBlock(own))
                near[query_ids[:, None] == ids] = -np.inf
                full = (heaps.get(q, ()) for q in query_ids.tolist())
                floor = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in full])
                i, j = contenders(near, bound, k, floor)
                for start in range(0, len(i), PAIRS):
                    a, b = i[start : start + PAIRS], j[start : start + PAIRS]
                    for query, found, score in zip(query_ids[a].tolist(), ids[b].tolist(), cosines(asked[a], own[b]).tolist()):
                        heap = heaps.setdefault(query, [])
                        if len(heap) < k:
                            heapq.heappush(heap, (score, -found))
                        else:
                            heapq.heappushpop(heap, (score, -found))
                if len(heaps) > HEAPS:
                    yield emptied()
        yield emptied()

    sized = lambda rows: rows.withColumn("size", F.size("embedding")).mapInArrow(blocks, block)
    candidates = sized(distinct.repartition(shares, "vec_id")).withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int"))
    asked = sized(usable(queries).distinct()).select(
        "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    found = candidates.join(asked, ["share", "size"]).select("ids", "vectors", "query_ids", "query_vectors").mapInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
