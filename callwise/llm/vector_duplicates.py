"""Near-duplicate vectors by an inverted multi-index.

Each half of the unit vectors has a codebook of its own, and pairs of codewords form a grid of
cells, far finer than one codebook of that size would give. A vector is stored in its nearest
cell. To find its partners it visits cells in order of distance, by the multi-sequence walk over
both halves' sorted codewords, as far as partners that only just reach the wanted cosine lie in
all but a stated share of cases. All pairs that meet in a cell are then verified in double precision.

Neighbouring cells form regions of bounded size, and a task searches one region. So a vector is sent
once to each region that it visits, most often one or two, however many cells it looks into there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.llm.graph import connected_components, join_labels
from callwise.llm.stored import stored
from callwise.llm.tiles import in_tiles
from callwise.llm.vectors import cosines, matrix, usable

#: Vectors that the codebooks are fitted on; all vectors are indexed.
SAMPLE = 20_000
#: Stored vectors per cell to aim for, and the most codewords per half.
CELL_ROWS, MOST_CODEWORDS = 16, 1024
#: Share of the partners at the wanted cosine whose cell the walk must reach.
RECALL = 0.98
#: Stored vectors per region to aim for. Regions with more rows than the limit are split into tiles.
REGION_ROWS, REGION_LIMIT = 8192, 32_768


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """``size`` codewords by k-means, from a fixed random start."""
    words = points[np.random.default_rng(7).choice(len(points), size, replace=False)].copy()
    for _ in range(rounds):
        nearest = distances(points, words).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, points)
        words[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return words


def distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all codewords."""
    return np.maximum((points**2).sum(axis=1)[:, None] + (words**2).sum(axis=1) - 2 * points @ words.T, 0)


def walk(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Yields (sum, i, j) of two ascending lists in order of first[i] + second[j], by the multi-sequence algorithm."""
    waiting, done = [(first[0] + second[0], 0, 0)], set()
    while waiting:
        total, i, j = heapq.heappop(waiting)
        yield total, i, j
        done.add((i, j))
        if i + 1 < len(first) and (j == 0 or (i + 1, j - 1) in done):
            heapq.heappush(waiting, (first[i + 1] + second[j], i + 1, j))
        if j + 1 < len(second) and (i == 0 or (i - 1, j + 1) in done):
            heapq.heappush(waiting, (first[i] + second[j + 1], i, j + 1))


class MultiIndex:
    """Codebooks for both halves of unit vectors, and how far a search walks."""

    def __init__(self, sample: np.ndarray, codewords: int, least_cosine: float, regions: int = 1, recall: float = RECALL):
        self.half = sample.shape[1] // 2
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.books = [codebook(half, min(codewords, len(unit))) for half in self._halves(unit)]
        # partners at the least cosine, in random directions, show how far the walk must go
        rng = np.random.default_rng(11)
        drift = rng.normal(size=unit.shape)
        drift -= (drift * unit).sum(axis=1, keepdims=True) * unit
        drift /= np.maximum(np.linalg.norm(drift, axis=1, keepdims=True), 1e-12)
        cells = self.cells(least_cosine * unit + np.sqrt(1 - least_cosine**2) * drift)
        own = [distances(*x) for x in zip(self._halves(unit), self.books)]
        rows = np.arange(len(unit))
        beyond = sum(d[rows, c] - d.min(axis=1) for d, c in zip(own, np.divmod(cells, len(self.books[1]))))
        self.reach = float(np.quantile(beyond, recall))
        words = self.books[0]
        self.region = distances(words, codebook(words, min(regions, len(words)))).argmin(axis=1)

    def _halves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return unit[:, : self.half], unit[:, self.half :]

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """The cell that stores each vector."""
        first, second = (distances(*x).argmin(axis=1) for x in zip(self._halves(unit), self.books))
        return first * len(self.books[1]) + second

    def visits(self, unit: np.ndarray) -> list[list[int]]:
        """The cells that each vector searches, nearest first."""
        near = [distances(*x) for x in zip(self._halves(unit), self.books)]
        order = [d.argsort(axis=1) for d in near]
        ranked = [np.take_along_axis(d, o, axis=1) for d, o in zip(near, order)]
        out = []
        for first, second, i_word, j_word in zip(*(x.tolist() for x in ranked), *order):
            end, cells = first[0] + second[0] + self.reach, []
            for total, i, j in walk(first, second):
                if total > end:
                    break
                cells.append(int(i_word[i]) * len(self.books[1]) + int(j_word[j]))
            out.append(cells)
        return out


    def regions(self, cells: np.ndarray) -> np.ndarray:
        """The region of each cell."""
        return self.region[cells // len(self.books[1])]


def fit_indexes(rows: DataFrame, least_cosine: float) -> dict[int, MultiIndex]:
    """An index for each vector length whose rows fill more than one cell."""
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().where(F.col("count") >= 4 * CELL_ROWS).collect()
    indexes = {}
    for size, count in sizes:
        sample = (rows.where(F.size("embedding") == size).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
                  .select("embedding").toArrow().column(0))
        words = min(MOST_CODEWORDS, int((count / CELL_ROWS) ** 0.5))
        indexes[size] = MultiIndex(matrix(sample), words, least_cosine, -(-count // REGION_ROWS))
    return indexes


def _different(ids: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The first row of each id and vector."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    seen: dict[tuple[int, bytes], int] = {}
    for row, key in enumerate(zip(ids.tolist(), (v.tobytes() for v in own))):
        seen.setdefault(key, row)
    return np.fromiter(seen.values(), np.int64, len(seen))


def _meetings(asked: pa.ListArray, stored_in: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every cell with vectors: the rows that ask there, at most 256 at a time, and the rows stored there."""
    cells = asked.flatten().to_numpy()
    asking = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
    by_cell, by_home = np.argsort(cells, kind="stable"), np.argsort(stored_in, kind="stable")
    cells, homes = cells[by_cell], stored_in[by_home]
    for cell in np.unique(homes[homes >= 0]):
        there = by_home[slice(*np.searchsorted(homes, [cell, cell + 1]))]
        start, end = np.searchsorted(cells, [cell, cell + 1])
        for at in range(start, end, 256):
            yield asking[by_cell[at : min(at + 256, end)]], there


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Links between vectors at ``least_cosine`` or more, and the groups that they form.

    ``vectors`` has vec_id (long) and embedding. Returns a row per input row: vec_id, n_links
    (other vectors linked directly), component_id (the smallest vec_id that links reach, itself
    included) and kept (whether that is its own). A link below the cosine is never reported;
    of the others the index finds the share ``RECALL`` or more. Vectors that are null, zero or
    hold null or non-finite components link with nothing; the others link with those of their
    own length. Repeated rows count as one vector. Rows that share a vec_id are not linked with each
    other, and each different vector among them counts.
    """
    rows = usable(vectors)
    indexes = vectors.sparkSession.sparkContext.broadcast(fit_indexes(rows, least_cosine))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                part, index = batch.filter(pa.array(sizes == size)), indexes.value.get(size)
                cells, visits = np.zeros(part.num_rows, np.int64), [[0]] * part.num_rows
                region_of = lambda visited: np.zeros(len(visited), np.int64)
                if index:
                    own = matrix(part.column("embedding"))
                    unit = own / np.sqrt((own * own).sum(axis=1, keepdims=True))
                    cells, visits, region_of = index.cells(unit), index.visits(unit), index.regions
                rows, regions, homes, asked = [], [], [], []
                for row, (cell, visited) in enumerate(zip(cells.tolist(), visits)):
                    visited = np.union1d(visited, [cell])
                    region = region_of(visited)
                    for r in np.unique(region):
                        here = visited[region == r]
                        rows.append(row)
                        regions.append(r)
                        homes.append(cell if cell in here else -1)
                        asked.append(here)
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(rows, pa.int64())).columns, pa.array([int(r) + (size << 32) for r in regions], pa.int64()),
                     pa.array(homes, pa.int64()), pa.array(asked, pa.list_(pa.int64()))],
                    names=["vec_id", "embedding", "region", "stored_in", "visits"])

    def verify(group: pa.Table) -> pa.Table:
        group = group.take(_different(group["vec_id"].to_numpy(), matrix(group["embedding"])))
        ids, chunk, split = group["vec_id"].to_numpy(), group["chunk"].to_numpy(), group["split"][0].as_py()
        own = matrix(group["embedding"])
        unit = (own / np.sqrt((own * own).sum(axis=1, keepdims=True))).astype(np.float32)
        names, place = np.unique(ids, return_inverse=True)
        links, labels = np.zeros(len(names), np.int64), np.arange(len(names))
        for asking, there in _meetings(group["visits"].combine_chunks(), group["stored_in"].to_numpy()):
            near = unit[asking] @ unit[there].T
            near = (near >= least_cosine - 1e-5) & (ids[asking][:, None] < ids[there])
            if split:
                near &= chunk[asking][:, None] != chunk[there]
            i, j = np.nonzero(near)
            i, j = asking[i], there[j]
            for part in range(0, len(i), 1 << 17):
                a, b = i[part : part + (1 << 17)], j[part : part + (1 << 17)]
                sure = cosines(own[a], own[b]) >= least_cosine
                a, b = place[a[sure]], place[b[sure]]
                links += np.bincount(a, minlength=len(names)) + np.bincount(b, minlength=len(names))
                labels = join_labels(labels, a, b)
        linked = links > 0
        return pa.table({"a": names[linked], "b": names[labels[linked]], "n": links[linked]})

    type_of = vectors.schema["embedding"].dataType.simpleString()
    placed = rows.mapInArrow(indexed, f"vec_id long, embedding {type_of}, region long, stored_in long, visits array<long>")
    tiled = in_tiles(stored(placed, "visits"), "region", "vec_id", REGION_LIMIT).withColumn("split", F.expr("tile.low != tile.high"))
    found = stored(tiled.groupBy("region", "tile").applyInArrow(verify, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    reached = connected_components(found.select("a", "b"))
    linked = counts.join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
