"""Near-duplicate texts by SimHash fingerprints and a hierarchical index in Gray order.

Fingerprints that differ in few bits agree in at least one of a few bit fields, so only those
that share a field's value are compared. There they are sorted by Gray rank, which puts
similar patterns side by side. Runs of neighbours form nodes, runs of nodes form upper nodes,
and each node holds the bits that all below it share, less those its parent already holds. A
search adds up the differing bits on its way down and leaves out every group whose sum is too
high already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.llm.graph import connected_components, join_labels
from callwise.llm.stored import stored
from callwise.llm.tiles import in_tiles
from callwise.llm.tokens import row_slices

#: Nodes under one upper node.
FAN = 8
#: Fingerprints that share a field's value in one task; more are split into tiles.
GROUP_LIMIT = 50_000
#: Search steps held at once, a bound on a task's memory.
FRONTIER = 1 << 21
SHINGLE_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text.

    A-Z count as lower case, words are parted by ASCII white space, and each run of
    ``shingle_words`` words, repeats included, is hashed by XXH64. A bit is set if over half
    of the hashes set it. A shorter text is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), SHINGLE_SEED) for run in runs]
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[start : start + (1 << 16)], "<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``; null texts count as empty."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            codes = [fingerprint(t or b"", shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(codes, np.uint64).view(np.int64))], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(hashed, schema)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order where successive codes differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index of codes that are sorted by group, then Gray rank."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes, self.groups = codes, groups
        pattern, shared, low, high = codes, np.full(len(codes), ~np.uint64(0)), groups, groups
        self.levels = []  # from the codes up: pattern, bits held by the node, first and last group
        while len(pattern) > FAN:
            cut = np.arange(0, len(pattern), FAN)
            both, either = np.bitwise_and.reduceat(pattern, cut), np.bitwise_or.reduceat(pattern, cut)
            above = np.bitwise_and.reduceat(shared, cut) & ~(both ^ either)
            self.levels.append((pattern, shared & ~np.repeat(above, FAN)[: len(pattern)], low, high))
            pattern, shared, low, high = both & above, above, low[cut], high[np.minimum(cut + FAN, len(high)) - 1]
        self.levels.append((pattern, shared, low, high))

    def close_pairs(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yields arrays (i, j), i < j, of all codes of a group that differ in at most ``most`` bits."""
        top = len(self.levels) - 1
        roots = len(self.levels[top][0])
        batch = FRONTIER // FAN
        for start in range(0, len(self.codes), batch):
            query = np.arange(start, min(start + batch, len(self.codes)))
            waiting = [(top, np.repeat(query, roots), np.tile(np.arange(roots), len(query)), None)]
            while waiting:
                level, query, node, differing = waiting.pop()
                if len(query) > FRONTIER:
                    half = len(query) // 2
                    for part in (slice(half, None), slice(half)):
                        waiting.append((level, query[part], node[part], None if differing is None else differing[part]))
                    continue
                pattern, held, low, high = self.levels[level]
                group = self.groups[query]
                near = ((node + 1) * FAN**level - 1 > query) & (low[node] <= group) & (group <= high[node])
                query, node = query[near], node[near]
                sums = np.bitwise_count((self.codes[query] ^ pattern[node]) & held[node])
                if differing is not None:
                    sums = sums + differing[near]
                near = sums <= most
                query, node, sums = query[near], node[near], sums[near]
                if level == 0:
                    yield query, node
                elif len(query):
                    below = (node[:, None] * FAN + np.arange(FAN)).ravel()
                    there = below < len(self.levels[level - 1][0])
                    waiting.append((level - 1, np.repeat(query, FAN)[there], below[there], np.repeat(sums, FAN)[there]))


def _linked(codes: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``most`` bits; not every pair, but enough to reach each other."""
    fields = most + 1
    edges = [64 * i // fields for i in range(fields + 1)]
    values = [F.struct(F.lit(i).alias("field"), F.shiftrightunsigned("fingerprint", low).bitwiseAND(
        F.lit((1 << (high - low)) - 1 if high - low < 64 else -1)).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))]
    keyed = codes.select("fingerprint", F.explode(F.array(*values)).alias("f")).select(
        "fingerprint", F.xxhash64("f.field", "f.value").alias("key"))
    tiles = in_tiles(keyed, "key", "fingerprint", GROUP_LIMIT).select(
        F.xxhash64("key", "tile.low", "tile.high").alias("part"), "fingerprint")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, found in whole_groups(batches):
            order = np.lexsort((gray_rank(found), groups))
            groups, found = groups[order], found[order]
            labels = np.arange(len(found))
            for i, j in GrayIndex(found, groups).close_pairs(most):
                labels = join_labels(labels, i, j)
            far = np.flatnonzero(labels != np.arange(len(found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[far].view(np.int64)), pa.array(found[labels[far]].view(np.int64))], names=["a", "b"])

    return tiles.repartition("part").sortWithinPartitions("part").mapInArrow(links, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(part, fingerprint) arrays from sorted batches, never cutting a part; about ``rows`` rows or one part each."""
    parts, codes = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        parts = np.concatenate([parts, batch.column(0).to_numpy()])
        codes = np.concatenate([codes, batch.column(1).to_numpy().view(np.uint64)])
        if len(parts) >= rows:
            end = int(np.searchsorted(parts, parts[-1]))
            if end:
                yield parts[:end], codes[:end]
                parts, codes = parts[end:], codes[end:]
    if len(parts):
        yield parts, codes


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """Groups of texts whose fingerprints link at ``most_bits`` or fewer differing bits.

    ``docs`` has doc_id and text. Returns a row per input row: doc_id, fingerprint (16 lower-case
    hexadecimal digits) and component_id, the smallest doc_id that links reach, itself included.
    Null, empty and blank texts have fingerprint 0 and link like any other. A row without
    doc_id takes its group's id. Other columns are left out.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    codes = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "codes")
    reached = connected_components(_linked(codes, most_bits))
    placed = codes.join(reached, codes["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(placed.join(firsts, "root").select("fingerprint", "component_id"), "groups")
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
