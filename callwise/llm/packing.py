"""Training sequences of fixed length, packed from whole documents with little padding.

Documents are dealt at random into groups small enough for one task. Each group packs on
its own by first-fit decreasing: pieces go, longest first, into the first sequence with
room, which a tournament tree over the sequences' free space finds in logarithmic time.
Sequences that this leaves notably short give up their pieces, which are laid end to end
and cut where a sequence is full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.llm.tokens import encoder, row_slices

#: Text bytes per group: a bound on a task's memory, and far more than padding needs. Each document adds some of its own.
GROUP_BYTES, DOCUMENT_BYTES = 16 << 20, 100
#: A sequence whose free part is over this share is repacked by cutting.
LOOSE_SHARE = 1 / 64


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item; items are placed longest first, ties in given order."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [capacity] * (2 * leaves)  # free[1] is the root; an inner node has its children's maximum
    bins = np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item] = node - leaves
        free[node] -= size
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins


def place_pieces(sizes: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Yields (item, first id taken, ids taken, sequence, offset there) for items of at most ``capacity``."""
    bins = first_fit_decreasing(sizes, capacity)
    filled = np.bincount(bins, sizes, minlength=1).astype(np.int64)
    loose = capacity - filled > capacity * LOOSE_SHARE
    used = np.zeros(len(filled), np.int64)
    cut_at, target = 0, -1
    spare = iter(np.flatnonzero(loose).tolist())
    for item in np.lexsort((-sizes, bins)).tolist():
        size, home = int(sizes[item]), int(bins[item])
        if not loose[home]:
            yield item, 0, size, home, int(used[home])
            used[home] += size
            continue
        taken = 0
        while taken < size:
            if cut_at % capacity == 0:
                target = next(spare)  # never more sequences than gave up their pieces
            n = min(size - taken, capacity - cut_at % capacity)
            yield item, taken, n, target, cut_at % capacity
            taken, cut_at = taken + n, cut_at + n


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0,
                   with_ids: bool = True, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (ids of its document before it), length,
    ids_crc32 (of little-endian unsigned 32-bit ids), doc_tokens (with the end id),
    sequence_id, offset (in the sequence, without gaps from 0) and, if asked for, the ids
    themselves as little-endian unsigned 32-bit binary. Trainers pad sequences at the end.

    Every row is a document of its own, also when doc_id is null or repeats. Null and empty
    texts hold the end id only. A text longer than a sequence fills whole ones, and only its
    rest is packed. An empty table gives an empty result; other columns are ignored.
    """
    id_field = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    pieces_schema = T.StructType([id_field, T.StructField("start", T.LongType()),
                                  T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
                                  T.StructField("part", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in row_slices(batches):
            encoded = encode(batch.column("text"))
            rows, starts, totals, ids = [], [], [], []
            for i in range(batch.num_rows):
                own = np.append(encoded.text(i), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), capacity):
                    rows.append(i)
                    starts.append(start)
                    totals.append(len(own))
                    ids.append(own[start : start + capacity].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(ids, pa.binary()), batch.column("part").take(pa.array(rows, pa.int64()))],
                names=pieces_schema.names)

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable", ignore_index=True)
        sizes = group["ids"].str.len().to_numpy(np.int64) // 4
        placed = pd.DataFrame(place_pieces(sizes, capacity), columns=["item", "skip", "length", "bin", "offset"])
        own = group["ids"].to_numpy()[placed["item"]]
        ids = [b[4 * s : 4 * (s + n)] for b, s, n in zip(own, placed["skip"], placed["length"])]
        of = group.loc[placed["item"]].reset_index(drop=True)
        out = pd.DataFrame({
            "doc_id": of["doc_id"], "start": of["start"] + placed["skip"], "length": placed["length"],
            "ids_crc32": list(map(zlib.crc32, ids)), "doc_tokens": of["doc_tokens"],
            "sequence_id": (key[0] << 32) + placed["bin"], "offset": placed["offset"],
        })
        return out.assign(ids=ids) if with_ids else out

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + DOCUMENT_BYTES)).first()[0] or 0
    groups = max(1, -(-size // group_bytes))
    # A row's place in the table takes part, so that repeated rows and null ids spread over the groups too.
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(groups)))
    longs = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([id_field, *(T.StructField(n, T.LongType()) for n in longs),
                           *([T.StructField("ids", T.BinaryType())] if with_ids else [])])
    return dealt.mapInArrow(cut, pieces_schema).groupBy("part").applyInPandas(pack, schema)
