"""Token ids stored in the fewest bits that the vocabulary needs.

A segment is a byte string that numpy unpacks without loops and reads at any place:

    4 bytes   "IDB1"
    uint32    bits per id
    uint32    ids per block (a multiple of 8, so that blocks end on whole bytes)
    uint64    number of ids
    uint64[]  byte offset of each block from the end of this list, and of the data's end
    bytes     the blocks: ids in order, highest bit first

Integers are little-endian. ``write_ids`` stores a corpus as a Parquet dataset with a
segment per row, so any file system that Spark writes to can hold it, and a stopped write
leaves nothing that readers take for whole.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.llm.tokens import encoder, row_slices

MAGIC = b"IDB1"
HEADER = struct.Struct("<4sIIQ")
BLOCK_IDS = 4096
#: Ids after which a segment is closed at the next document's end.
SEGMENT_IDS = 1 << 20


def bits_for(vocabulary: int) -> int:
    """The fewest bits that tell ids 0 to ``vocabulary`` - 1 apart."""
    return max(1, (vocabulary - 1).bit_length())


def _to_bits(ids: np.ndarray, width: int) -> bytes:
    if width in (8, 16, 32):
        return ids.astype(f">u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(bits[:, 32 - width :]).tobytes()


def _from_bits(data: memoryview, width: int, count: int) -> np.ndarray:
    if width in (8, 16, 32):
        return np.frombuffer(data, f">u{width // 8}", count).astype(np.uint32)
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width).reshape(count, width)
    return np.packbits(np.pad(bits, ((0, 0), (32 - width, 0))), axis=1).view(">u4").ravel().astype(np.uint32)


def pack_ids(ids: np.ndarray, width: int, block_ids: int = BLOCK_IDS) -> bytes:
    """A segment holding ``ids`` at ``width`` bits each; refuses ids that do not fit."""
    if block_ids % 8:
        raise ValueError("block_ids must be a multiple of 8")
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"id {ids.max()} needs more than {width} bits")
    blocks = [_to_bits(ids[i : i + block_ids], width) for i in range(0, len(ids), block_ids)]
    offsets = np.cumsum([0, *map(len, blocks)]).astype("<u8")
    return b"".join([HEADER.pack(MAGIC, width, block_ids, len(ids)), offsets.tobytes(), *blocks])


def read_ids(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; only the blocks that hold them are unpacked."""
    magic, width, block_ids, count = HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("not a segment of packed ids")
    start, stop, _ = slice(start, stop).indices(count)
    if start >= stop:
        return np.empty(0, np.uint32)
    first, last = start // block_ids, -(-stop // block_ids)
    blocks = -(-count // block_ids)
    offsets = np.frombuffer(segment, "<u8", blocks + 1, HEADER.size)
    data = HEADER.size + offsets.nbytes
    held = min(count, last * block_ids) - first * block_ids
    ids = _from_bits(memoryview(segment)[data + int(offsets[first]) : data + int(offsets[last])], width, held)
    return ids[start - first * block_ids : stop - first * block_ids]


def write_ids(docs: DataFrame, tokenizer_path: str, vocabulary: int, end_id: int, path: str) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write their ids to a new folder ``path``.

    Documents lie in ascending doc_id order (null first, equal ids by text), each followed by
    ``end_id``; null texts count as empty. Columns: part and segment, which rise with doc_id,
    start (ids of the part before the segment), doc_ids, doc_tokens, n_ids and ids.
    """
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("segment", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("n_ids", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        T.StructField("doc_tokens", T.ArrayType(T.LongType())), T.StructField("ids", T.BinaryType()),
    ])
    width = bits_for(vocabulary)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_path).encode, TaskContext.get().partitionId()
        number = start = held = 0
        doc_ids, parts = [], []

        def closed() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            row = [part, number, start, len(ids), pa.concat_arrays(doc_ids), list(map(len, parts)), pack_ids(ids, width)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v.to_pylist() if isinstance(v, pa.Array) else v], t) for v, t in zip(row, types)],
                names=schema.names)

        types = None
        for batch in row_slices(batches):
            types = types or [pa.int32(), pa.int32(), pa.int64(), pa.int64(),
                              pa.list_(batch.schema.field("doc_id").type), pa.list_(pa.int64()), pa.binary()]
            encoded, first = encode(batch.column("text")), 0
            for i in range(batch.num_rows):
                parts.append(np.append(encoded.text(i), np.uint32(end_id)))
                held += len(parts[-1])
                if held >= SEGMENT_IDS:
                    doc_ids.append(batch.column("doc_id").slice(first, i + 1 - first))
                    yield closed()
                    number, start, held, first = number + 1, start + held, 0, i + 1
                    doc_ids, parts = [], []
            doc_ids.append(batch.column("doc_id").slice(first))
        if parts:
            yield closed()

    (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(segments, schema)
     .write.option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents that ``write_ids`` stored, from the packed ids.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32 (of little-endian unsigned 32-bit ids).
    """
    stored = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per written part
    parts = (stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))
    rows = stored.join(F.broadcast(parts), "part").select(
        (F.col("part_start") + F.col("start")).alias("start"), "doc_ids", "doc_tokens", "ids")
    id_type = stored.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("doc_id", id_type),
                           *(T.StructField(n, T.LongType()) for n in ("start", "n_tokens", "ids_crc32"))])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, tokens, segment in zip(*(batch.column(i) for i in range(4))):
                ids = read_ids(segment.as_py()).astype("<u4")
                bounds = np.cumsum([0, *tokens.as_py()])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + bounds[:-1]), pa.array(np.diff(bounds)),
                     pa.array(sums, pa.int64())], names=schema.names)

    return rows.mapInArrow(unpack, schema)
