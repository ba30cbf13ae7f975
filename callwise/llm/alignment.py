"""Aligns the tokens that two tokenizers make of the same texts.

A byte-level BPE file (A) and a sentencepiece model (B) cut a text in different places. Where
both cut, a group of tokens ends that stand for each other. Groups are found by pointer
jumping: every token points to the farthest token on its right that overlaps it, and all
pointers are followed at once, each time twice as far, until they stand at their group's last token.

How many documents of the corpus link two tokens tells good translations from chance. Documents are
aligned in chunks of bounded size, and each chunk asks once for the counts of its distinct
links, so neither links nor counts are shuffled for every document.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.llm.stored import stored
from callwise.llm.tokens import LONG_RUN, ByteLevelEncoder, EncodedBatch, PieceStore, byte_alphabet

#: Bytes of text aligned at a time, at about 100 bytes of memory each. A longer text is a chunk of its own.
CHUNK_BYTES = 2_000_000
#: Texts in which some space does not start a word. In all others each word can be encoded on its own.
ODD_SPACES = r"^ | $| [\pZ\pC\pM]|\x{2581}"
SPACE_MARK = "▁"
#: Distinct words kept for each of the two tokenizers in a worker process.
STORED_WORDS = 400_000

RESULT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string"


class SpacedEncoder(PieceStore):
    """Ids of texts with a space put before them, for tokenizers whose tokens have spaces only at their start.

    ``token_bytes`` holds the bytes that each id stands for.
    """

    token_bytes: pa.Array

    def encode(self, texts: pa.Array) -> EncodedBatch:
        odd = pc.match_substring_regex(texts, ODD_SPACES)
        whole = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
        words = pc.split_pattern(texts, " ")
        return self.encode_split(pc.if_else(odd, whole, words) if pc.any(odd).as_py() else words)


class ByteLevelWords(SpacedEncoder):
    """A byte-level BPE file. Special tokens' strings are plain text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not ByteLevelEncoder.fits(spec):
            raise ValueError(f"{path} is not a byte-level BPE file in merge order")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        fast, alphabet = ByteLevelEncoder(tokenizer, spec).fast, byte_alphabet()
        entries = {i: bytes(map(alphabet.__getitem__, t)) for t, i in spec["model"]["vocab"].items()
                   if all(c in alphabet for c in t)}
        self.token_bytes = pa.array([entries.get(i, b"") for i in range(max(entries) + 1)], pa.large_binary())
        super().__init__(lambda pieces: [
            tokenizer.encode(f" {p}", add_special_tokens=False).ids if re.search(LONG_RUN, p) else fast.encode_ordinary(f" {p}")
            for p in pieces], STORED_WORDS)


class SentencePieceWords(SpacedEncoder):
    """A sentencepiece model that puts a space before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError(f"{path} has tokens with a space after other characters")
        self.token_bytes = pa.array(
            [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)],
            pa.large_binary())
        super().__init__(lambda texts: model.encode(texts, num_threads=1), STORED_WORDS)


@functools.lru_cache(maxsize=2)
def _encoder(kind: type[SpacedEncoder], path: str) -> SpacedEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
    return kind(path)


def group_ends(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each A token and then each B token, the last A token of its group.

    Both lists of tokens cover the same bytes without gaps, in order.
    """
    last_b = np.searchsorted(starts_b, ends_a) - 1
    last_a = np.searchsorted(starts_a, ends_b) - 1
    onward = np.concatenate([np.where(ends_b[last_b] > ends_a, len(ends_a) + last_b, np.arange(len(ends_a))), last_a])
    while not np.array_equal(further := onward[onward], onward):
        onward = further
    return onward


def _rows(batch: EncodedBatch, texts: np.ndarray) -> EncodedBatch:
    """``batch`` with the ids of only those texts that ``texts`` marks; the others become empty."""
    counts = np.diff(batch.bounds)
    return EncodedBatch(batch.ids[np.repeat(texts, counts)], np.concatenate([[0], np.cumsum(counts * texts)]))


class Alignment:
    """The tokens of a list of texts by two encoders, aligned.

    Null and empty texts have no tokens, and neither have texts that the ids of an encoder do
    not spell out exactly.
    """

    def __init__(self, texts: pa.Array, first: SpacedEncoder, second: SpacedEncoder):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sides = [first.encode(texts), second.encode(texts)]
        spelled = pc.binary_length(texts).to_numpy() > 0
        for side, encoder in zip(sides, (first, second)):
            spelled &= self._spells(side, encoder, texts)
        self.a, self.b = (_rows(side, spelled) for side in sides)
        ends = [np.cumsum(pc.binary_length(e.token_bytes).to_numpy()[side.ids])
                for side, e in ((self.a, first), (self.b, second))]
        starts = [np.concatenate([[0], e[:-1]]) if len(e) else e for e in ends]
        self.size_a = len(self.a.ids)
        last = group_ends(starts[0], ends[0], starts[1], ends[1])
        ends_group = last[: self.size_a] == np.arange(self.size_a)
        self.group = (np.cumsum(ends_group) - ends_group)[last]
        # Every byte where a token ends closes one link: of that token and the one it ends in or with.
        in_b = np.searchsorted(starts[1], ends[0]) - 1
        in_a = np.searchsorted(starts[0], ends[1]) - 1
        inside = ends[0][in_a] > ends[1] if len(in_a) else np.zeros(0, bool)
        self.link_a = np.concatenate([np.arange(self.size_a), in_a[inside]])
        self.link_b = np.concatenate([in_b, np.flatnonzero(inside)])
        self.groups = np.diff(np.concatenate([[0], np.cumsum(ends_group)])[self.a.bounds])

    @staticmethod
    def _spells(side: EncodedBatch, encoder: SpacedEncoder, texts: pa.Array) -> np.ndarray:
        """Whether each text's ids stand for exactly a space and the text."""
        spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
        found = encoder.token_bytes.take(pa.array(side.ids))
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy())])[side.bounds]
        wanted = np.concatenate([[0], np.cumsum(pc.binary_length(spaced).to_numpy())])
        got, text = (np.frombuffer(column.buffers()[2] or b"", np.uint8) for column in (found, spaced))
        if np.array_equal(ends, wanted) and np.array_equal(got[: ends[-1]], text[: ends[-1]]):
            return np.ones(len(texts), bool)
        return np.array([np.array_equal(got[a:b], text[c:d]) for a, b, c, d in zip(ends, ends[1:], wanted, wanted[1:])], bool)

    def group_lists(self) -> list[bytes]:
        """Each text's groups as `a1,a2|b1;a3|b2,b3`, with the ids of A before those of B."""
        a, b = self.group[: self.size_a], self.group[self.size_a :]
        counts_a, counts_b = np.bincount(a), np.bincount(b)
        last_a, last_b = np.cumsum(counts_a), np.cumsum(counts_b)
        place_a = np.arange(len(a)) + (last_b - counts_b)[a]
        place_b = np.arange(len(b)) + last_a[b]
        largest = max(self.a.ids.max(initial=0), self.b.ids.max(initial=0))
        digits = len(str(largest))
        decimal = np.arange(largest + 1).astype(f"S{digits}").view(np.uint8).reshape(-1, digits)
        text = np.empty((len(a) + len(b), digits + 1), np.uint8)  # zero bytes fill short numbers up
        text[place_a, :digits], text[place_b, :digits] = decimal[self.a.ids], decimal[self.b.ids]
        text[:, digits] = ord(",")
        text[place_a[last_a - 1], digits] = ord("|")
        text[place_b[last_b - 1], digits] = ord(";")
        used = text != 0
        ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[self.a.bounds + self.b.bounds]
        joined = text[used].tobytes()
        return [joined[start : max(start, end - 1)] for start, end in zip(ends, ends[1:])]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The text of each link, and its two ids as one number, A's in the upper half."""
        text = np.repeat(np.arange(len(self.a.bounds) - 1), np.diff(self.a.bounds))[self.link_a]
        return text, (self.a.ids[self.link_a].astype(np.int64) << 32) | self.b.ids[self.link_b]


def _chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        chunk = np.cumsum(sizes) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def _counted(documents: pa.Table, links: pa.Table) -> pa.Table:
    """A chunk's documents with what the corpus-wide counts of their links add up to."""
    order = np.argsort(links.column("link").to_numpy())
    lists = documents.column("links").combine_chunks()
    text = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    link, times = lists.flatten().to_numpy(), documents.column("times").combine_chunks().flatten().to_numpy()
    out = documents.drop_columns(["chunk", "links", "times"])
    for name, column in (("n_best", "best"), ("count_sum", "count")):
        added = np.zeros(len(lists), np.int64)
        np.add.at(added, text, times * links.column(column).to_numpy()[order][link])
        out = out.append_column(name, pa.array(added))
    return out


def align_documents(docs: DataFrame, byte_level_path: str, piece_path: str, with_groups: bool = True) -> DataFrame:
    """How the tokens of a byte-level BPE file (A) and a sentencepiece model (B) line up in each text.

    Returns for each row of ``docs`` its doc_id and

    * n_a, n_b: its tokens by each tokenizer, for the text with a space put before it;
    * n_groups: the groups of tokens between places where both tokenizers cut;
    * groups_sha256: the digest of the list of groups, written as `a1,a2|b1;a3|b2,b3`, and ``groups``,
      the list itself, unless ``with_groups`` is off, when it is null;
    * n_links: pairs of an A and a B token with bytes in common;
    * count_sum: for all links, in how many documents of the corpus their two ids are linked, added up;
    * n_best: links for which that number is the highest that their A id has with any B id.

    Null and empty texts, and those that a tokenizer changes, have no tokens: zeros and empty strings.
    Rows with an equal or null doc_id count as documents of their own.
    """

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    keys = texts.select("doc_id").schema.simpleString()[len("struct<") : -1].replace(":", " ")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _encoder(ByteLevelWords, byte_level_path), _encoder(SentencePieceWords, piece_path)
        chunk = TaskContext.get().partitionId() << 32
        for batch in _chunks(batches, 1):
            found = Alignment(batch.column(1), first, second)
            text, pair = found.links()
            coded = pa.array(pair).dictionary_encode()
            distinct = len(coded.dictionary)
            held, times = np.unique(text * distinct + coded.indices.to_numpy(), return_counts=True)
            text, link = np.divmod(held, max(distinct, 1))
            bounds = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = found.group_lists()
            n_a, n_b = np.diff(found.a.bounds), np.diff(found.b.bounds)
            none = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
            rows = pa.RecordBatch.from_arrays([
                pa.array(np.full(batch.num_rows, chunk)), batch.column(0), pa.array(n_a), pa.array(n_b), pa.array(found.groups),
                pa.array(n_a + n_b - found.groups), pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in lists]),
                pa.array(lists if with_groups else [None] * len(lists), pa.binary()).cast(pa.string()),
                pa.ListArray.from_arrays(bounds, pa.array(link.astype(np.int32))),
                pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32))), none, none],
                names=["chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups", "links", "times", "pairs", "holders"])
            yield rows
            yield pa.RecordBatch.from_pylist([{
                "chunk": chunk, "pairs": coded.dictionary.to_pylist(), "holders": np.bincount(link, minlength=distinct).tolist(),
            }], schema=rows.schema)
            chunk += 1

    found = stored(texts.mapInArrow(
        aligned, f"chunk long, {keys}, {RESULT}, links array<int>, times array<int>, pairs array<long>, holders array<long>"), "aligned")
    asked = found.where("pairs IS NOT NULL").select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("link", "held")).select(
        "chunk", "link", F.col("held.pairs").alias("pair"), F.col("held.holders").alias("holders"))
    counts = asked.groupBy("pair").agg(F.sum("holders").alias("count"))
    id_a = F.shiftright("pair", 32).alias("id_a")
    most = counts.groupBy(id_a).agg(F.max("count").alias("most"))  # at most one row for each id of the vocabulary
    answers = (asked.select("chunk", "link", "pair", id_a).join(counts, "pair").join(F.broadcast(most), "id_a")
               .select(F.col("chunk").alias("asking"), "link", "count", (F.col("count") == F.col("most")).cast("int").alias("best")))
    documents = found.where("pairs IS NULL").drop("pairs", "holders")
    return documents.groupBy("chunk").cogroup(answers.groupBy("asking")).applyInArrow(
        _counted, f"{keys}, {RESULT}, n_best long, count_sum long")
