"""Whole texts to token ids by a `tokenizers` file.

The ids are those the tokenizer gives for each whole text without added special tokens.
Two shortcuts make that affordable for a corpus:

* A corpus repeats most of its words. For tokenizers that drop white space, each batch is
  cut at spaces and only pieces that a bounded store does not hold yet are encoded.
* Byte-level files are run by `tiktoken`, built from the file's own vocabulary.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces kept per worker process, at about 200 bytes each.
STORED_PIECES = 700_000
#: Longer pieces are encoded each time, so the store's memory stays bounded.
LONGEST_STORED = 64
#: Published split pattern of byte-level BPE vocabularies of this kind.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with a run this long without a cut go to `tokenizers`, whose merging stays fast on them.
LONG_RUN = r"[^ \n]{250}|[ \n\t\r]{250}"


@dataclass(frozen=True)
class EncodedBatch:
    """Ids of consecutive texts: text i has ids[bounds[i]:bounds[i + 1]]."""

    ids: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> np.ndarray:
        return self.ids[self.bounds[i] : self.bounds[i + 1]]


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for their own byte; the other bytes, in order, take
    the characters from code point 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows`` rows, which bounds a task's memory for long texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _concatenated(parts: list) -> EncodedBatch:
    bounds = np.cumsum([0, *map(len, parts)])
    ids = np.concatenate([np.asarray(p, np.uint32) for p in parts]) if parts else np.empty(0, np.uint32)
    return EncodedBatch(ids.astype(np.uint32, copy=False), bounds)


class WholeTextEncoder:
    """Any tokenizer file, each text encoded in one call."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Ids of every text; a null text counts as empty."""
        return _concatenated(self.encode_list(pc.fill_null(texts, "").to_pylist()))

    def encode_list(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class ByteLevelEncoder(WholeTextEncoder):
    """Byte-level BPE files: `tiktoken` over the file's vocabulary."""

    def __init__(self, tokenizer, spec: dict):
        import tiktoken

        super().__init__(tokenizer)
        alphabet = byte_alphabet()
        self.fast = tiktoken.Encoding(
            "file", pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks={bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()},
            special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]},
        )

    @staticmethod
    def fits(spec: dict) -> bool:
        """Whether ids rise with merge rank, which is how `tiktoken` orders merges."""
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec.get("normalizer"):
            return False
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        return before.get("use_regex", True) and merged == sorted(merged)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        texts = pc.fill_null(texts, "")
        slow = pc.match_substring_regex(texts, LONG_RUN).to_pylist()
        return _concatenated([
            self.tokenizer.encode(text, add_special_tokens=False).ids if long
            else self.fast.encode_to_numpy(text, allowed_special="all")
            for text, long in zip(texts.to_pylist(), slow)
        ])


class WordEncoder(WholeTextEncoder):
    """Lists of short pieces, for files that split off runs of letters and write them as bytes.

    A piece that is one lower-case word passes normalising and splitting unchanged, so the
    BPE model gets it directly.
    """

    def __init__(self, tokenizer):
        super().__init__(tokenizer)
        self.model = tokenizer.model
        self.characters = {b: c for c, b in byte_alphabet().items()}

    def encode_list(self, texts: list[str]) -> list[list[int]]:
        ids: list = [None] * len(texts)
        others = []
        for i, text in enumerate(texts):
            if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                word = text if text.isascii() else "".join(map(self.characters.__getitem__, text.encode()))
                ids[i] = [t.id for t in self.model.tokenize(word)]
            else:
                others.append(i)
        for i, found in zip(others, super().encode_list([texts[i] for i in others])):
            ids[i] = found
        return ids


class PieceStore:
    """Ids of texts that are given as lists of pieces, each distinct piece encoded once and kept.

    ``encode_pieces`` gives the ids of each of a list of pieces.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list], stored: int = STORED_PIECES):
        self.encode_pieces = encode_pieces
        self.stored = stored
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)
        self.used = 0

    def _add(self, pieces: list[str]) -> np.ndarray:
        """Encodes pieces and appends them to the arrays; returns their slots."""
        encoded = _concatenated(self.encode_pieces(pieces))
        end = self.used + len(encoded.ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(max(end, 2 * self.used) - self.used, np.uint32)])
        self.ids[self.used : end] = encoded.ids
        first = len(self.starts)
        self.starts = np.concatenate([self.starts, self.used + encoded.bounds[:-1]])
        self.lengths = np.concatenate([self.lengths, np.diff(encoded.bounds)])
        self.used = end
        return np.arange(first, first + len(pieces))

    def encode_split(self, pieces: pa.ListArray) -> EncodedBatch:
        """Ids of every text, given as the list of its pieces."""
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.starts) + len(distinct) > self.stored or self.used > 16 * self.stored:
            self._clear()
        slots = np.fromiter((self.slots.get(p, -1) for p in distinct), np.int64, len(distinct))
        new = np.flatnonzero(slots < 0)
        if len(new):
            fresh = [distinct[i] for i in new]
            slots[new] = self._add(fresh)
            self.slots.update((p, s) for p, s in zip(fresh, slots[new].tolist()) if len(p) <= LONGEST_STORED)
        slots = slots[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat(self.starts[slots] - ends[:-1], lengths)
        take += np.arange(len(take))
        counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
        return EncodedBatch(self.ids[take], ends[np.concatenate([[0], np.cumsum(counts)])])


class PieceEncoder(PieceStore):
    """Tokenizers that drop white space and case: texts are cut where no token crosses.

    Those places are white space, and a full stop or comma that ends a word. ``specials`` are
    strings with an id of their own.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list], specials: list[str], stored: int = STORED_PIECES):
        super().__init__(encode_pieces, stored)
        # a mark may join a small letter but not its capital, and lowering may make up a special string
        self.keeps_case = "|".join([r"[\x{300}-\x{36f}]", *map(re.escape, specials)])

    @staticmethod
    def fits(tokenizer) -> bool:
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        return (not ids(" \n ") and ids("aB Cd\nab.") == ids("ab") + ids("cd") + ids("ab") + ids(".")
                and ids("ab, cd") == ids("ab") + ids(",") + ids("cd"))

    def encode(self, texts: pa.Array) -> EncodedBatch:
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        lowered = pc.ascii_lower(texts)
        if not pc.any(pc.match_substring_regex(lowered, self.keeps_case)).as_py():
            texts = lowered
        return self.encode_split(pc.split_pattern(pc.replace_substring_regex(texts, r"([A-Za-z])([.,])( |$)", r"\1 \2\3"), " "))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WholeTextEncoder | PieceEncoder:
    """The fitting encoder for a tokenizer file, kept per worker process between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if ByteLevelEncoder.fits(spec):
        return ByteLevelEncoder(tokenizer, spec)
    steps = [step["type"] for step in (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])]
    whole = (WordEncoder if steps == ["Split", "ByteLevel"] else WholeTextEncoder)(tokenizer)
    if not PieceEncoder.fits(tokenizer):
        return whole
    return PieceEncoder(whole.encode_list, [t["content"] for t in spec["added_tokens"]])
