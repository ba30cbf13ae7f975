"""BPE encoding and decoding as streaming transducers with bounded memory.

Encoding normally needs a whole word, because a merge far to the right can decide how the
letters here combine. How far that reaches is a property of the merge list: a merge yields
only to an earlier merge that takes away its right part, which in turn yields only to a still
earlier one. ``sufficient_lookahead`` measures the longest such chain. Once that many bytes
behind a token are known, the token is final and is emitted, so a word of any length passes
through a buffer of fixed size. Decoding feeds token bytes to a UTF-8 state machine that
emits characters as they complete.
"""

from __future__ import annotations

import codecs
import functools
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from callwise.llm.tokens import LONGEST_STORED, PieceEncoder, byte_alphabet, row_slices

NO_MERGE = 1 << 60
#: Distinct pieces of text, and words within them, that a worker process keeps with their ids.
STORED_PIECES, STORED_WORDS = 400_000, 30_000
#: Texts handled at once; their distinct pieces are in memory together.
SLICE_ROWS = 300


def sufficient_lookahead(merges: list[tuple[int, int, int]], length: dict[int, int]) -> int:
    """Bytes behind a token after which it cannot change any more.

    ``merges`` holds (left, right, merged) token ids in order of priority and ``length`` each
    token's bytes. A merge waits for its right part and for every earlier merge that could
    claim that part, or a part ending with it, as its own left part.
    """
    endings: dict[int, tuple[int, ...]] = {}  # tokens that end where a token ends, itself first
    reach: dict[int, int] = {}  # most bytes needed by the merges so far that take a token as left part
    longest = 0
    for left, right, merged in merges:
        tails = endings.setdefault(right, (right,))
        need = length[right] + max(reach.get(t, 0) for t in tails)
        reach[left] = max(reach.get(left, 0), need)
        endings[merged] = tuple(dict.fromkeys((merged, *endings.get(merged, ()), *tails)))
        longest = max(longest, need)
    return longest


class BpeRules:
    """A tokenizer file with lower-casing, white-space-dropping BPE and word-end tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed":
            raise ValueError(f"{path} normalises or splits texts in a way that these transducers do not follow")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.word = regex.compile(split["pattern"]["Regex"])
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        end = model["end_of_word_suffix"] or ""
        characters = {b: c for c, b in byte_alphabet().items()}
        self.inner = [self.vocabulary[characters[b]] for b in range(256)]
        self.final = [self.vocabulary[characters[b] + end] for b in range(256)]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = [(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in pairs]
        self.rank = {(a, b): i for i, (a, b, _) in enumerate(self.merges)}
        self.length = {i: len(t.removesuffix(end) if end else t) for t, i in self.vocabulary.items()}
        self.lookahead = sufficient_lookahead(self.merges, self.length)

    def words(self, text: str) -> Iterator[str]:
        """The words of a text without special tokens, in lower case.

        Beyond ASCII, what is a letter and what its small form is differ between versions of
        Unicode, so there the file's own steps decide.
        """
        if text.isascii():
            return (m[0] for m in self.word.finditer(text.lower()))
        text = self.normalizer.normalize_str(text)
        return (text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text))

    def merge(self, ids: list[int]) -> list[int]:
        """Applies the merges to ``ids``, the earliest in the list first, from left to right."""
        rank = self.rank.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            ids[i : i + 2] = [self.merges[best][2]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NO_MERGE)
        return ids


class WordTransducer:
    """Encodes one word whose bytes arrive in parts; memory does not grow with the word."""

    def __init__(self, rules: BpeRules):
        self.rules = rules
        self.kept = b""
        self.window = 2 * rules.lookahead + 1

    def feed(self, data: bytes) -> Iterator[int]:
        """Takes more of the word and yields the tokens that are final."""
        for start in range(0, len(data), self.window):
            self.kept += data[start : start + self.window]
            if len(self.kept) > self.window:
                yield from self._settled()

    def _settled(self) -> Iterator[int]:
        final = len(self.kept) - self.rules.lookahead - 1  # the last byte may yet end the word
        done = 0
        for token in self.rules.merge([self.rules.inner[b] for b in self.kept]):
            if done + self.rules.length[token] > final:
                break
            done += self.rules.length[token]
            yield token
        self.kept = self.kept[done:]

    def finish(self) -> list[int]:
        """The tokens of the rest, once the word has ended."""
        rest, self.kept = self.kept, b""
        return self.rules.merge([*(self.rules.inner[b] for b in rest[:-1]), self.rules.final[rest[-1]]]) if rest else []

    def encode(self, data: bytes) -> Iterator[int]:
        """The tokens of a whole word, each as soon as it is final."""
        yield from self.feed(data)
        yield from self.finish()


class TextTransducer:
    """Encodes texts word by word, with a bounded store of short words."""

    def __init__(self, rules: BpeRules, stored: int = STORED_WORDS):
        self.rules = rules
        self.stored = stored
        self.words: dict[str, list[int]] = {}

    def encode_word(self, word: str) -> Iterable[int]:
        ids = self.words.get(word)
        if ids is None:
            emitted = WordTransducer(self.rules).encode(word.encode())
            if len(word) > LONGEST_STORED:
                return emitted
            ids = list(emitted)
            if len(self.words) >= self.stored:
                self.words.clear()
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> Iterator[int]:
        rules = self.rules
        for part in rules.special.split(text) if rules.special else [text]:
            if part in rules.specials:
                yield rules.specials[part]
                continue
            for word in rules.words(part):
                yield from self.encode_word(word)


class TokenDecoder:
    """Turns token ids into text as they arrive.

    The file names no decoder, so a token's text is its entry in the vocabulary, and tokens
    are parted by single spaces.
    """

    def __init__(self, rules: BpeRules):
        tokens = {i: t.encode() for t, i in (rules.vocabulary | rules.specials).items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.reset()

    def reset(self) -> None:
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, ids: Iterable[int]) -> str:
        data = b" ".join(map(self.tokens.__getitem__, ids))
        if data and self.begun:
            data = b" " + data
        self.begun = self.begun or bool(data)
        return self.state.decode(data)

    def finish(self) -> str:
        rest = self.state.decode(b"", final=True)
        self.reset()
        return rest


@functools.lru_cache(maxsize=2)
def _rules(path: str) -> BpeRules:
    return BpeRules(path)


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    """Words met before come from a bounded store; new ones go through the transducer."""
    transducer = TextTransducer(_rules(path))
    return PieceEncoder(lambda pieces: [list(transducer.encode(p)) for p in pieces], list(transducer.rules.specials),
                        STORED_PIECES)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The ids of every text of ``docs`` (doc_id, text), as little-endian unsigned 32-bit binary ``ids``.

    Row for row: null or repeated doc_ids stay, and null or empty texts give no ids. Other
    columns are left out.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in row_slices(batches, SLICE_ROWS):
            encoded = encoder.encode(batch.column("text"))
            ids = [encoded.text(i).astype("<u4").tobytes() for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids as ``encode_texts`` gives them) with the decoded ``text``; null ids give an empty text."""
    schema = T.StructType([encoded.schema["doc_id"], encoded.schema["ids"], T.StructField("text", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TokenDecoder(_rules(tokenizer_path))
        for batch in row_slices(batches, SLICE_ROWS):
            texts = []
            for ids in batch.column("ids").to_pylist():
                numbers = memoryview(ids or b"").cast("I")
                parts = [decoder.feed(numbers[i : i + 65536]) for i in range(0, len(numbers), 65536)]
                texts.append("".join([*parts, decoder.finish()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)
