"""Secrets in texts: fixed patterns, and random-looking strings by character Markov models.

The patterns find passwords and tokens that are assigned by name, access keys and long
hexadecimal strings. Other secrets are long strings whose characters follow each other at
random. Two first-order Markov models, one of random strings and one of ordinary identifiers,
words and numbers, are trained from labelled samples. A string is reported when the log-
likelihood ratio of the two says that chance made it, and so is a part of an ordinary string,
such as a key at the end of a path.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.llm.ordinary import ordinary_strings
from callwise.llm.tokens import row_slices

#: Kinds of spans in their order where starts are equal; the last is the Markov models' own.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 8, 16, 32
#: Characters of strings that the models judge, and the shortest of them.
CHARACTERS = (string.ascii_letters + string.digits + "+/_=-").encode()
LEAST_RANDOM = 20
SEPARATORS = (b"/", b"=", b"_", b"-", b"+")
#: Log-likelihood ratio from which a string counts as random: e^12 to 1.
LEAST_RATIO = 12.0

_CODE = np.full(256, -1, np.int64)
_CODE[list(CHARACTERS)] = np.arange(len(CHARACTERS))
_IS_CHARACTER = bytes(120 if b in CHARACTERS else 32 for b in range(256))
_IS_HEX = bytes(120 if b in b"0123456789abcdef" else 32 for b in range(256))


def _runs(text: bytes, classes: bytes, least: int) -> Iterator[tuple[int, int]]:
    """Longest runs of at least ``least`` bytes that ``classes`` maps to x."""
    marked, run = text.translate(classes), b"x" * least
    start = marked.find(run)
    while start >= 0:
        end = marked.find(b" ", start + least)
        end = len(marked) if end < 0 else end
        yield start, end
        start = marked.find(run, end)


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes of what the fixed patterns find, kinds by their place in ``KINDS``."""
    lowered, found = text.lower(), []
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(a, 2, b) for a, b in _runs(text, _IS_HEX, LEAST_HEX)]
    return sorted(found)


def other_strings(text: bytes, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long strings that no span in ``taken`` touches."""
    return [(a, b) for a, b in _runs(text, _IS_CHARACTER, LEAST_RANDOM)
            if not any(start < b and a < end for start, _, end in taken)]


def random_strings(count: int, seed: int = 5) -> list[bytes]:
    """Samples of the secrets to find: random strings over the alphabets that keys are written in."""
    rng = np.random.default_rng(seed)
    alphabets = [CHARACTERS[:62], CHARACTERS[:62], CHARACTERS[:62] + b"+/", CHARACTERS[:62] + b"-_",
                 CHARACTERS[26:62], CHARACTERS[:26] + CHARACTERS[52:62]]
    return [bytes(rng.choice(list(alphabets[i % len(alphabets)]), rng.integers(20, 64)).tolist()) for i in range(count)]


def transitions(strings: list[bytes]) -> np.ndarray:
    """How often each character follows each other one."""
    size = len(CHARACTERS)
    counts = np.zeros(size * size, np.int64)
    for s in strings:
        codes = _CODE[np.frombuffer(s, np.uint8)]
        counts += np.bincount(codes[:-1] * size + codes[1:], minlength=size * size)
    return counts.reshape(size, size)


class MarkovRatio:
    """Log-likelihood ratio of two character models: random strings over ordinary ones."""

    def __init__(self, random: np.ndarray, ordinary: np.ndarray):
        self.ratio = self._log_model(random) - self._log_model(ordinary)

    @staticmethod
    def _log_model(counts: np.ndarray) -> np.ndarray:
        """Log transition probabilities; each row leans on the overall character shares where it saw little."""
        overall = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
        return np.log((counts + 8 * overall) / (counts.sum(axis=1, keepdims=True) + 8))

    def score(self, text: bytes) -> float:
        return float(self._steps(text).sum())

    def _steps(self, text: bytes) -> np.ndarray:
        codes = _CODE[np.frombuffer(text, np.uint8)]
        return self.ratio[codes[:-1], codes[1:]]

    def random_parts(self, text: bytes) -> list[tuple[int, int]]:
        """(start, end) of what chance made in a long string: all of it, or parts that end at separators.

        A part needs a higher ratio than a whole string, by the number of parts that the string has.
        """
        total = np.concatenate([[0.0], np.cumsum(self._steps(text))])
        if total[-1] >= LEAST_RATIO:
            return [(0, len(text))]
        least = LEAST_RATIO + 2 * np.log(len(text))
        if (total - np.minimum.accumulate(total)).max() < least:
            return []
        peaks, low, high, sums = [], 0, 0, total.tolist()
        for i, value in enumerate([*sums, -np.inf]):  # the last value ends the last part
            if value <= sums[low] or value < sums[high] - least:
                if sums[high] - sums[low] >= least:
                    peaks.append((low, high + 1))
                low = high = min(i, len(sums) - 1)
            elif value > sums[high]:
                high = i
        parts: list[tuple[int, int]] = []
        for start, end in peaks:
            start = max(text.rfind(c, 0, start + 2) for c in SEPARATORS) + 1
            end = min((p for p in (text.find(c, end - 1) for c in SEPARATORS) if p >= 0), default=len(text))
            if parts and start <= parts[-1][1]:
                parts[-1] = (parts[-1][0], max(end, parts[-1][1]))
            else:
                parts.append((start, end))
        return [(a, b) for a, b in parts if b - a >= LEAST_RANDOM]


def fit(ordinary: DataFrame | None = None) -> MarkovRatio:
    """Train both models from labelled samples: random strings, and ordinary ones.

    ``ordinary`` (text) can add texts that are known to hold no secrets, such as a company's own
    names. It must not be the texts to scan: their secrets would be learned as ordinary. The
    long strings that no pattern finds in it are counted by Spark; only the sums, a number for
    each pair of characters, reach the driver.
    """
    size = len(CHARACTERS)
    known = transitions(ordinary_strings(20_000))
    if ordinary is not None:
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, size), np.int64)
            for batch in row_slices(batches):
                total += transitions([t[a:b] for t in batch.column("text").to_pylist() if t
                                      for a, b in other_strings(t, pattern_spans(t))])
            pairs = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total.ravel()[pairs])], names=["pair", "n"])

        texts = ordinary.select(F.col("text").cast("string").cast("binary").alias("text"))
        seen = (texts.mapInArrow(counted, "pair long, n long")
                .groupBy("pair").agg(F.sum("n").alias("n")).collect())  # at most one row for each pair of characters
        for r in seen:
            known[divmod(r["pair"], size)] += r["n"]
    return MarkovRatio(transitions(random_strings(20_000)), known)


def find_spans(text: bytes, model: MarkovRatio | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) in code points of all secrets in a UTF-8 text."""
    found = pattern_spans(text)
    if model is not None:
        found = sorted(found + [(a + start, 3, a + end) for a, b in other_strings(text, found)
                                for start, end in model.random_parts(text[a:b])])
    points, at = {}, (0, 0)
    for place in sorted({p for start, _, end in found for p in (start, end)}):
        at = (place, at[1] + len(text[at[0] : place].decode()))
        points[place] = at[1]
    return [(points[start], kind, points[end]) for start, kind, end in found]


def scan_documents(docs: DataFrame, model: MarkovRatio | None) -> DataFrame:
    """``docs`` with secrets, the spans (kind, start, end) found in text.

    Spans are in code points with the end exclusive, ordered by start and then by kind. All
    rows and other columns stay; a column named secrets is replaced. Null and empty texts have
    no spans. Without a model only the fixed patterns are used.
    """
    kept = docs.drop("secrets")
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*kept.schema.fields, T.StructField("secrets", T.ArrayType(span))])
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    at = kept.columns.index("text")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans((t or "").encode(), model)]
                     for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, shape)], names=schema.names)

    return kept.mapInArrow(scanned, schema)


def redact(docs: DataFrame, model: MarkovRatio | None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in text replaced by ``mask``; overlapping spans become one mask.

    All rows and columns stay. Null texts stay null.
    """
    names = docs.columns
    at = names.index("text")

    def masked(text: str | None) -> str | None:
        spans = find_spans(text.encode(), model) if text else []
        out, done = [], 0
        for start, _, end in spans:
            if start >= done:
                out += [text[done:start], mask]
            done = max(done, end)
        return "".join([*out, text[done:]]) if spans else text

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            texts = pa.array(map(masked, batch.column(at).to_pylist()), batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], names=names)

    return docs.mapInArrow(cleaned, docs.schema)
