"""Finds under which licences a text says that it may be used.

One Aho-Corasick automaton looks for notice phrases, word by word, so punctuation and line
breaks inside a phrase don't matter. Another looks for identifier tags, such as
``SPDX-License-Identifier:``. The licence expression behind a tag ("MIT OR GPL-2.0-only WITH
Classpath-exception-2.0") goes through a shunting-yard parser, which works out how freely the
text may be used: the freest choice of an ``or``, the strictest part of an ``and``.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from callwise.llm.tokens import row_slices

#: Licence families, by how freely they let a text be used: 1 with attribution at most, 0.75 if
#: changes to it stay under the licence, 0.5 if works built on it do, 0.25 not for every purpose.
FREEDOM = {
    "0bsd": 1.0, "apache": 1.0, "bsd": 1.0, "bsl": 1.0, "cc-by": 1.0, "cc0": 1.0, "isc": 1.0, "mit": 1.0,
    "unlicense": 1.0, "zlib": 1.0, "epl": 0.75, "lgpl": 0.75, "mpl": 0.75, "agpl": 0.5, "cc-by-sa": 0.5,
    "gfdl": 0.5, "gpl": 0.5, "cc-by-nc": 0.25, "cc-by-nd": 0.25,
}
#: What an exception leaves of a licence that binds works built on the text.
WITH_EXCEPTION = 0.75

#: Phrases that name a licence, and their licence family.
NAMES = {
    "gnu general public license": "gpl", "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl", "gnu free documentation license": "gfdl",
    "apache license": "apache", "mit license": "mit", "bsd license": "bsd", "isc license": "isc",
    "zlib license": "zlib", "boost software license": "bsl", "mozilla public license": "mpl",
    "eclipse public license": "epl", "cc0": "cc0", "cc by": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd", "creative commons attribution": "cc-by",
}
#: Phrases from licence texts themselves.
TERMS = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAGS = ("spdx-license-identifier:", "license:", "licence:", "license =", '"license":')
#: How surely a find of each kind is a licence statement.
CERTAINTY = {"name": 0.6, "terms": 0.9, "tag": 0.95}

_PART = re.compile(r"[ \t\"']*([()]|[a-z0-9][a-z0-9.+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}
#: Everything but digits, small letters and bytes of characters beyond ASCII becomes a space.
_SPACED = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def family(identifier: str) -> str | None:
    """The licence family of a lower-case identifier such as gpl-2.0-or-later."""
    fitting = [f for f in FREEDOM if identifier == f or identifier.startswith(f"{f}-")]
    return max(fitting, key=len, default=None)


def expression_parts(text: str, at: int) -> list[str]:
    """The longest well-formed licence expression at position ``at`` of a lower-case text, as its parts.

    Empty if there is none. Only known licences count, except after ``with``.
    """
    parts, whole, depth, operand = [], 0, 0, True
    while found := _PART.match(text, at):
        part, at = found[1], found.end()
        part = part.rstrip(".") if len(part) > 1 else part
        if operand:
            if part == "(":
                depth += 1
            elif part not in (")", *_BINDS) and (family(part) or parts[-1:] == ["with"]):
                operand = False
            else:
                break
        elif part == ")" and depth:
            depth -= 1
        elif part in _BINDS:
            operand = True
        else:
            break
        parts.append(part)
        if not operand and not depth:
            whole = len(parts)
    return parts[:whole]


def evaluate(parts: list[str]) -> float:
    """How freely a well-formed licence expression lets a text be used, from 0 to 1."""
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": max(left, WITH_EXCEPTION)}[operator])

    for part in parts:
        if part == "(":
            waiting.append(part)
        elif part == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif part in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[part]:
                apply()
            waiting.append(part)
        else:
            values.append(FREEDOM.get(family(part), 0.0))
    while waiting:
        apply()
    return values[0]


@functools.cache
def _automaton(phrases: tuple[str, ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    return automaton


def find_statements(text: str) -> tuple[int, list[dict]]:
    """The number of words of ``text``, and its licence statements in order.

    A word is a run of digits, letters a-z in either case, and characters beyond ASCII. A
    statement has its kind (name, terms or tag), the phrase or expression, its licence
    families, its freedom, and the number of its first word, from 0.
    """
    lowered = text.encode(errors="replace").lower()  # of bytes, only A-Z change
    words = lowered.translate(_SPACED).split()
    spaced, plain = f" {b' '.join(words).decode('latin-1')} ", lowered.decode("latin-1")
    found, at, word = [], 0, 0
    phrases = tuple(f" {p} " for p in (*NAMES, *TERMS))
    for start, phrase in sorted((end + 1 - len(p), p) for end, p in _automaton(phrases).iter(spaced)):
        word, at, phrase = word + spaced.count(" ", at, start), start, phrase.strip()
        label = NAMES.get(phrase) or TERMS[phrase]
        found.append({"kind": "name" if phrase in NAMES else "terms", "phrase": phrase, "labels": [label],
                      "freedom": FREEDOM[label], "word": word})
    seen = set()
    for end, _ in _automaton(TAGS).iter(plain):
        parts = expression_parts(plain, end + 1)
        if parts and end not in seen:  # one tag may end another
            seen.add(end)
            labels = {family(p) for before, p in zip(["", *parts], parts) if before != "with" and p not in ("(", ")", *_BINDS)}
            found.append({"kind": "tag", "phrase": " ".join(parts), "labels": sorted(labels), "freedom": evaluate(parts),
                          "word": len(lowered[: end + 1].translate(_SPACED).split())})
    return len(words), sorted(found, key=lambda s: (s["word"], s["phrase"]))


def certainty(statements: list[dict]) -> float:
    """How surely a text carries a licence: 0 without statements, nearing 1 with each different one."""
    doubt = 1.0
    for kind, _ in sorted({(s["kind"], s["phrase"]) for s in statements}):
        doubt *= 1 - CERTAINTY[kind]
    return 1 - doubt


STATEMENT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("phrase", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())), T.StructField("freedom", T.DoubleType()),
    T.StructField("word", T.LongType())])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("statements", T.ArrayType(STATEMENT)),
    T.StructField("certainty", T.DoubleType()), T.StructField("freedom", T.DoubleType())])


def scan_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``licences``: n_words, all licence statements, their certainty and freedom.

    Statements are those of :func:`find_statements`. ``freedom`` is that of the strictest one,
    null if there is none. All rows and other columns stay; a column named licences is replaced.
    Null and empty texts have no words and no statements. Whole texts are read, however long.
    """
    kept = docs.drop("licences")
    schema = T.StructType([*kept.schema.fields, T.StructField("licences", FOUND)])
    statement = pa.struct([("kind", pa.string()), ("phrase", pa.string()), ("labels", pa.list_(pa.string())),
                           ("freedom", pa.float64()), ("word", pa.int64())])
    shape = pa.struct([("n_words", pa.int64()), ("statements", pa.list_(statement)), ("certainty", pa.float64()),
                       ("freedom", pa.float64())])
    at = kept.columns.index("text")

    def found(text: str | None) -> dict:
        n_words, statements = find_statements(text or "")
        return {"n_words": n_words, "statements": statements, "certainty": certainty(statements),
                "freedom": min((s["freedom"] for s in statements), default=None)}

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            column = pa.array([found(t) for t in batch.column(at).to_pylist()], shape)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=schema.names)

    return kept.mapInArrow(scanned, schema)
