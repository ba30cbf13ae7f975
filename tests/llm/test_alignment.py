"""Aligned tokens against a walk along both token lists, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from callwise.llm import alignment
from callwise.llm.tokens import byte_alphabet

TEXTS = ["The quick brown fox.", "The quick brown fox.", None, "", " ", "  two  spaces ", "a\n\nb \nc", "<|endoftext|> </s> <s>x",
         "Überraschung naïve 東京 🙂🙂 é  nbsp", "has ▁ mark", "ﬁ ①", "x" * 3000, "word " * 5000, "tab\tbed, 12345 'll don't"]


def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def token_lists(text: str | None) -> list[list[tuple[int, bytes]]]:
    """Both tokenizers' ids with their bytes; empty if an id list does not spell out the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = paths()
    a, b, alphabet = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second), byte_alphabet()
    a.encode_special_tokens = True
    text = text or ""
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    lists = [[(i, bytes(map(alphabet.get, a.id_to_token(i)))) for i in a.encode(f" {text}", add_special_tokens=False).ids],
             [(i, piece(i)) for i in b.encode(text)]]
    spelled = all(b"".join(t for _, t in tokens) == f" {text}".encode() for tokens in lists)
    return lists if text and spelled else [[], []]


def walked(text: str | None) -> tuple[str, list[tuple[int, int]]]:
    """The groups and links of a text, byte by byte."""
    lists = token_lists(text)
    owners = [[n for n, (_, t) in enumerate(tokens) for _ in t] for tokens in lists]
    links = sorted(set(zip(*owners)))
    groups, group = [], ([], [])
    for at in range(len(owners[0])):
        for side in (0, 1):
            if at == 0 or owners[side][at] != owners[side][at - 1]:
                group[side].append(lists[side][owners[side][at]][0])
        if at + 1 == len(owners[0]) or all(o[at] != o[at + 1] for o in owners):
            groups.append("|".join(",".join(map(str, ids)) for ids in group))
            group = ([], [])
    return ";".join(groups), [(lists[0][i][0], lists[1][j][0]) for i, j in links]


@pytest.mark.parametrize("chunk_bytes", [6_000_000, 40])
def test_alignment_equals_a_walk_along_the_texts(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    expected = [walked(t) for t in TEXTS]
    counts = Counter(pair for _, links in expected for pair in set(links))
    best = {a: max(c for (x, _), c in counts.items() if x == a) for a, _ in counts}
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, groups string, chunk int")
    rows = {r.doc_id: r for r in alignment.align_documents(docs, *paths()).collect()}
    assert set(rows) == set(range(len(TEXTS)))
    for i, (groups, links) in enumerate(expected):
        r = rows[i]
        assert r.groups == groups and r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert (r.n_a, r.n_b) == tuple(map(len, token_lists(TEXTS[i])))
        assert (r.n_groups, r.n_links) == (groups.count("|"), len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], "doc_id long, text string")
    rows = alignment.align_documents(docs, *paths(), with_groups=False).collect()
    assert sorted((r.doc_id, r.n_links, r.count_sum, r.groups) for r in rows if r.n_a) == [(None, 2, 4, None)] * 2
    assert alignment.align_documents(docs.limit(0), *paths()).count() == 0
