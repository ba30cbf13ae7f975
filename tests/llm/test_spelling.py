"""Spelling variants against a comparison of all pairs. Words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from callwise.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(words: list, least_length: int, least_count: int, factor: int) -> set[tuple]:
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= least_length and c >= least_count}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= factor * n[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def variants(spark, words: list, **settings) -> set[tuple]:
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    return {tuple(r) for r in spelling.spelling_variants(rows, **settings).collect()}


def made_up_words() -> list:
    """Words over few letters, so that many are near; runs of one letter, ties, nulls and letters beyond ASCII."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randint(3, 9))) for _ in range(400)]
    return [w for w in words for _ in range(rng.choice([1, 2, 3, 30]))] + [None, "", "aaaa", "aaaaa", "aaaa", "aaaaaa"]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    words = made_up_words()
    assert variants(spark, words, least_length=3, least_count=1, factor=10) == expected(words, 3, 1, 10)
    assert variants(spark, words, least_length=5, least_count=2, factor=2) == expected(words, 5, 2, 2)


def test_split_half_words_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 7)
    words = made_up_words()
    assert variants(spark, words, least_length=3, least_count=1, factor=10) == expected(words, 3, 1, 10)


def test_long_words_and_chains_of_forms(spark):
    long = "xy" * 4000
    words = ["chained"] * 1000 + ["chainer"] * 100 + ["chaines"[:6] + "rs"] * 10 + [long, long, long[:-1], long[1:]]
    rows = variants(spark, words, least_length=7, least_count=1, factor=10)
    assert rows == expected(words, 7, 1, 10)
    assert {r[2] for r in rows if r[0].startswith("chain")} == {"chained"}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Maßstab, ÜBERALL x×y1abcdefg ABCDEFG", "a"), (2, None, "b"), (3, "", "c"), (None, "Überall", "d")],
                                 "doc_id long, text string, word string")
    assert sorted(r.word for r in spelling.words_of(docs, 7).collect()) == ["abcdefg", "abcdefg", "maßstab", "Überall", "Überall"]
    assert spelling.spelling_variants(spelling.words_of(docs.limit(0), 7)).count() == 0
