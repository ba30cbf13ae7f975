"""Licence statements in made-up texts, against a plain search word by word."""

from __future__ import annotations

import random
import re

import pytest

from callwise.llm import license_scan as scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("expression, freedom", [
    ("mit", 1.0), ("gpl-3.0-only", 0.5), ("mit or gpl-2.0-only", 1.0), ("mit and gpl-2.0-only", 0.5),
    ("gpl-2.0-only with classpath-exception-2.0", 0.75), ("gpl-2.0-only with classpath-exception-2.0 and cc-by-nc-4.0", 0.25),
    ("mit or mpl-2.0 and cc-by-nc-4.0", 1.0), ("( mit or mpl-2.0 ) and cc-by-nc-4.0", 0.25),
    ("( ( gpl-3.0-only ) or lgpl-3.0-only )", 0.75),
])
def test_expressions(expression, freedom):
    parts = scan.expression_parts(f' "{expression}" and more', 0)
    assert " ".join(parts) == expression and scan.evaluate(parts) == freedom


@pytest.mark.parametrize("text", ["see file", "( mit or", "or mit", ") mit", ""])
def test_what_is_no_expression(text):
    assert scan.expression_parts(text, 0) == []


def test_an_expression_ends_where_it_stops_making_sense():
    assert scan.expression_parts("mit or see file", 0) == ["mit"]
    assert scan.expression_parts("apache-2.0.\nnext line", 0) == ["apache-2.0"]


def test_phrases_against_a_search_of_all_places():
    rng = random.Random(2)
    parts = ["CC", "by", "nc", "MIT", "License", "apache", "GNU general public license", "é", "x9", "²"]
    for _ in range(200):
        text = "".join(p + rng.choice([" ", "\n", "-", " ({", ""]) for p in rng.choices(parts, k=30))
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
        places = {(i, p) for i in range(len(words)) for p in scan.NAMES if words[i : i + len(p.split())] == p.split()}
        n_words, found = scan.find_statements(text)
        assert n_words == len(words) and {(s["word"], s["phrase"]) for s in found if s["kind"] == "name"} == places


def test_documents_keep_their_rows_and_columns(spark):
    texts = [None, "", "no licence here", "SPDX-License-Identifier: MIT OR GPL-3.0-only\n" * 2, "word " * 200_000 + "MIT License"]
    docs = spark.createDataFrame([(i % 4, t, "old", 7.0) for i, t in enumerate(texts)],
                                 "doc_id int, text string, licences string, freedom double")
    rows = scan.scan_documents(docs).collect()
    assert [(r.doc_id, r.text, r.freedom) for r in rows] == [(i % 4, t, 7.0) for i, t in enumerate(texts)]
    found = [r.licences for r in rows]
    assert [(f.n_words, len(f.statements), f.freedom) for f in found] == [
        (0, 0, None), (0, 0, None), (3, 0, None), (18, 2, 1.0), (200_002, 1, 1.0)]
    assert found[4].statements[0].word == 200_000
    assert [round(f.certainty, 2) for f in found] == [0, 0, 0, 0.95, 0.6]
    assert scan.scan_documents(docs.limit(0)).count() == 0
