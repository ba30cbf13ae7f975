"""Every stage on null, empty, very long and repeated rows, and on columns named like an operator's own.

Texts, labels and credentials are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, row string, secrets string"
WORDS = ["river", "stone", "green", "walk", "house", "light", "paper", "cloud", "seven", "north", "table", "glass"]


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words)) + "."


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "a", None if t is None else len(t), "own", "own", "own") for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Input tables of 400 documents; every fourth one has a toxic sentence, and a label for it."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i) + (" You grobble." if i % 4 == 0 else "")) for i in range(400)]
    frame(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = frame(spark, [(None, None), (None, prose(901)), (900, ""), (7, prose(7))])
    kept = pipeline.drop_toxic(spark, docs.unionByName(odd), folder)
    assert kept.schema == docs.schema and {r.toxicity for r in kept.collect()} == {"own"}
    ids = sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect())
    assert ids == sorted([i for i in range(400) if i % 4] + [-1, -1, 900, 7])


def test_one_row_of_each_group_stays(spark, folder):
    rows = [(5, prose(1)), (5, prose(1)), (9, prose(1)),  # a repeated row and a copy
            (5, prose(2)), (3, prose(2)),  # an id used again for another text
            (None, prose(3)), (None, prose(3)), (None, prose(4)), (8, prose(4)),
            (20, None), (21, ""), (22, " "), (30, prose(5, 200_000))]
    docs = frame(spark, rows).repartition(5)
    kept = pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns and {r.row for r in kept.collect()} == {"own"}
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(
        [(5, prose(1)), (3, prose(2)), (None, prose(3)), (8, prose(4)), (20, None), (30, prose(5, 200_000))], key=repr)


def test_secrets_are_masked_and_lengths_follow(spark, folder):
    rows = [(1, "password = hunter2hunter2 and more"), (1, "password = hunter2hunter2 and more"), (2, prose(1)), (None, None), (3, "")]
    docs = frame(spark, rows)
    masked = pipeline.mask_secrets(spark, docs, folder)
    assert masked.schema.names == docs.schema.names
    assert sorted(((r.doc_id, r.text, r.n_chars) for r in masked.collect()), key=repr) == sorted(
        [(1, "[secret] and more", 17)] * 2 + [(2, prose(1), len(prose(1))), (None, None, None), (3, "", 0)], key=repr)


def test_the_stages_in_turn(spark, folder):
    packed = pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {i for i in range(400) if i % 4}
    tokenizer, ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), {}
    for r in packed.orderBy("doc_id", "start").collect():
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert {i: tokenizer.decode(own[:-1]) for i, own in ids.items()} == {i: prose(i) for i in range(400) if i % 4}


def test_stages_take_empty_tables(spark, folder):
    for name, stage in pipeline.STAGES:
        assert stage(spark, frame(spark, []), folder).count() == 0, name
