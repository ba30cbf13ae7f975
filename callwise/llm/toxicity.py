"""Toxic documents and the sentences at fault, learned from labels on whole documents.

Multiple-instance learning: a document is a bag of sentences, and it is toxic if at least one of
them is. A sentence's score is a logistic function of its words; noisy-or combines the scores
into the document's. Fitting that combination to document labels alone makes the sentences
that explain them stand out, so the same scores locate the offending ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.llm.stored import stored
from callwise.llm.tokens import row_slices

#: Labelled documents that the model is fitted on at most; scoring covers every document.
TRAINING_DOCUMENTS = 30_000
#: Word features kept, by how much they tell about the label.
FEATURES = 3000
#: Training documents that must hold a feature.
LEAST_DOCUMENTS = 5
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
STEMS = (3, 4, 5, 6)
#: Distinct words kept per task with their weights.
STORED_WORDS = 500_000


def features(word: str) -> list[str]:
    """A lower-case word and its beginnings, which stand for inflected forms."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


class WordWeights(dict):
    """The sum of each word's feature weights, None for a word without known features; worked out when first asked."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float | None:
        if len(self) >= STORED_WORDS:
            self.clear()
        known = [self.weights[f] for f in features(word) if f in self.weights]
        self[word] = value = sum(known) if known else None
        return value


@dataclass
class ToxicityModel:
    """Weights of the word features, the sentences' bias, and the rate of toxic documents without evidence."""

    weights: dict[str, float]
    bias: float
    leak: float

    def __post_init__(self) -> None:
        self.words = WordWeights(self.weights)

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, score) of the sentences with evidence for or against."""
        found, weights = [], self.words
        for sentence in SENTENCE.finditer(text):
            known = [w for word in set(WORD.findall(sentence[0].lower())) if (w := weights[word]) is not None]
            if known:
                found.append((*sentence.span(), float(1 / (1 + np.exp(-np.clip(self.bias + sum(known), -30, 30))))))
        return found

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        """Noisy-or: the chance that some sentence, or something the model cannot see, is toxic."""
        clean = 1 - self.leak
        for *_, p in sentences:
            clean *= 1 - p
        return 1 - clean


def fit_noisy_or(labels: np.ndarray, documents: np.ndarray, sentences: np.ndarray, found: np.ndarray, size: int,
                 rounds: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, float, float]:
    """Feature weights, bias and leak with the highest likelihood of the document labels.

    ``documents`` has each sentence's document; ``sentences`` and ``found`` list which feature
    occurs in which sentence. Full-batch gradient ascent with adaptive steps.
    """
    theta = np.zeros(size + 2)  # weights, bias, and the leak's log-odds
    theta[size], theta[size + 1] = -2.0, -4.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    for step in range(1, rounds + 1):
        score = np.clip(theta[size] + np.bincount(sentences, theta[found], len(documents)), -30, 30)
        clean = -np.logaddexp(0, theta[-1]) - np.bincount(documents, np.logaddexp(0, score), len(labels))
        chance = np.exp(np.minimum(clean, -1e-9))
        pull = np.where(labels == 1, chance / (1 - chance), -1.0) / len(labels)
        by_sentence = pull[documents] * sigmoid(score)
        slope = np.concatenate([np.bincount(found, by_sentence[sentences], size) - decay * theta[:size],
                                [by_sentence.sum(), (pull * sigmoid(theta[-1])).sum()]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:size], float(theta[size]), float(sigmoid(theta[-1]))


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the model on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) covers.

    At most ``most`` labelled documents are used, chosen by a hash of their id. Labels that are
    null or have no document are left out. Without any document of either class, every text
    scores the rate seen, or 0.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    sample = stored(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
                    .join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")  # at most ``most`` small rows
    seen = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = seen.get(1, 0), seen.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, 0.0, toxic / max(1, toxic + clean))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def emptied() -> pa.RecordBatch:
            keys = list(held)
            batch = pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in keys], pa.string()), pa.array([t for _, t in keys], pa.int32()),
                 pa.array([held[k] for k in keys], pa.int64())], names=["feature", "toxic", "n"])
            held.clear()
            return batch

        for batch in row_slices(batches, 200):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                held.update((f, label) for f in {f for w in set(WORD.findall(text.lower())) for f in features(w)})
            if len(held) > STORED_WORDS:
                yield emptied()
        yield emptied()

    n = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    counts = (sample.mapInArrow(counted, "feature string, toxic int, n long").groupBy("feature")
              .agg(n(1).alias("t"), n(0).alias("c")).where(F.col("t") + F.col("c") >= LEAST_DOCUMENTS))
    rate = (F.col("t") + F.col("c")) / (toxic + clean)
    told = F.col("t") * F.log((F.col("t") + 0.1) / (toxic * rate)) + F.col("c") * F.log((F.col("c") + 0.1) / (clean * rate))
    names = [r["feature"] for r in counts.orderBy(told.desc(), "feature").limit(FEATURES).select("feature").collect()]
    number = {f: i for i, f in enumerate(names)}

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                bags = ({number[f] for w in set(WORD.findall(s.lower())) for f in features(w) if f in number}
                        for s in SENTENCE.findall(text))
                rows.append([list(bag) for bag in bags if bag])
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(rows, pa.list_(pa.list_(pa.int32())))], names=["toxic", "sentences"])

    bags = sample.mapInArrow(evidence, "toxic int, sentences array<array<int>>").toArrow()
    per_document = bags["sentences"].combine_chunks()
    per_sentence = per_document.flatten()
    widths = lambda lists: np.diff(lists.offsets.to_numpy())
    weights, bias, leak = fit_noisy_or(
        bags["toxic"].to_numpy(), np.repeat(np.arange(len(per_document)), widths(per_document)),
        np.repeat(np.arange(len(per_sentence)), widths(per_sentence)), per_sentence.flatten().to_numpy(), len(names))
    return ToxicityModel(dict(zip(names, weights.tolist())), bias, leak)


def score_documents(docs: DataFrame, model: ToxicityModel, least_sentence: float = 0.5) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and offending, the (start, end, score) of sentences at fault.

    All rows and columns of ``docs`` stay; a column of ``docs`` with one of the new names is
    replaced. Null and empty texts get the score of a text without evidence. Starts and ends
    count code points.
    """
    kept = docs.drop("toxicity", "offending")
    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                      T.StructField("score", T.DoubleType())]))
    schema = T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("offending", spans)])
    shape = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    at = kept.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            found = [model.sentences(t or "") for t in batch.column(at).to_pylist()]
            worst = [[dict(zip(("start", "end", "score"), s)) for s in x if s[2] >= least_sentence] for x in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(map(model.score, found), pa.float64()), pa.array(worst, shape)],
                names=schema.names)

    return kept.mapInArrow(scored, schema)
