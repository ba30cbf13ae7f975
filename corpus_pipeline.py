"""From raw documents to training sequences.

Each stage takes all that the one before it kept, and its result is written before the next
begins, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm import jobs, secret_scan, simhash
from callwise.llm.stored import stored
from callwise.sources.tables import table_path


def _plain_names(docs: DataFrame) -> DataFrame:
    """``docs`` with its other columns renamed, so that none clashes with what an operator adds."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; null and empty texts stay."""
    named = _plain_names(docs)
    kept = jobs.with_toxicity(spark, named, sf_dir).where("toxicity < 0.5")
    return kept.select(named.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts, that with the smallest doc_id.

    Exactly one row of a group stays, also where a doc_id repeats or is null; null ids come
    last. Null, empty and blank texts are one group.
    """
    named = _plain_names(docs)
    # Rows are numbered once and written: a scan can be cut otherwise when executors change.
    rows = stored(named.withColumn("row", F.monotonically_increasing_id()), "numbered")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = simhash.near_duplicates(rows.select(place.alias("doc_id"), "text"), shingle_words=3, most_bits=3)
    first = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(first, "row", "left_semi").select(named.columns).toDF(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret and n_chars to match; null texts keep theirs."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return secret_scan.redact(docs, secret_scan.fit()).withColumn("n_chars", F.coalesce(length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences, with their token ids."""
    return jobs.packed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
