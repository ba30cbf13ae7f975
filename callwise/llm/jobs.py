"""The corpus jobs over a folder of input tables, each with the settings used in production.

The folder holds Parquet datasets: documents (doc_id, text, lang, source, n_chars), labels
(doc_id, toxic), embeddings (vec_id, embedding) and pages (page_id, url). Tokenizer files are
found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm import (
    alignment, bpe_stream, id_blocks, license_scan, nearest, packing, secret_scan, simhash, toxicity, url_filter, vector_duplicates,
)
from callwise.llm.stored import new_folder
from callwise.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_VOCABULARY, WORD_END = 49_408, 2
SEQUENCE_TOKENS = 1024
NEAREST = 5
#: One vector in this many is a query.
QUERY_STEP = 50
#: Labels of one document in this many are kept back to judge the model.
HOLDOUT = 5
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents as pieces of training sequences of 1024 ids; see ``packing.pack_documents``."""
    return packing.pack_documents(docs, _tokenizer(BYTE_TOKENIZER), SEQUENCE_TOKENS, end_id=0, with_ids=with_ids)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences, with its ids' checksum."""
    return packed(_read(spark, data_dir, "documents"), with_ids=False)


def packed_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' ids in bit-packed form, and reports each document as read back from the files."""
    path = new_folder(spark, "ids")
    id_blocks.write_ids(_read(spark, data_dir, "documents"), _tokenizer(WORD_TOKENIZER), WORD_VOCABULARY, WORD_END, path)
    return id_blocks.read_documents(spark, path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one, among all."""
    vectors = _read(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEAREST)


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits or fewer."""
    return simhash.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=3, most_bits=3)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked at a cosine of 0.95 or more."""
    return vector_duplicates.near_duplicates(_read(spark, data_dir, "embeddings"), least_cosine=0.95)


def held_out() -> F.Column:
    """Whether a document's label is kept back from training."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT == 0


def with_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` scored by a model of the labelled documents among them."""
    model = toxicity.fit(docs, _read(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score_documents(docs, model)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and how many of its sentences are at fault."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return with_toxicity(spark, docs, data_dir).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("offending").alias("offending_sentences"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_read(spark, data_dir, "pages"),
                                 spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def streamed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    path = _tokenizer(WORD_TOKENIZER)
    decoded = bpe_stream.decode_ids(bpe_stream.encode_texts(_read(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return secret_scan.scan_documents(docs, secret_scan.fit()).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


#: The licence names whose places are counted on their own.
COUNTED_NAMES = ["gnu general public license", "apache license", "cc by", "mit license"]


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names: places of the commonest names, all labels, and their certainty."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("licences.statements")
    base = F.filter(found, lambda s: (s["kind"] == "name") & s["phrase"].isin(COUNTED_NAMES))
    starts = F.transform(base, lambda s: s["word"])
    labels = lambda statements: F.array_join(
        F.array_sort(F.array_distinct(F.flatten(F.transform(statements, lambda s: s["labels"])))), ",")
    return license_scan.scan_documents(docs).select(
        "doc_id", "licences.n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.col("licences.certainty").alias("score"), "licences.freedom")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common the links are in the corpus."""
    rows = alignment.align_documents(_read(spark, data_dir, "documents"), _tokenizer(BYTE_TOKENIZER), _tokenizer(PIECE_TOKENIZER),
                                     with_groups=False)
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
