"""The operators applied to whole tables, with production parameters.

Every function takes a session and the folder that holds the tables as
``<name>.parquet``. Vocabulary files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import (
    fill_middle,
    line_dedup,
    near_duplicates,
    packing,
    piece_codec,
    repeated_passages,
    sharding,
    token_files,
    toxicity,
    url_rules,
    vector_dedup,
    vector_index,
)
from ordertide.session import new_run_folder
from ordertide.sources.tables import table_path

SEQUENCE_TOKENS = 2048
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
FILL_MIDDLE_SEED = 7
# Verdict, host and path of the rules that pages are judged by.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their distinct word pairs."""
    return near_duplicates.near_duplicates(_documents(spark, folder), words_per_shingle=2, percent=80)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.packed_documents(
        _documents(spark, folder), _vocabulary(WORD_VOCABULARY), end_id=0, capacity=SEQUENCE_TOKENS
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents once 200-byte strings that repeat anywhere are removed."""
    return repeated_passages.remove_repeated_passages(_documents(spark, folder), length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, places and checksums of all documents as read back from their token files."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), path, _vocabulary(WORD_VOCABULARY), end_id=1)
    return token_files.token_file_index(spark, path)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = _vocabulary(PIECE_VOCABULARY)
    decoded = piece_codec.decode_pieces(piece_codec.encode_pieces(_documents(spark, folder), model), model)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    return sharding.balanced_shards(_documents(spark, folder), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and digests of all documents after lines found in three or more are dropped."""
    return line_dedup.drop_repeated_lines(_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    found = vector_dedup.near_duplicate_vectors(spark.read.parquet(table_path(folder, "embeddings")), 0.93)
    return found.withColumnRenamed("id", "vec_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, by a classifier chain fitted on the labelled ones."""
    return toxicity.toxic_documents(_documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    found = vector_index.nearest_neighbours(spark.read.parquet(table_path(folder, "embeddings")), "id % 20 = 0", k=20)
    return found.withColumnRenamed("id", "vec_id")


def fill_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents rearranged so that their middle comes last, and of the texts restored from that."""
    return fill_middle.rearranged_digests(_documents(spark, folder), FILL_MIDDLE_SEED)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.url_verdicts(spark.read.parquet(table_path(folder, "pages")), rules)
