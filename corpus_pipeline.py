"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``,
where ``folder`` holds the tables as ``<name>.parquet``, and works on all that
the one before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.line_dedup import drop_repeated_lines
from ordertide.llm.near_duplicates import near_duplicates
from ordertide.llm.packing import packed_documents
from ordertide.llm.queries import SEQUENCE_TOKENS, WORD_VOCABULARY
from ordertide.llm.repeated_passages import remove_repeated_passages
from ordertide.llm.staging import staged
from ordertide.llm.toxicity import toxic_documents
from ordertide.sources.tables import table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is not in ``rejected``; rows without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def _carrying(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all columns packed into ``carried``."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("carried"))


def _with_new_text(changed: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The carried columns again, with the new text and its length in characters."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(*(new.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    found = toxic_documents(docs, spark.read.parquet(table_path(folder, "labels")))
    return _without(docs, found.where("toxic"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that three or more hold; the last holder keeps each."""
    return _with_new_text(drop_repeated_lines(_carrying(docs)), F.col("text"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its runs of five words."""
    return _without(docs, near_duplicates(docs, words_per_shingle=5, percent=80).where("not kept"))


def drop_common_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without 200-byte strings that repeat; characters cut in half go too."""
    kept = remove_repeated_passages(_carrying(docs), length=200, whole_characters=True)
    return _with_new_text(kept, F.col("kept").cast("string"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of the remaining documents lies in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    return packed_documents(docs, vocabulary, end_id=0, capacity=SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_common_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each one keeps as Parquet."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
