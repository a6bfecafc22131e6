"""Corpus preparation from raw documents to training windows.

Each stage takes (spark, docs, root) and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``.  All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lodgewise.llm import minhash, packing, passages, quality
from lodgewise.llm.store import materialise
from lodgewise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return passages.without_repeats(docs)


def training_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of the documents' pieces in windows of 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("training windows", training_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
