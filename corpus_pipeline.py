"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and stored. Run all
of them with ``run(spark, folder)``, where the folder holds documents.parquet.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from limelight.llm import exact_dedup, language, mixing, near_dedup, packing
from limelight.llm.jobs import vocabulary_file
from limelight.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: those without a letter and those that fit no known language."""
    return language.drop_unrecognised(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that differs in white space only."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens."""
    # Workers keep the memory that they once took, and earlier stages need the room when the pipeline runs again.
    return packing.pack(docs, vocabulary_file(), remembered=50_000, text_bytes=2 << 20)


STAGES = [
    ("identify language", identify_language),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each result as Parquet under the warehouse folder."""
    docs = read_table(spark, sf_dir, "documents")
    target = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "corpus_pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(target, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
