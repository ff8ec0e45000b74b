"""Runnable corpus jobs: each takes (spark, folder of NAME.parquet tables) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limelight.llm import (centroids, collocations, decontamination, exact_dedup, language, maxent, mixing, near_dedup, packing, records, sharding,
                           url_filter)
from limelight.sources.tables import read_table

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def in_fold(fold: int, folds: int) -> Column:
    """Whether a document falls in one of ``folds`` fixed parts, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies (white space aside) stays."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes, copies kept together."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), shards=24)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The allow or block verdict on every page's address, with the rule that decided it."""
    rows = [F.struct(*(F.lit(x).alias(c) for x, c in zip(rule, ("verdict", "host", "path")))) for rule in URL_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences, related texts together."""
    return packing.pack(read_table(spark, folder, "documents"), vocabulary_file(), length=2048, end_id=1).drop("ids")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token records, and beside them the offset index made by reading them back; return the index."""
    target = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "token_records", uuid.uuid4().hex)
    stored = os.path.join(target, "records")
    records.write_records(read_table(spark, folder, "documents"), stored, vocabulary_file(), end_id=0)
    return records.write_index(spark, stored, os.path.join(target, "offsets"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near copies (85 % similar or more) and whether it is the one that stays."""
    return near_dedup.find_near_copies(read_table(spark, folder, "documents"), percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", in_fold(2, 4).alias("held_out"))
    prototypes = language.learn_languages(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), prototypes).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much a mix of 150 % of all words takes of every document, with sources weighing 3, 1, 2 in turn."""
    placed, sources = mixing.lay_out(read_table(spark, folder, "documents"), weights=(3, 1, 2), total=1.5, most=2.0)
    return mixing.words_taken(placed, sources).select("doc_id", "size", "source_size", "target", "taken")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a word model learned from four fifths of them."""
    return maxent.score_texts(read_table(spark, folder, "documents"), held_out=in_fold(1, 5))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and in which items."""
    found = decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most strongly."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"), least=30, top=2000)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding, after three rounds of moving them."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"), k=16, rounds=3)
