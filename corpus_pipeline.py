"""From raw documents to training shards: score, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, base_dir) and returns the documents that the next one works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import decontaminate, mixing, near_dedup, quality, sharding
from cadenza.llm.common import materialise
from cadenza.sources.tables import load


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents of poor quality and the toxic ones."""
    return quality.keep_good(docs, load(spark, base_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of benchmark items from the texts."""
    return decontaminate.remove_items(docs, load(spark, base_dir, "benchmark")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    size = mixing.word_count(F.col("text"))
    mixed = mixing.mix(docs, size=size, weight=mixing.prose_weight(F.col("text"), size))
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def training_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every row in one of eight shards of near-equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return sharding.assign_shards(docs, 8, size=size, group=F.col("text"), row=F.col("doc_id"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_test_items),
    ("source mix", mixed_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one reads it."""
    docs = load(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, base_dir), "pipeline")
    return docs
