"""Prepare a training corpus: clean it, mix its sources and put it into shards.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of
tables, and returns documents.  :func:`run` writes each stage's result to the
cluster's shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import decontam, langid, mixing, sharding, simhash
from forecourt.llm.scratch import saved
from forecourt.session import scratch_path
from forecourt.sources.tables import read_table


def drop_languageless(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be identified: without labels to learn from, those without a letter."""
    model = langid.fit(docs)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"[\p{L}\p{M}]"))
    found = langid.identify(docs, model)
    return found.filter(found["language"] != langid.UNDETERMINED).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs, shingle=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontam.remove_contaminated(docs, read_table(spark, root, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target weight."""
    return mixing.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.assign_shards(docs, scratch_path(spark, "slot-map"), shards=24).select("doc.*", "shard")


STAGES = [
    ("identify language", drop_languageless),
    ("remove near duplicates", drop_near_duplicates),
    ("remove benchmark passages", drop_contaminated),
    ("mix sources", mix),
    ("assign shards", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
