"""The operations of this package applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import ctw, decontam, langid, lexical, mixing, secret_scan, sharding, simhash, substrings, token_codes, topk, toxicity
from forecourt.llm.scratch import saved
from forecourt.session import scratch_path
from forecourt.sources.tables import read_table


def _fold(count: int):
    """A repeatable fold number of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix to target weights takes each document, in words."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document and of its parts, by a model that never saw a fifth of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = langid.fit(docs.filter(_fold(5) != 0))
    found = langid.identify(docs.select("doc_id", "text"), model)
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s.language, s.start, s.end)), ",")
    return found.select("doc.doc_id", "language", "score", spans.alias("spans")).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score", "spans"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document and its place there."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.crc32("text").alias("text_crc32"))
    return sharding.assign_shards(docs, scratch_path(spark, "slot-map"), shards=24).select(
        "doc.doc_id",
        "size",
        "doc.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    scaled = F.transform(
        "embedding",
        lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(F.lit(1024.0) * x.cast("double"))),
    )
    rows = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return topk.top_k(rows.filter("id % 100 = 0"), rows, 10).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The words of each document that lie in a passage of a benchmark item."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontam.find_passages(docs, read_table(spark, root, "benchmark"), window=10)
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def kept_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that earlier ones have."""
    found = substrings.remove_repeated(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_probability(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of each document under a byte and a word model, learned from four fifths."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = ctw.score(docs, docs.filter(_fold(5) != 1))
    return found.select("doc.doc_id", "n_tokens", "n_known", "train_tokens", "word_score", "score").select(
        "doc_id",
        (_fold(5) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("word_score").alias("base_score"),
        "score",
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: how many of each known shape, and where all spans lie."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc.doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "entropy")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw a quarter of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").filter(_fold(4) != 2).select("doc_id", "toxic")
    # As many labels as the model is fitted on: few enough to send to every task.
    chosen = saved(labels.orderBy(F.xxhash64("doc_id")).limit(toxicity.TRAINING_DOCS), "labels")
    model = toxicity.fit(saved(docs.join(F.broadcast(chosen), "doc_id"), "labelled-documents"))
    found = toxicity.score(docs, model).select("doc.doc_id", "score")
    return found.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def stored_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where the token ids of each document lie in the stored corpus, read back from its blocks.

    ``tokenizer`` is the file of a byte-level tokenizer.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    blocks = saved(token_codes.encode_documents(read_table(spark, root, "documents"), vocabulary), "token-blocks")
    return token_codes.read_documents(blocks).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents whose words match each benchmark item best."""
    found = lexical.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=50)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
