"""Corpus jobs over a folder of tables; each returns the result for its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import (
    bpe,
    contamination,
    languages,
    lexical,
    lines,
    neighbours,
    resampling,
    shards,
    simhash,
    suffix_tree,
    toxicity,
)
from hearth.session import bound_text_batches, run_dir
from hearth.sources.tables import read_table


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of a row, from the checksum of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    bound_text_batches(spark)
    return read_table(spark, tables_dir, "documents")


def encode_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as counts and digests."""
    ranks = bpe.read_ranks(vocabulary or bpe.default_ranks_path())
    docs = _documents(spark, tables_dir)
    ids = docs.select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        bpe.count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = _documents(spark, tables_dir)
    return suffix_tree.score_texts(docs, "doc_id", "text", _fold("doc_id", 7) != 2)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document; contaminated when they make up a twentieth of its words."""
    items = read_table(spark, tables_dir, "benchmark")
    found = contamination.find_windows(_documents(spark, tables_dir), items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 40) -> DataFrame:
    """Shard and position of every document, with byte totals near equal."""
    docs = _documents(spark, tables_dir)
    records = docs.select(
        "doc_id",
        shards.record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        shards.slot_of(F.col("doc_id")).alias("vslot"),
    )
    slot_map = shards.plan_map(shards.slot_bytes(records), n_shards)
    maps = shards.save_map(spark, f"{run_dir(spark, 'shard_documents')}/slot_map", slot_map)
    placed = shards.place(records, maps, order="doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "vslot",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that spread over many sites, and how many lines went."""
    docs = _documents(spark, tables_dir)
    return lines.remove_lines(docs, lines.boilerplate_lines(docs), removed="n_lines_removed")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among all others."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a model of three quarters of the labelled ones."""
    docs, labels = _documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    model = toxicity.fit_labels(docs, labels.where(_fold("doc_id", 4) != 2))
    scored = docs.select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), toxicity.score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs, held_out = _documents(spark, tables_dir), _fold("doc_id", 4) == 2
    known = languages.learn(docs.where(~held_out), "text", "lang")
    told = docs.select("doc_id", held_out.alias("held_out"), languages.identify(F.col("text"), known).alias("told"))
    return told.select(
        "doc_id", "held_out", F.col("told.name").alias("lang_pred"), F.col("told.margin").alias("score"),
        languages.language_or_none(F.col("told")).isNotNull().alias("accepted"),
    )


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.search(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents drawn so that they resemble the benchmark; every document with its score."""
    target = read_table(spark, tables_dir, "benchmark")
    return resampling.resample(_documents(spark, tables_dir), target, run_dir(spark, "documents_like_benchmark"))
