"""Clean a corpus and encode it: five stages from raw documents to token ids.

Each stage takes the documents its predecessor kept, as a table, and decides on
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.rows import unused_name
from hearth.llm import bpe, contamination, lines, simhash, toxicity
from hearth.session import bound_text_batches, run_dir
from hearth.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    bound_text_batches(spark)
    model = toxicity.fit_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < toxicity.TOXIC)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines; those that held nothing else go."""
    removed = unused_name(docs, "removed")
    cleaned = lines.remove_lines(docs, lines.boilerplate_lines(docs), removed=removed)
    kept = cleaned.where((F.col(removed) == 0) | F.col("text").rlike(r"\S")).drop(removed)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a key, which only rows with the same id and text share, and its name; null ids come last."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    name = unused_name(docs, "key")
    return docs.withColumn(name, key), name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id."""
    bound_text_batches(spark)
    keyed, key = _keyed(docs)
    groups = simhash.near_duplicates(keyed.select(F.col(key).alias("key"), "text"), doc_id="key")
    keys = groups.groupBy(F.col("doc_id").alias(key), "component_id").agg(F.count("*").alias("n"))
    first, repeated = F.col(key) == F.col("component_id"), F.col("n") > 1
    single = keyed.join(keys.where(~first | repeated).select(key), key, "left_anti").select(*docs.columns)
    several = keyed.join(keys.where(first & repeated).select(key), key, "left_semi")
    rows = several.groupBy(key).agg(F.min(F.struct(*docs.columns)).alias("row"))
    return single.unionByName(rows.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't make up a twentieth of."""
    bound_text_batches(spark)
    keyed, key = _keyed(docs)
    texts = keyed.select(F.col(key).alias("key"), "text")
    found = contamination.find_windows(texts, read_table(spark, sf_dir, "benchmark"), doc_id="key")
    rejected = found.where(contamination.is_contaminated(F.col("n_hit"), F.col("n_words")))
    return keyed.join(rejected.select(F.col("doc_id").alias(key)), key, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their packed token ids and the number of them, in columns of their own."""
    bound_text_batches(spark)
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    ids, n = unused_name(docs, "token_ids"), unused_name(docs, "n_tokens")
    encoded = docs.withColumn(ids, bpe.encode(F.col("text"), ranks))
    return encoded.withColumn(n, bpe.count(F.col(ids)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
