"""Removal of boilerplate lines that spread over many sites.

A line is boilerplate when it stands on at least ``min_sites`` distinct sites
and in as many distinct texts.  However often a text is copied, it counts once, so
the lines of a document that was merely copied to many sites stay: whole-document
deduplication keeps one of the copies.  Texts are the same if their lines are;
copies with a changed line are texts of their own.

Distinct sites and texts are counted with HyperLogLog sketches, which merge by
aggregation however often a line occurs.  Where an estimate lies within
``MARGIN`` of the threshold, both are counted exactly.

Lines are compared without outer white space, by 64-bit hash; blank lines stay.

Edge cases: a null text stays null; a null site is no site; equal lines within
a document count once; rows that repeat an id are cleaned alike; all columns
pass through, whatever their names, and the text column holds the cleaned text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_LOG2 = 12  # 4096 registers: a standard error of 1.6 %
MARGIN = 0.15
SPREAD = 32  # tasks that share the occurrences of one line in a join
WHITE = " \t\r\f\v\u00a0"


def line_hashes(text: Column) -> Column:
    """Hashes of a text's lines without outer white space; blank lines are left out."""
    return F.array_remove(F.transform(F.split(text, "\n"), line_hash), F.xxhash64(F.lit("")))


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(WHITE)))


def _occurrences(docs: DataFrame, doc_id: str, text: str, lines: DataFrame, *columns: Column) -> DataFrame:
    """The given columns and ``line`` for every occurrence of ``lines``, however common one of them is.

    The columns are computed once a document and may refer to ``_hashes``, its lines' hashes.
    """
    part = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(SPREAD)).cast("int").alias("part")
    hashed = docs.withColumn("_hashes", line_hashes(F.col(text))).select(*columns, part, F.col("_hashes"))
    found = hashed.withColumn("line", F.explode("_hashes")).drop("_hashes")
    parts = lines.select("line", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    return found.join(parts, ["line", "part"], "left_semi").drop("part")


def boilerplate_lines(
    docs: DataFrame,
    text: str = "text",
    site: str = "source",
    min_sites: int = 10,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Hashes of boilerplate lines (column ``line``)."""
    found = docs.select(F.col(site).alias("site"), F.array_sort(F.array_distinct(line_hashes(F.col(text)))).alias("lines"))
    lines = found.select("site", F.xxhash64("lines").alias("key"), F.explode("lines").alias("line"))
    sites, texts = (F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LOG2)), F.lit(0)) for c in ("site", "key"))
    spread = (
        lines.groupBy("line")
        .agg(F.count("*").alias("n"), sites.alias("sites"), texts.alias("texts"))
        .where(F.col("n") >= min_sites)
        .select("line", F.least("sites", "texts").alias("least"))
        .where(F.col("least") >= min_sites * (1 - MARGIN))
    )
    sure = F.col("least") > min_sites * (1 + MARGIN)
    key = F.xxhash64(F.array_sort(F.array_distinct("_hashes"))).alias("key")
    texts = docs.select(*dict.fromkeys((doc_id, text, site)))
    near = _occurrences(texts, doc_id, text, spread.where(~sure), F.col(site).alias("site"), key)
    counted = near.groupBy("line").agg(F.countDistinct("site").alias("sites"), F.countDistinct("key").alias("texts"))
    counted = counted.where(F.least("sites", "texts") >= min_sites)
    return spread.where(sure).select("line").unionByName(counted.select("line"))


def remove_lines(
    docs: DataFrame,
    boilerplate: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    removed: str | None = None,
) -> DataFrame:
    """Documents without the given lines.

    ``removed`` names a column for the number of lines taken out; it takes the place of one of that name.
    """
    found = (
        _occurrences(docs.select(*dict.fromkeys((doc_id, text))), doc_id, text, boilerplate, F.col(doc_id).alias("found_id"))
        .groupBy("found_id")
        .agg(F.collect_set("line").alias("lines"))
    )
    # A document travels as one column, so its columns can have any names.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    own = {c: F.col(f"doc.`{c}`") for c in docs.columns}
    parts = F.split(own[text], "\n")
    stays = F.filter(parts, lambda x: ~F.array_contains("lines", line_hash(x)))
    joined = packed.join(found, own[doc_id].eqNullSafe(F.col("found_id")), "left")
    hit = F.col("lines").isNotNull()
    n = F.when(hit, F.size(parts) - F.size(stays)).otherwise(0)
    cleaned = F.when(hit, F.array_join(stays, "\n")).otherwise(own[text])
    kept = [(cleaned if c == text else own[c]).alias(c) for c in docs.columns if c != removed]
    return joined.select(*kept, *([n.alias(removed)] if removed else []))
