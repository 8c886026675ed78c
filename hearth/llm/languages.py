"""Language of texts, told by how well they compress.

Each language has a dictionary of passages from texts known to be in it.  A text
is compressed with every dictionary; the language whose dictionary leaves the
fewest bytes wins.  Letters alone count, in lower case.  Long texts are compressed
in blocks, so that the dictionary and not the text itself explains every part.

The margin is the share of bytes saved against the second-best language.  A
narrow one means that the text is too short, mixed or in no known language:
``language_or_none`` rejects such answers.

The passages are a bounded sample, ``PASSAGES`` texts for each language; equal
texts count once.

Edge cases: a null text and one without letters have no language (``NO_LANGUAGE``,
margin 0), as has every text when nothing was learned; with one language known, all
other texts are in it, with margin 0; between equal sizes the language with more
texts wins; rows without label or text teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_LANGUAGE = "und"
# Texts that each dictionary takes a passage from, and characters of a passage.
PASSAGES = 220
PASSAGE = 300
BLOCK_BYTES = 2048
LEVEL = 5
NARROW = 0.02
_letters = regex.compile(r"\p{L}+").findall


class Language(NamedTuple):
    name: str
    dictionary: bytes


def letters_of(text: str | None) -> bytes:
    """The runs of letters of a text, in lower case."""
    return " ".join(_letters((text or "").lower())).encode()


def learn(labelled: DataFrame, text: str, language: str, passages: int = PASSAGES) -> list[Language]:
    """A dictionary for each value of ``language``, the most frequent first.

    The driver holds ``passages`` x ``PASSAGE`` characters for each language.
    """
    rows = labelled.select(F.col(language).alias("name"), F.col(text).alias("text"), F.xxhash64(text).alias("h"))
    rows = rows.where("name IS NOT NULL AND text IS NOT NULL")
    known = rows.groupBy("name").agg(F.count("*").alias("n"), F.approx_count_distinct("h").alias("texts")).collect()
    if not known:
        return []
    # Few more texts than needed get past this filter, however large the table.
    share = F.create_map(*[F.lit(x) for r in known for x in (r["name"], 4.0 * passages / r["texts"])])
    start = F.pmod("h", F.greatest(F.length("text") - PASSAGE, F.lit(1))).cast("int") + 1
    few = rows.where(F.pmod("h", F.lit(1 << 30)) < share[F.col("name")] * (1 << 30))
    distinct = few.groupBy("name", "h").agg(F.min(F.substring("text", start, F.lit(PASSAGE))).alias("passage"))
    place = F.row_number().over(Window.partitionBy("name").orderBy("h"))
    chosen = distinct.withColumn("place", place).where(F.col("place") <= passages).orderBy("name", "place").collect()
    ranked = sorted(known, key=lambda r: (-r["n"], r["name"]))
    return [Language(r["name"], b" ".join(letters_of(c["passage"]) for c in chosen if c["name"] == r["name"])) for r in ranked]


class _Compressors:
    def __init__(self, languages: list[Language]):
        self.by_name = {}
        for name, passages in languages:
            words = zstandard.ZstdCompressionDict(passages or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.by_name[name] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False
            ).compress

    def best(self, text: str | None) -> tuple[str, float]:
        letters = letters_of(text)
        if not letters or not self.by_name:
            return NO_LANGUAGE, 0.0
        blocks = [letters[at : at + BLOCK_BYTES] for at in range(0, len(letters), BLOCK_BYTES)]
        sizes = {name: sum(len(compress(b)) for b in blocks) for name, compress in self.by_name.items()}
        name = min(sizes, key=sizes.__getitem__)
        least = sizes.pop(name)
        return name, 1 - least / min(sizes.values(), default=least)


def identify(text: Column, languages: list[Language]) -> Column:
    """The best language of a text and its margin, 0 to 1: a struct of ``name`` and ``margin``."""

    @F.pandas_udf("name string, margin double")
    def told(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        best = _Compressors(languages).best
        for texts in batches:
            yield pd.DataFrame([best(t) for t in texts], columns=["name", "margin"])

    return told(text)


def language_or_none(told: Column, narrow: float = NARROW) -> Column:
    """The name in what ``identify`` returned; null when the margin is below ``narrow``."""
    return F.when(told["margin"] >= narrow, told["name"])
