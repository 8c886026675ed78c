"""URL filters whose lists change over time.

A filter list is a log of dated changes: an entry is added or removed for a
host (with its subdomains) or for a host and path prefix.  Changes become
validity intervals, and each capture is judged by the entries active when it was
fetched, so a rerun over an old crawl gives the decisions of that day.

An interval runs from an entry's addition (inclusive) to its removal
(exclusive); repeated additions change nothing.  Patterns are written without
scheme, ``www.`` or port: ``example.com``, ``example.com/ads``.  A path prefix may
have any number of steps.  Case doesn't matter; results show patterns in lower case.

Edge cases: null, empty and hostless URLs, and captures without a fetch time,
match nothing; changes without pattern or date are ignored; repeated captures
each keep their row; all columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host without user, port, ``www.`` and final dot; empty if there is none."""
    authority = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\\\s]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"(:\d*)?$", "")
    return F.regexp_replace(F.regexp_replace(host, r"\.$", ""), r"^www\.", "")


def patterns_of(url: Column, longest: Column | None = None) -> Column:
    """Every pattern that would match a URL: parent domains, and host with path prefixes.

    ``longest`` is the number of path steps beyond which no pattern needs to be made.
    """
    host = host_of(url)
    labels = F.split(host, r"\.")
    n = F.size(labels)
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(labels, i, n), "."),
    )
    path = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//[^/?#\\\s]*/([^?#]*)", 1)
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    depth = F.size(steps) if longest is None else F.least(F.size(steps), longest)
    prefixes = F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), lambda i: i <= depth),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")),
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (list, pattern, valid_from, valid_to) of changes (list, pattern, changed_at, action).

    ``valid_to`` is null while an entry is active.  Of changes at one moment, a removal wins.
    """
    c = changes.where(F.col("pattern").isNotNull() & F.col("changed_at").isNotNull())
    c = c.withColumn("pattern", F.lower("pattern")).groupBy("list", "pattern", "changed_at").agg(F.min(F.col("action") == "add").alias("active"))
    entry = Window.partitionBy("list", "pattern").orderBy("changed_at")
    turns = c.withColumn("was", F.lag("active", 1, False).over(entry)).where(F.col("was") != F.col("active"))
    spans = turns.withColumn("valid_to", F.lead("changed_at").over(entry)).where("active")
    return spans.select("list", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def judge_captures(
    captures: DataFrame, intervals: DataFrame, url: str = "url", fetched_at: str = "fetched_at", matches: str = "matches"
) -> DataFrame:
    """Captures with the (list, pattern) entries active at fetch time, sorted; empty if none.

    ``matches`` names their column, which takes the place of one of that name.  Each
    distinct URL and time is judged once.
    """
    asked = captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at")).distinct()
    longest = intervals.agg(F.coalesce(F.max(F.size(F.split("pattern", "/")) - 1), F.lit(0)).alias("_longest"))
    found = (
        asked.crossJoin(F.broadcast(longest))  # one row
        .select("_url", "_at", F.explode(patterns_of(F.col("_url"), F.col("_longest"))).alias("pattern"))
        .join(intervals, "pattern")
        .where((F.col("_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))))
        .groupBy("_url", "_at")
        .agg(F.array_sort(F.collect_set(F.struct("list", "pattern"))).alias("_matches"))
    )
    # A capture travels as one column, so its columns can have any names.
    packed = captures.select(F.struct(*[F.col(f"`{c}`") for c in captures.columns]).alias("capture"))
    own = {c: F.col(f"capture.`{c}`").alias(c) for c in captures.columns}
    same = (F.col(f"capture.`{url}`") == F.col("_url")) & (F.col(f"capture.`{fetched_at}`") == F.col("_at"))
    none = F.array().cast("array<struct<list:string,pattern:string>>")
    return packed.join(found, same, "left").select(
        *[column for c, column in own.items() if c != matches], F.coalesce("_matches", none).alias(matches)
    )
