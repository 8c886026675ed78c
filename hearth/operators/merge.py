"""Keyed upserts and their change rows, without a table format.

``upsert`` is a slowly-changing (type 1) merge on one key column:

* a target row whose key equals a source row's key takes all of the source
  row's values, nulls included (columns only the target has keep theirs);
* source rows whose key matches nothing, and every null-key source row, are
  appended (columns only the target has are null);
* other target rows stay; nothing is deleted;
* a target row matched by two source rows is an error;
* columns only the source has are appended to the schema.

Null keys never match, so null-key rows bypass the join entirely: they are
the rows most likely to pile up under one key, and a join would send them
all to one task.

``merge_rows`` is a merge with choices: which matched rows are updated, and whether
new keys are added and missing ones deleted.  It records only real changes.

``replay_loads`` gives the same result as running ``upsert`` once per batch
in order, for any number of batches, in a single pass: each key's rows are
only compared with that key's own rows in earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.rows import replicate
from hearth.sources.tables import KEY

VERSION = "_commit_version"
TIMESTAMP = "_commit_timestamp"
CHANGE_TYPE = "_change_type"
# Marks rows of a merged table that stand among its change rows.
CURRENT = "current"


class AmbiguousMatchError(ValueError):
    """A target row is matched by more than one source row."""


@dataclass(frozen=True)
class MergeResult:
    table: DataFrame
    changes: DataFrame


def _c(name: str, alias: str | None = None) -> Column:
    return F.col(f"`{alias}`.`{name}`" if alias else f"`{name}`")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows equal in every column kept once (null equals null, NaN equals NaN)."""
    return rows.distinct()


def merged_columns(target: DataFrame, source: DataFrame) -> list[str]:
    """Target columns in order, then columns only the source has."""
    return [*target.columns, *[c for c in source.columns if c not in target.columns]]


def _aligned(rows: DataFrame, cols: Sequence[str], types: dict) -> DataFrame:
    have = {f.name: f.dataType for f in rows.schema.fields}
    if list(have.items()) == [(c, types[c]) for c in cols]:
        return rows
    return rows.select(
        *[
            (_c(c).cast(types[c]) if c in have else F.lit(None).cast(types[c])).alias(c)
            for c in cols
        ]
    )


def _types(target: DataFrame, source: DataFrame) -> dict:
    types = {f.name: f.dataType for f in source.schema.fields}
    types.update({f.name: f.dataType for f in target.schema.fields})
    return types


def upsert_changes(target: DataFrame, source: DataFrame, key: str = KEY, check: bool = True) -> DataFrame:
    """Change rows of merging ``source`` into ``target`` on ``key``; see the module docstring.

    ``target`` needs to hold no more than the rows whose key is in ``source``.  A target row
    matched by several source rows fails the merge before anything is built.
    """
    cols, types = merged_columns(target, source), _types(target, source)
    t = _aligned(target, cols, types).where(_c(key).isNotNull())
    s = _aligned(source, cols, types)
    if check:
        repeated = s.where(_c(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        # Most batches hold each key once and need no look at the table.
        matched = None if repeated.isEmpty() else repeated.join(t.select(key), key, "left_semi").select(key).first()
        if matched is not None:
            raise AmbiguousMatchError(f"several source rows match the target rows with key {matched[0]}")
    old, new = F.struct("t.*"), F.struct("s.*")
    kept = set(cols) - set(source.columns)
    post = F.struct(*[_c(c, "t" if c in kept else "s").alias(c) for c in cols]) if kept else new

    def images(*rows: tuple[Column, str]) -> Column:
        return F.array(*[F.struct(row.alias("row"), F.lit(kind).alias(CHANGE_TYPE)) for row, kind in rows])

    kinds = F.when(_c(key, "t").isNull(), images((new, "insert"))).otherwise(
        images((old, "update_preimage"), (post, "update_postimage"))
    )
    keyed = s.where(_c(key).isNotNull()).alias("s").join(t.alias("t"), _c(key, "s") == _c(key, "t"), "left")
    changes = keyed.select(F.inline(kinds)).select("row.*", CHANGE_TYPE)
    return changes.unionByName(s.where(_c(key).isNull()).withColumn(CHANGE_TYPE, F.lit("insert")))


def upsert(target: DataFrame, source: DataFrame, key: str = KEY, check: bool = True) -> MergeResult:
    """Merge ``source`` into ``target`` on ``key``; see the module docstring."""
    changes = upsert_changes(target, source, key, check)
    t = _aligned(target, merged_columns(target, source), _types(target, source))
    stays = t.where(_c(key).isNotNull()).join(source.select(key).dropna().distinct(), key, "left_anti")
    written = changes.where(F.col(CHANGE_TYPE) != "update_preimage").drop(CHANGE_TYPE)
    return MergeResult(stays.unionByName(t.where(_c(key).isNull())).unionByName(written), changes)


def insert_new_keys(target: DataFrame, source: DataFrame, key: str = KEY) -> DataFrame:
    """Source rows whose key is null or absent from the target (rows to append)."""
    keyed = source.where(_c(key).isNotNull()).join(
        target.select(key).where(_c(key).isNotNull()), key, "left_anti"
    )
    return keyed.unionByName(source.where(_c(key).isNull())).select(*source.columns)


def latest_per_key(
    rows: DataFrame, order: Sequence[str], key: str | Sequence[str] = KEY, keep: Sequence[str] | None = None
) -> DataFrame:
    """Per non-null key (of one column or several), the row with the greatest ``order`` tuple.

    ``max_by`` aggregates partially on every executor, so a key with very
    many rows is reduced before the shuffle.
    """
    keep = list(keep if keep is not None else rows.columns)
    keys = [key] if isinstance(key, str) else list(key)
    best = rows.dropna(subset=keys).groupBy(*keys).agg(
        F.max_by(F.struct(*[_c(c) for c in keep]), F.struct(*[_c(c) for c in order])).alias("_best")
    )
    return best.select(*[F.col(f"_best.`{c}`").alias(c) for c in keep])


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = (KEY,),
    when: Callable[[Column, Column], Column] | None = None,
    insert: bool = False,
    delete: bool = False,
) -> DataFrame:
    """The merged table and its change rows in one frame, told apart by ``_change_type``.

    ``source`` holds one row per key.  A target row takes the values of the source row
    with its keys if ``when(old, new)`` holds for the two rows (structs), by default if
    that changes any value; columns that the source lacks keep theirs.  Each target row
    is judged on its own.  With ``insert``, source rows that match nothing are added;
    with ``delete``, target rows that match nothing go.  Null keys match nothing; between
    values, null equals null and NaN equals NaN.

    Rows of the merged table are marked ``current``; updated, added and deleted rows have
    change rows besides.
    """
    cols, types = merged_columns(target, source), _types(target, source)
    on = [f"_k{i}" for i in range(len(keys))]

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        row = F.struct(*[_c(c) for c in cols]).alias(name)
        return _aligned(rows, cols, types).select(*[_c(k).alias(n) for k, n in zip(keys, on)], row)

    def marked(*rows: tuple[Column, str]) -> Column:
        return F.array(*[F.struct(row.alias("row"), F.lit(kind).alias(CHANGE_TYPE)) for row, kind in rows])

    t, s = keyed(target, "_old"), keyed(source, "_new")
    old, new = F.col("_old"), F.col("_new")
    taken = set(source.columns) - set(keys)
    merged = F.struct(*[_c(c, "_new" if c in taken else "_old").alias(c) for c in cols])
    changes = when(old, new) if when else ~merged.eqNullSafe(old)
    alone = marked((old, "delete" if delete else CURRENT))
    images = marked((merged, CURRENT), (old, "update_preimage"), (merged, "update_postimage"))
    judged = F.when(new.isNull(), alone).when(changes, images).otherwise(marked((old, CURRENT)))
    no_key = F.greatest(*[F.col(n).isNull() for n in on], F.lit(False))
    out = t.dropna(subset=on).join(s.dropna(subset=on), on, "left").select(judged.alias("_rows"))
    out = out.unionByName(t.where(no_key).select(alone.alias("_rows")))
    if insert:
        added = s.join(t.dropna(subset=on), on, "left_anti")
        out = out.unionByName(added.select(marked((new, CURRENT), (new, "insert")).alias("_rows")))
    return out.select(F.inline("_rows")).select("row.*", CHANGE_TYPE)


def replay_loads(
    rows: DataFrame,
    version_col: str = VERSION,
    time_col: str = TIMESTAMP,
    key: str = KEY,
    work_dir: str | None = None,
) -> MergeResult:
    """Final table and change rows of loading batches 0, 1, 2, ... in order.

    ``rows`` holds the record columns of every batch plus its version and
    commit time.  Batch 0 creates the table, each later batch is upserted
    (identical rows of a batch count once).  Equivalent to calling
    ``upsert`` per batch, but computed at once: a key's first batch inserts
    its rows; every later batch holding the key updates all of the key's
    rows to its one row (two different rows there is an ambiguous match).
    Windows run per key over that key's batches, whose number is bounded by
    the number of batches; null keys never enter a window.  With
    ``work_dir`` (a shared folder) the per-key rows are written there once,
    so the check, the table and the change rows do not recompute them.
    """
    cols = [c for c in rows.columns if c not in (version_col, time_col)]
    batches = rows.select(*[_c(c) for c in cols], _c(version_col).cast("long").alias(VERSION),
                          _c(time_col).cast("timestamp").alias(TIMESTAMP)).distinct()
    nulls = batches.where(_c(key).isNull())
    keyed = batches.where(_c(key).isNotNull())
    per_key = Window.partitionBy(key)
    ordered = per_key.orderBy(VERSION)
    keyed = keyed.withColumn("_first", F.min(VERSION).over(per_key)).withColumn(
        "_last", F.max(VERSION).over(per_key)
    )
    if work_dir is not None:
        keyed.write.parquet(f"{work_dir}/keyed")
        keyed = rows.sparkSession.read.parquet(f"{work_dir}/keyed")
    row = F.struct(*[_c(c) for c in cols])
    kv = keyed.groupBy(key, VERSION, TIMESTAMP, "_first", "_last").agg(
        F.count(F.lit(1)).alias("_c"), F.max(row).alias("_row")
    )
    kv = (
        kv.withColumn("_d1", F.first("_c").over(ordered))
        .withColumn("_prev_v", F.lag(VERSION).over(ordered))
        .withColumn("_prev_row", F.lag("_row").over(ordered))
    )
    # A later batch with two different rows for a key already in the table
    # would match one table row twice: the replay fails before it writes.
    clash = kv.where((F.col(VERSION) > F.col("_first")) & (F.col("_c") > 1)).select(key, VERSION)
    found = clash.limit(5).collect()
    if found:
        raise AmbiguousMatchError(
            "several source rows match one table row: " + ", ".join(f"{r[key]}@v{r[VERSION]}" for r in found)
        )
    first_rows = keyed.where(F.col(VERSION) == F.col("_first"))
    later = kv.where(F.col(VERSION) > F.col("_first"))
    spread = [F.col(f"_row.`{c}`").alias(c) for c in cols]
    spread_prev = [F.col(f"_prev_row.`{c}`").alias(c) for c in cols]

    inserts = first_rows.select(*cols, VERSION, TIMESTAMP).unionByName(nulls).withColumn(
        CHANGE_TYPE, F.lit("insert")
    )
    posts = replicate(later.select(*spread, VERSION, TIMESTAMP, "_d1"), "_d1").withColumn(
        CHANGE_TYPE, F.lit("update_postimage")
    )
    pre_repeat = replicate(
        later.where(F.col("_prev_v") > F.col("_first")).select(*spread_prev, VERSION, TIMESTAMP, "_d1"), "_d1"
    )
    pre_first = (
        later.where(F.col("_prev_v") == F.col("_first"))
        .select(key, F.col(VERSION).alias("_v"), F.col(TIMESTAMP).alias("_t"))
        .join(first_rows.select(*cols), key)
        .select(*cols, F.col("_v").alias(VERSION), F.col("_t").alias(TIMESTAMP))
    )
    pres = pre_repeat.unionByName(pre_first).withColumn(CHANGE_TYPE, F.lit("update_preimage"))
    changes = inserts.unionByName(pres).unionByName(posts).select(*cols, CHANGE_TYPE, VERSION, TIMESTAMP)

    only_first = first_rows.where(F.col("_first") == F.col("_last")).select(*cols)
    updated = replicate(later.where(F.col(VERSION) == F.col("_last")).select(*spread, "_d1"), "_d1")
    table = only_first.unionByName(updated).unionByName(nulls.select(*cols))
    return MergeResult(table, changes)
