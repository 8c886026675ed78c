"""Shared pieces of the reference SQL that state what the jobs return.

The jobs run on Spark; these SQL texts restate their results in plain SQL
(DuckDB dialect) over the same tables registered as views by name, so tests
can compare the two.  They are specifications, not an execution path.
"""

from __future__ import annotations

from collections.abc import Sequence

# Record columns of the house tables, in table order.
RECORD_COLUMNS = (
    "house_id", "recorded_at", "ms_sub_class", "ms_zoning", "lot_frontage", "lot_area", "street",
    "alley", "lot_shape", "land_contour", "neighborhood", "condition1", "bldg_type", "house_style",
    "overall_qual", "overall_cond", "year_built", "year_remod_add", "roof_style", "exterior1st",
    "exterior2nd", "mas_vnr_type", "mas_vnr_area", "foundation", "total_bsmt_sf", "heating",
    "central_air", "gr_liv_area", "garage_cars", "garage_yr_blt", "garage_area", "pool_qc",
    "mo_sold", "yr_sold", "sale_type", "sale_condition", "sale_price",
)
# String record columns (raw text as landed).
TEXT_COLUMNS = tuple(
    c for c in RECORD_COLUMNS
    if c in (
        "ms_zoning", "lot_frontage", "street", "alley", "lot_shape", "land_contour", "neighborhood",
        "condition1", "bldg_type", "house_style", "roof_style", "exterior1st", "exterior2nd",
        "mas_vnr_type", "foundation", "heating", "central_air", "garage_yr_blt", "pool_qc",
        "sale_type", "sale_condition",
    )
)
# Categorical features of the first price spec, in output order.
CATEGORICAL_V1 = (
    "ms_zoning", "street", "alley", "lot_shape", "land_contour", "neighborhood", "condition1",
    "bldg_type", "house_style", "roof_style", "exterior1st", "exterior2nd", "mas_vnr_type",
    "foundation", "heating", "central_air", "sale_type", "sale_condition",
)
# Columns that the statistics jobs summarise: numeric features, year source, target.
STATISTIC_COLUMNS = (
    "lot_frontage", "lot_area", "overall_qual", "overall_cond", "year_built", "year_remod_add",
    "mas_vnr_area", "total_bsmt_sf", "gr_liv_area", "garage_cars", "garage_yr_blt", "sale_price",
)

COLS = ", ".join(RECORD_COLUMNS)
NUMBER_RE = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf(inity)?))"
MISSING_SQL = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)
SIGN_SQL = (
    "CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 "
    "WHEN _change_type IN ('delete', 'update_preimage') THEN -1 ELSE 0 END"
)


def parse(x: str) -> str:
    """Text to double when it is a number, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '{NUMBER_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def no_nan(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def number(col: str) -> str:
    """A statistics column as a double with missing values as NULL."""
    if col in TEXT_COLUMNS:
        return parse(col)
    if col == "mas_vnr_area":
        return no_nan(col)
    return f"CAST({col} AS DOUBLE)"


def snapshot_counts(where: str) -> str:
    return (
        f"SELECT {COLS}, sum({SIGN_SQL}) AS _n FROM house_history WHERE {where} "
        f"GROUP BY ALL HAVING sum({SIGN_SQL}) > 0"
    )


def snapshot(where: str) -> str:
    return f"SELECT {COLS} FROM (SELECT *, unnest(range(CAST(_n AS BIGINT))) AS _i FROM ({snapshot_counts(where)}))"


def newest(table: str, order: Sequence[str]) -> str:
    """The record columns of every house's row that comes last in ``order`` (nulls lowest)."""
    last = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (
        f"SELECT {COLS} FROM {table} WHERE house_id IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY {last}) = 1"
    )


def latest_snapshot() -> str:
    return snapshot("_commit_version <= (SELECT max(_commit_version) FROM house_history)")


def preprocess(source: str, stats: str = "SELECT * FROM _src") -> str:
    """Feature rows of the first price spec over ``source``, filled with the statistics of ``stats``."""
    cats = ", ".join("coalesce(mas_vnr_type, 'None') AS mas_vnr_type" if c == "mas_vnr_type" else c for c in CATEGORICAL_V1)
    lot = parse("lot_frontage")
    return (
        f"WITH _src AS ({source}), _stats AS (SELECT avg({lot}) AS _m FROM ({stats})) "
        f"SELECT {cats}, coalesce({lot}, _stats._m) AS lot_frontage, lot_area, overall_qual, "
        f"overall_cond, year_built, year_remod_add, coalesce({no_nan('mas_vnr_area')}, 0.0) AS mas_vnr_area, "
        f"total_bsmt_sf, gr_liv_area, garage_cars, sale_price, CAST(house_id AS VARCHAR) AS house_id "
        f"FROM _src, _stats"
    )


def multiset_changes(old: str, new: str) -> str:
    """Inserts and deletes that turn rows ``old`` into rows ``new``."""
    return (
        f"WITH _d AS (SELECT {COLS}, sum(_w) AS _d FROM ("
        f"SELECT {COLS}, -1 AS _w FROM ({old}) UNION ALL SELECT {COLS}, 1 AS _w FROM ({new})) GROUP BY ALL) "
        f"SELECT {COLS}, 'insert' AS _change_type FROM (SELECT *, unnest(range(CAST(_d AS BIGINT))) FROM _d WHERE _d > 0) "
        f"UNION ALL SELECT {COLS}, 'delete' AS _change_type FROM (SELECT *, unnest(range(CAST(-_d AS BIGINT))) FROM _d WHERE _d < 0)"
    )
