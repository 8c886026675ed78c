from __future__ import annotations

import pytest

from hearth.functions.numbers import parse_number
from hearth.functions.times import utc_month


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_months_are_utc_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = spark.sql("select timestamp_seconds(s) t from values (1706745599), (1706745600), (-1), (null) v(s)")
        got = [r[0] for r in rows.select(utc_month("t").cast("long")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1704067200, 1706745600, -2678400, None]


def test_a_final_line_break_is_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("71\n",), ("71",)], "t string")
    assert [r[0] for r in rows.select(parse_number("t")).collect()] == [None, 71.0]
