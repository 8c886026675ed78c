"""The keyed table: interrupted commits, repeated and null keys, new columns, whole-table versions."""

from __future__ import annotations

import pytest
from tests.compare import duck, assert_same

SCHEMA = "house_id long, v string"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_restored_table_and_its_changes(spark, request, folder):
    from hearth.plans import history

    tables = request.getfixturevalue(folder)
    assert_same(history.restore_version_changes(spark, tables), duck(tables), history.RESTORE_VERSION_CHANGES_SQL)
