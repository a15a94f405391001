"""Taxonomy jobs against their reference SQL, plus hand-made sheet cases."""

from __future__ import annotations

import pytest
from triagekit.operators import taxonomy as tx


def _sheet(spark, rows):
    return spark.createDataFrame(
        rows, "row_no BIGINT, level_1 STRING, level_1_description STRING, level_2 STRING, level_2_description STRING"
    )


def test_fill_before_drop_keeps_child_under_its_parent(spark):
    # A parent named only on a row without child still owns the rows below it.
    sheet = _sheet(spark, [
        (1, "P", "p", "x", "dx"), (2, None, None, "y", "dy"), (3, "Q", "q", None, None), (4, None, None, "z", "dz"),
    ])
    got = {r.parent: list(r.children) for r in tx.children_by_parent(sheet).collect()}
    assert got == {"P": ["X", "Y"], "Q": ["Z"]}


def test_repeated_label_takes_last_description_once(spark):
    sheet = _sheet(spark, [(1, "P", "p", "a_b", "first"), (2, None, None, "A B", "second")])
    rows = tx.label_descriptions(sheet).where("level = 2").collect()
    assert [(r.label, r.description) for r in rows] == [("A B", "second")]


def test_level2_menu_text(spark):
    sheet = _sheet(spark, [(1, "P", "p", "b", "db"), (2, None, None, "a", "da")])
    row = tx.level2_menus(sheet).collect()[0]
    assert row.menu == "1. A\n\tda\n\n2. B\n\tdb\n\n"
    assert row.option_count == 2
