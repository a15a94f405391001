"""Stated confidence turned into expected accuracy."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from triagekit.operators.calibration import apply_calibration, learn_calibration
from triagekit.plans import confidence_jobs as cj


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_matches_sql(cj.calibrate_confidence(spark, root), cj.CALIBRATE_CONFIDENCE_SQL, root)


def test_steps_between_and_outside_seen_levels(spark, scratch):
    judged = [(10.0, False), (10.0, True), (20.0, False), (50.0, True), (50.0, True), (50.0, False), (90.0, True), (None, True)]
    assert learn_calibration(spark.createDataFrame(judged, "confidence DOUBLE, match BOOLEAN"), f"{scratch}/model")
    asked = spark.createDataFrame([(c,) for c in (1.0, 10.0, 19.5, 49.9, 50.0, 89.0, 90.0, 100.0, None)], "confidence DOUBLE")
    got = {r.confidence: r.probability for r in apply_calibration(asked, f"{scratch}/model").collect()}
    third = pytest.approx(1 / 3)
    assert got == {1.0: third, 10.0: third, 19.5: third, 49.9: third, 50.0: pytest.approx(2 / 3), 89.0: pytest.approx(2 / 3),
                   90.0: 1.0, 100.0: 1.0, None: None}


def test_nothing_learned_accepts_nothing(spark, sf0001):
    got = cj.calibrate_confidence(spark, sf0001, learn_from="no such run").collect()
    assert got and all(r.probability is None and r.accept is False for r in got)


def test_some_labels_need_no_check(spark, sf001):
    accepted = {r.accept for r in cj.calibrate_confidence(spark, sf001, bar=0.5).collect()}
    assert accepted == {True, False}
