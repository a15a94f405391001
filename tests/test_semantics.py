"""Hand-made cases for the comparison, lookup and ordering rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from triagekit.operators import evaluation as ev
from triagekit.operators.lookups import with_business_parent, with_division
from triagekit.operators.predictions import match_expr, with_alias
from triagekit.operators.ranking import rank_large_groups, rank_rows


def _pairs(spark, rows, by=False):
    schema = "batch STRING, gt_category_2 STRING, prediction STRING" if by else "gt_category_2 STRING, prediction STRING"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("match", match_expr("gt_category_2", "prediction"))


def test_null_sides_are_mismatches_but_leave_pair_reports(spark):
    scored = _pairs(spark, [("A", "A"), ("A", "B"), ("A", None), (None, None)])
    totals = ev.pair_totals(scored)
    acc = ev.accuracy_report(totals).first()
    assert (acc.total_records, acc.total_matches, acc.total_mismatches, acc.null_rows) == (4, 1, 3, 2)
    report = {(r.report, r.pair): r.percentage for r in ev.pair_report(totals).collect()}
    assert report == {("match", "A ; A"): 100.0, ("mismatch", "A ; B"): 100.0}


def test_pooled_accuracy_is_not_a_mean_of_runs(spark):
    scored = _pairs(spark, [("f1", "A", "A"), ("f2", "A", "B"), ("f2", "B", "C"), ("f2", "C", "A")], by=True)
    acc = ev.accuracy_report(ev.pair_totals(scored)).first()
    assert acc.match_percentage == 25.0 and acc.match_text == "25.00%"


def test_empty_run_gives_zero_counts_and_null_percentages(spark):
    scored = _pairs(spark, [])
    acc = ev.accuracy_report(ev.pair_totals(scored)).first()
    assert (acc.total_records, acc.total_matches, acc.match_percentage, acc.match_text) == (0, 0, None, None)


def test_alias_replaces_only_whole_values(spark):
    aliases = spark.createDataFrame([("Store - Queue", "Store - Long Queue")], "alias STRING, label STRING")
    df = spark.createDataFrame([("Store - Queue",), ("Store - Queue (old)",), (None,)], "m STRING")
    got = [r.p for r in with_alias(df, aliases, "m", "p").collect()]
    assert sorted(got, key=str) == sorted(["Store - Long Queue", "Store - Queue (old)", None], key=str)


def test_business_parent_first_by_ordinal_and_never_adds_rows(spark):
    tree = spark.createDataFrame(
        [(1, "D1", "P1", "Promo - Voucher Failed!"), (2, "D2", "P2", "promo  voucher failed"),
         (3, "D3", "P3", "Other")], "ordinal BIGINT, division STRING, parent STRING, child STRING")
    preds = spark.createDataFrame([("Promo - Voucher Failed",), ("Unknown",), (None,)], "prediction STRING")
    got = {r.prediction: r.ai_category_1 for r in with_business_parent(preds, tree).collect()}
    assert got == {"Promo - Voucher Failed": "P1", "Unknown": None, None: None}
    assert with_business_parent(preds, tree).count() == 3


def test_cleaned_label_finds_first_parent(spark):
    tree = spark.createDataFrame(
        [(1, "D1", "P1", "Late Delivery"), (2, "D2", "P2", "late delivery!")],
        "ordinal BIGINT, division STRING, parent STRING, child STRING")
    preds = spark.createDataFrame([("LATE DELIVERY!",), ("late delivery",), ("LATE-DELIVERY",)], "prediction STRING")
    got = {r.prediction: r.ai_category_1 for r in with_business_parent(preds, tree).collect()}
    # A hyphen is deleted, not turned into a space.
    assert got == {"LATE DELIVERY!": "P1", "late delivery": "P1", "LATE-DELIVERY": None}


def test_nested_lookup_takes_last_division(spark):
    tree = spark.createDataFrame(
        [(1, "Ops", "P1", "Leaf"), (2, "Retail", "P2", "leaf")],
        "ordinal BIGINT, division STRING, parent STRING, child STRING")
    preds = spark.createDataFrame([("LEAF",)], "prediction STRING")
    row = with_division(preds, tree).first()
    assert (row.leaf, row.division) == ("leaf", "retail")


def test_least_confident_first_with_nulls_last(spark):
    rows = spark.createDataFrame([(1, 1, 90.0), (1, 2, None), (1, 3, 10.0)], "pair_rank INT, row_no BIGINT, c DOUBLE")
    for rank in (rank_rows, rank_large_groups):
        ranked = rank(rows, ["pair_rank"], [F.col("c").asc_nulls_last(), F.col("row_no").asc()], "row_rank")
        assert [r.c for r in ranked.orderBy("row_rank").collect()] == [10.0, 90.0, None]


def test_ranking_spreads_one_large_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 7 > 0, 0).alias("g"), F.col("id"))
    ranked = rank_large_groups(rows, ["g"], [F.col("id").desc()], "r", num_partitions=11)
    got = {(r.g, r.id): r.r for r in ranked.collect()}
    for g in (0, None):
        ids = sorted((i for (gg, i) in got if gg == g), reverse=True)
        assert [got[(g, i)] for i in ids] == list(range(1, len(ids) + 1))


def test_invalid_match_mode_fails(spark):
    import pytest

    with pytest.raises(ValueError):
        ev.filter_match_status(_pairs(spark, [("A", "A")]), "both")
