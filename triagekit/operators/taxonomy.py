"""Compile the typed label sheet into descriptions, routing edges and menus.

The sheet is a small fixed table ordered by ``row_no``: parents are named only
on the first row of their group, child labels are typed in mixed spellings.
Order-dependent steps (fill-down, last description wins, first appearance)
use windows ordered by ``row_no``; the sheet is small enough for such a
window to run as one task. Everything produced here is a small dimension that
later jobs broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.text import clean_label, has_edge_space, normalize_label

SHEET_COLUMNS = ("level_1", "level_1_description", "level_2", "level_2_description")


def _down(order: str = "row_no") -> Window:
    return Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(sheet: DataFrame, columns=SHEET_COLUMNS, order: str = "row_no") -> DataFrame:
    """Each null cell takes the nearest non-null value above it in its column."""
    return sheet.select(
        order,
        *[F.last(c, ignorenulls=True).over(_down(order)).alias(c) if c in columns else F.col(c)
          for c in sheet.columns if c != order],
    )


def with_filled_parent(sheet: DataFrame) -> DataFrame:
    """Add ``filled_level_1`` / ``filled_level_1_description`` (fill-down) and
    ``parent`` (upper case of the filled level_1; null above the first parent)."""
    return (
        sheet.withColumn("filled_level_1", F.last("level_1", ignorenulls=True).over(_down()))
        .withColumn("filled_level_1_description", F.last("level_1_description", ignorenulls=True).over(_down()))
        .withColumn("parent", F.upper("filled_level_1"))
        .withColumn("child", normalize_label("level_2"))
    )


def kept_edges(sheet: DataFrame) -> DataFrame:
    """Sheet rows that define a routing edge: a parent above them and a
    described child. Columns: row_no, parent, child, level_2_description,
    filled_level_1_description."""
    filled = with_filled_parent(sheet)
    return filled.where(
        F.col("parent").isNotNull() & F.col("level_2").isNotNull() & F.col("level_2_description").isNotNull()
    ).select("row_no", "parent", "child", "level_2_description", "filled_level_1_description")


def rejected_rows(sheet: DataFrame) -> DataFrame:
    """Rows above the first named parent: they belong to no parent."""
    return with_filled_parent(sheet).where(F.col("parent").isNull()).select("row_no", *SHEET_COLUMNS)


def label_descriptions(sheet: DataFrame) -> DataFrame:
    """One description per normalized label and level; the last typed wins.

    Level 1 is ordered by first appearance, level 2 by label.
    """
    lvl1 = sheet.where(F.col("level_1").isNotNull() & F.col("level_1_description").isNotNull()).groupBy(
        F.upper("level_1").alias("label")
    ).agg(F.max_by("level_1_description", "row_no").alias("description"), F.min("row_no").alias("first"))
    lvl1 = lvl1.select(F.lit(1).alias("level"), "label", "description",
                       F.row_number().over(Window.orderBy("first")).alias("ordinal"))
    lvl2 = sheet.where(F.col("level_2").isNotNull() & F.col("level_2_description").isNotNull()).groupBy(
        normalize_label("level_2").alias("label")
    ).agg(F.max_by("level_2_description", "row_no").alias("description"))
    lvl2 = lvl2.select(F.lit(2).alias("level"), "label", "description",
                       F.row_number().over(Window.orderBy("label")).alias("ordinal"))
    return lvl1.unionByName(lvl2).select(
        F.col("level").cast("int"), "label", "description", F.col("ordinal").cast("int")
    )


def children_by_parent(sheet: DataFrame) -> DataFrame:
    """Each parent's children in sheet order, repeats kept, and the parent's
    ordinal by its first kept row."""
    edges = kept_edges(sheet)
    grouped = edges.groupBy("parent").agg(
        F.sort_array(F.collect_list(F.struct("row_no", "child"))).alias("_items"), F.min("row_no").alias("_first")
    )
    return grouped.select(
        "parent",
        F.transform("_items", lambda x: x["child"]).alias("children"),
        F.row_number().over(Window.orderBy("_first")).cast("int").alias("ordinal"),
    )


def distinct_edges(sheet: DataFrame) -> DataFrame:
    """Distinct (parent, child) edges with the first row that typed them."""
    return kept_edges(sheet).groupBy("parent", "child").agg(F.min("row_no").alias("first_row"))


def child_candidates(sheet: DataFrame) -> DataFrame:
    """The described level-2 labels of each parent, numbered in label order."""
    desc = label_descriptions(sheet).where(F.col("level") == 2).select(
        F.col("label").alias("child"), "description"
    )
    joined = distinct_edges(sheet).join(desc, "child", "inner")
    return joined.select(
        "parent", "child", "description",
        F.row_number().over(Window.partitionBy("parent").orderBy("child")).cast("int").alias("option_no"),
    )


def level1_menu(sheet: DataFrame) -> DataFrame:
    """The numbered parent menu: ``i. LABEL:description`` and a blank line
    each; also the option labels in menu order."""
    lvl1 = label_descriptions(sheet).where(F.col("level") == 1)
    items = F.sort_array(F.collect_list(F.struct("ordinal", "label", "description")))
    text = F.array_join(
        F.transform(items, lambda x: F.concat(x["ordinal"].cast("string"), F.lit(". "), x["label"], F.lit(":"),
                                              x["description"], F.lit("\n\n"))),
        "",
    )
    return lvl1.agg(text.alias("menu"), F.count(F.lit(1)).cast("int").alias("option_count"),
                    F.transform(items, lambda x: x["label"]).alias("options"))


def level2_menus(sheet: DataFrame) -> DataFrame:
    """One numbered child menu per parent: ``i. LABEL``, LF, TAB, description,
    two LF. Lists only described children, in label order. Also returns the
    ordered option labels."""
    cands = child_candidates(sheet)
    items = F.sort_array(F.collect_list(F.struct("option_no", "child", "description")))
    text = F.array_join(
        F.transform(items, lambda x: F.concat(x["option_no"].cast("string"), F.lit(". "), x["child"], F.lit("\n\t"),
                                              x["description"], F.lit("\n\n"))),
        "",
    )
    menus = cands.groupBy("parent").agg(
        text.alias("menu"), F.count(F.lit(1)).cast("int").alias("option_count"),
        F.transform(items, lambda x: x["child"]).alias("options"),
    )
    parents = children_by_parent(sheet).select("parent")
    return parents.join(menus, "parent", "left").select(
        "parent",
        F.coalesce("menu", F.lit("")).alias("menu"),
        F.coalesce("option_count", F.lit(0)).cast("int").alias("option_count"),
        F.coalesce("options", F.array().cast("array<string>")).alias("options"),
    )


def compiled_edges(sheet: DataFrame) -> DataFrame:
    """The routing table: one row per distinct (parent, child) edge with both
    descriptions and ordinals."""
    edges = kept_edges(sheet)
    named = with_filled_parent(sheet).where(F.col("level_1").isNotNull())
    parent_desc = named.groupBy("parent").agg(
        F.max_by("filled_level_1_description", "row_no").alias("parent_description")
    )
    child_desc = label_descriptions(sheet).where(F.col("level") == 2).select(
        F.col("label").alias("child"), F.col("description").alias("child_description")
    )
    parents = children_by_parent(sheet).select("parent", F.col("ordinal").alias("parent_ordinal"))
    pairs = edges.groupBy("parent", "child").agg(F.min("row_no").alias("first_row"))
    pairs = pairs.withColumn(
        "child_ordinal", F.row_number().over(Window.partitionBy("parent").orderBy("first_row")).cast("int")
    )
    return (
        pairs.join(parents, "parent").join(parent_desc, "parent", "left").join(child_desc, "child", "left")
        .select("parent", "parent_description", "child", "child_description", "parent_ordinal", "child_ordinal")
    )


def validation_problems(sheet: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every (row, problem) in the sheet that would silently change the menus
    or the reporting translation."""
    rows = with_filled_parent(sheet)
    child_parents = rows.where(F.col("child").isNotNull()).groupBy("child").agg(
        F.countDistinct("parent").alias("_parents")
    )
    child_descs = rows.where(F.col("child").isNotNull()).groupBy("child").agg(
        F.countDistinct("level_2_description").alias("_descs")
    )
    keys = crosswalk.select(F.col("model_label").alias("_key")).distinct()
    r = (
        rows.join(child_parents, "child", "left").join(child_descs, "child", "left")
        .join(keys, F.col("child") == F.col("_key"), "left")
    )
    checks = [
        ("no_parent", F.col("parent").isNull()),
        ("no_child", F.col("level_2").isNull()),
        ("no_description", F.col("level_2").isNotNull() & F.col("level_2_description").isNull()),
        ("edge_space", F.coalesce(has_edge_space("level_1"), F.lit(False))
         | F.coalesce(has_edge_space("level_2"), F.lit(False))),
        ("many_parents", F.coalesce(F.col("_parents") > 1, F.lit(False))),
        ("description_conflict", F.coalesce(F.col("_descs") > 1, F.lit(False))),
        ("unmapped", F.col("child").isNotNull() & F.col("level_2_description").isNotNull() & F.col("_key").isNull()),
    ]
    flagged = r.select(
        "row_no",
        F.coalesce(F.col("child"), F.upper("level_1")).alias("label"),
        F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])).alias("problem"),
    )
    return flagged.where(F.col("problem").isNotNull()).select("row_no", "problem", "label")


def gap_report(sheet: DataFrame, crosswalk: DataFrame, business_tree: DataFrame, tickets: DataFrame) -> DataFrame:
    """Gaps between the routing sheet, the crosswalk, the business tree and the
    ticket classes that make a match impossible."""
    routed = kept_edges(sheet).select("child").distinct()
    parents = children_by_parent(sheet).select(F.col("parent").alias("label"))
    keys = crosswalk.select(F.col("model_label").alias("label")).distinct()
    reporting = crosswalk.select(F.col("reporting_label").alias("label")).distinct()
    no_crosswalk = routed.select(F.col("child").alias("label")).join(keys, "label", "left_anti")
    unrouted = keys.join(routed.select(F.col("child").alias("label")), "label", "left_anti").join(
        parents, "label", "left_anti")
    tree_keys = business_tree.select(clean_label("child").alias("_k")).distinct()
    no_parent = reporting.join(tree_keys, clean_label("label") == F.col("_k"), "left_anti")
    classes = tickets.where(F.col("category_2").isNotNull()).groupBy(F.col("category_2").alias("label")).agg(
        F.count(F.lit(1)).alias("tickets"))
    unreportable = classes.join(reporting, "label", "left_anti")
    none = F.lit(None).cast("long").alias("tickets")
    return (
        no_crosswalk.select(F.lit("no_crosswalk").alias("gap"), "label", none)
        .unionByName(unrouted.select(F.lit("unrouted_key").alias("gap"), "label", none))
        .unionByName(no_parent.select(F.lit("no_business_parent").alias("gap"), "label", none))
        .unionByName(unreportable.select(F.lit("unreportable_class").alias("gap"), "label", "tickets"))
    )
