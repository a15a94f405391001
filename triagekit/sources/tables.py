"""Declared schemas of the project tables and a validating Parquet reader.

Every job reads its inputs through :func:`read_table`, which checks the file's
column names and types against the declaration before any data is scanned, so
a renamed or retyped column fails loudly instead of producing null-filled
reports. Column pruning and filters still reach the Parquet scan because the
reader only adds a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column names and types of each table, in file order.
TABLE_DDL: dict[str, str] = {
    "taxonomy_sheet": (
        "row_no BIGINT, level_1 STRING, level_1_description STRING, "
        "level_2 STRING, level_2_description STRING"
    ),
    "crosswalk": "model_label STRING, reporting_label STRING",
    "business_tree": "ordinal BIGINT, division STRING, parent STRING, child STRING",
    "aliases": "alias STRING, label STRING",
    "tickets": (
        "ticket_id BIGINT, opened_at TIMESTAMP_NTZ, exported_at TIMESTAMP_NTZ, "
        "channel STRING, text STRING, category_1 STRING, category_2 STRING, "
        "department STRING, old_category_2 STRING"
    ),
    "run_results": (
        "run_id STRING, ticket_id BIGINT, row_no BIGINT, gt_category_1 STRING, "
        "gt_category_2 STRING, gt_department STRING, summary STRING, level_1 STRING, "
        "level_2 STRING, level_1_scored STRING, level_2_scored STRING, "
        "finished_at TIMESTAMP_NTZ"
    ),
    "model_calls": (
        "run_id STRING, ticket_id BIGINT, call_no INT, stage STRING, model STRING, "
        "created BIGINT, received BIGINT, prompt_tokens BIGINT, "
        "completion_tokens BIGINT, total_tokens BIGINT"
    ),
    "summaries": (
        "ticket_id BIGINT, prompt_version STRING, model STRING, summary STRING, "
        "prompt_tokens BIGINT, completion_tokens BIGINT, total_tokens BIGINT, "
        "written_at TIMESTAMP_NTZ"
    ),
    "reviews": "ticket_id BIGINT, wrong_gt STRING, reviewer STRING, reviewed_at TIMESTAMP_NTZ",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def table_schema(name: str) -> StructType:
    """The declared schema of a table as a StructType."""
    return StructType.fromDDL(TABLE_DDL[name])


def table_columns(name: str) -> list[str]:
    """Column names of a table in file order (no session needed)."""
    return [part.strip().split(" ", 1)[0] for part in TABLE_DDL[name].split(",")]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(df: DataFrame, expected: StructType, what: str) -> None:
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` and return exactly its declared columns."""
    expected = table_schema(name)
    df = spark.read.parquet(table_path(root, name))
    check_schema(df, expected, name)
    return df.select(*[f.name for f in expected.fields])
