"""Headed CSV files with quoted, multi-line text cells.

Transcripts hold newlines, quotes, commas, tabs and edge spaces, so every
field is quoted, quotes are escaped by doubling, edge white space is kept, and
null is written as a NUL character so that it stays distinct from an empty
string. Timestamps keep their microseconds.

A folder of CSV files is read with one scan per distinct header, each file's
columns aligned by name (Spark alone aligns by position), and the file name
kept as ``batch``. Tasks share files that are too large for one of them.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from triagekit.functions.text import sanitize_text
from triagekit.sources.csv_splits import SPLIT_BYTES, read_csv_rows

NULL_MARK = "\u0000"
# Cells that spreadsheet exports write for a missing value.
NULL_TOKENS = ("", "N/A", "NA", "n/a", "NULL", "null", "None", "NaN", "nan")
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": NULL_MARK,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def snake_case(name: str) -> str:
    """``ticket.id`` -> ``ticket_id``, ``Level 2 (MH)`` -> ``level_2_mh``: runs of
    anything but letters and digits become one underscore, lower case."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def sanitize_strings(df: DataFrame) -> DataFrame:
    """Apply the line-end rule to every string column."""
    return df.select(
        *[
            sanitize_text(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def write_csv_quoted(df: DataFrame, path: str, sanitize: bool = False, mode: str = "errorifexists",
                     null_value: str = NULL_MARK) -> None:
    """Write headed CSV files with every field quoted. Exports for other tools
    pass an empty ``null_value``; they cannot tell a null from an empty string."""
    if sanitize:
        df = sanitize_strings(df)
    df.write.mode(mode).options(**_COMMON).options(quoteAll=True, nullValue=null_value).csv(path)


def shared_line_end(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> str | None:
    """The line end, LF or CRLF, of a file that several tasks should read.

    None for files of at most ``split_bytes``, folders and patterns, and for
    what only one task can read: packed files, and those whose first line is
    blank or ends with a lone CR.
    """
    jvm, fs, jpath = hadoop_fs(spark, path)
    if not fs.isFile(jpath) or fs.getFileStatus(jpath).getLen() <= split_bytes:
        return None
    if jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(jpath):
        return None
    stream = fs.open(jpath)
    try:
        line = jvm.java.util.Scanner(stream, "UTF-8").findWithinHorizon("\\A[^\r\n]+\r?\n", 1 << 20)
    finally:
        stream.close()
    return line and line[len(line.rstrip("\r\n")):]


def _scans(spark: SparkSession, paths: Sequence[str], schema: StructType, mode: str,
           split_bytes: int) -> Iterator[tuple[DataFrame, Column]]:
    """Rows and the column that names their file: one scan for all files that
    one task each can read, and one for each larger file."""
    ends = {path: shared_line_end(spark, path, split_bytes) for path in paths}
    if small := [path for path in paths if not ends[path]]:
        options = {**_COMMON, "multiLine": True, "mode": mode, "enforceSchema": True}
        yield spark.read.schema(schema).options(**options).csv(small), F.col("_metadata.file_name")
    cells = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(schema.fields))
    options = {k: str(v) for k, v in _COMMON.items() if k != "header"} | {"mode": mode}
    for path in paths:
        if ends[path]:
            rows = read_csv_rows(spark, path, ends[path], split_bytes).select(F.from_csv("row", cells, options).alias("r"))
            yield (rows.select(*[F.col(f"r.c{i}").alias(f.name) for i, f in enumerate(schema.fields)]),
                   F.lit(hadoop_fs(spark, path)[2].toUri().toString().rsplit("/", 1)[-1]))


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType,
             placeholders: bool = False, file_col: str | None = None, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read headed CSV under a declared schema; malformed rows fail the job.

    With ``placeholders``, string cells holding the usual null tokens
    (``NA``, ``N/A``, ``null``, ``None``, blank) become null, as a spreadsheet
    export would mean them. ``file_col`` names a column for the file name.
    Files named in ``path`` that exceed ``split_bytes`` are shared by several tasks.
    """
    parts = []
    for df, file_name in _scans(spark, [path] if isinstance(path, str) else list(path), schema, "FAILFAST", split_bytes):
        if placeholders:
            from triagekit.functions.text import null_placeholder

            df = df.select(
                *[
                    null_placeholder(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                    for f in df.schema.fields
                ]
            )
        parts.append(df.withColumn(file_col, file_name) if file_col else df)
    return reduce(DataFrame.unionAll, parts)


def read_csv_columns(spark: SparkSession, path: str, schema: StructType, columns: Sequence[str]) -> DataFrame:
    """Read only the named columns; the projection prunes the rest."""
    return read_csv(spark, path, schema).select(*columns)


def read_named_columns(spark: SparkSession, path: str, columns: dict[str, str],
                       null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Read the columns named in ``columns`` (header name to type), wherever they stand.

    A cell that is exactly one of ``null_tokens`` is null; other cells stay as
    they are. A name that the header lacks is an error.
    """
    header = spark.read.options(**_COMMON).option("multiLine", True).csv(path)
    if shared_line_end(spark, path):
        header = next(_scans(spark, [path], header.schema, "PERMISSIVE", SPLIT_BYTES))[0]
    missing = set(columns) - set(header.columns)
    if missing:
        raise ValueError(f"{path} has no columns {sorted(missing)}")
    cells = {name: F.col(f"`{name}`") for name in columns}
    return header.select(*[
        F.when(~cell.isin(*null_tokens), cell).cast(columns[name]).alias(name) for name, cell in cells.items()])


def hadoop_fs(spark: SparkSession, folder: str):
    """The JVM, the file system of ``folder`` and its path there."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_csv_files(spark: SparkSession, folder: str, suffix: str = ".csv") -> list[str]:
    """Files directly in ``folder`` (not subfolders) whose name ends in ``suffix``."""
    _, fs, jpath = hadoop_fs(spark, folder)
    return sorted(
        st.getPath().toString()
        for st in fs.listStatus(jpath)
        if st.isFile() and st.getPath().getName().endswith(suffix)
    )


def read_header(spark: SparkSession, file_path: str) -> tuple[str, ...]:
    """Column names on the first line of a CSV file; none if the file is empty."""
    jvm, fs, _ = hadoop_fs(spark, file_path)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(file_path))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return tuple(next(csv.reader(io.StringIO(line)), ()))


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType, batch_col: str = "batch",
                    placeholders: bool = False, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read every ``.csv`` file directly in ``folder``, aligning columns by name.

    Files are grouped by header; each group is read under a schema that follows
    that header's order, and files above ``split_bytes`` are shared by several
    tasks. Header names are matched in snake case, so ``ticket.id`` fills
    ``ticket_id``. Columns a file lacks are null; unknown columns are dropped,
    and so are empty files. ``batch_col`` holds the file name.
    """
    files = list_csv_files(spark, folder)
    if not files:
        raise FileNotFoundError(f"no .csv files in {folder}")
    by_type = {f.name: f for f in schema.fields}
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in files:
        if header := read_header(spark, path):
            groups.setdefault(tuple(snake_case(h) for h in header), []).append(path)
    if not groups:
        raise ValueError(f"all .csv files in {folder} are empty")
    parts = []
    for header, paths in sorted(groups.items()):
        file_schema = StructType(
            [by_type[name] if name in by_type else StructField(name, StringType()) for name in header]
        )
        df = read_csv(spark, paths, file_schema, placeholders, batch_col, split_bytes)
        parts.append(
            df.select(
                batch_col,
                *[
                    F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in schema.fields
                ],
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
