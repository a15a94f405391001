"""The model-call stage: a partition-parallel ``mapInArrow`` over requests.

Rules the stage follows, because Catalyst does not know a call is expensive:

* Rows are hash-partitioned on their key before the stage, which spreads the
  calls and fixes which partition a key lands in.
* Prompts and menus are added after that exchange: a constant prompt travels
  with the function, and child menus are joined to the spread rows.
* Rows that need no call (no menu to choose from, nothing to summarize) pass
  through inside the function; the stage is never guarded by ``when``.
* Each task appends every reply to a journal on shared storage as it arrives.
  A retried task, or a restarted run given the same journal, reads along in it
  and repeats no answered call; failed calls are made again.
* A task turns only a few hundred rows at a time into Python objects, so its
  memory does not grow with the rows it is given.
* Callers write the stage output once and read it back before branching.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triagekit.backends.base import REPLY_COLUMNS, REPLY_DDL, BackendFactory
from triagekit.backends.journal import CALL_ROWS, Journal, python_address
from triagekit.sources.csv_io import hadoop_fs

_SHIPPED: set[str] = set()

# Rows whose texts and replies a task holds as Python objects at a time.
HELD_ROWS = 8 * CALL_ROWS

# Session setting for the number of partitions that make model calls; with a
# backend's per-task concurrency it sets the request rate against a service.
PARTITIONS_KEY = "triagekit.model.partitions"

# Session setting for a folder that holds the journals instead of the session's
# shared folder, for storage that only Spark can open.
JOURNAL_KEY = "triagekit.model.journal"


def ship_package(spark) -> None:
    """Make the package importable by Python workers on every executor.

    An installed package is already importable everywhere. A source checkout
    is zipped and added to the job; the archive is placed in the session's
    shared work folder so that every executor can fetch it.
    """
    app = spark.sparkContext.applicationId
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if app in _SHIPPED or "site-packages" in package_dir:
        return
    from triagekit.session import work_root

    local_dir = tempfile.mkdtemp(prefix="triagekit-py-")
    archive = os.path.join(local_dir, "triagekit.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    shared = f"{work_root(spark)}/pyfiles/{uuid.uuid4().hex[:12]}/triagekit.zip"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(shared)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.copyFromLocalFile(True, True, jvm.org.apache.hadoop.fs.Path(archive), target)
    os.rmdir(local_dir)
    spark.sparkContext.addPyFile(shared)
    _SHIPPED.add(app)


_INT_COLUMNS = ("prompt_tokens", "completion_tokens", "total_tokens", "created", "received")


def _plain(v):
    """None for any missing value (None, NaN, pd.NA), the value otherwise."""
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and v != v:
        return None
    return v


def _request_key(keys: list, system, user, options, cap) -> str:
    h = hashlib.sha1()
    for part in (*keys, system, user, None if options is None else "\x1f".join(options), cap):
        h.update(repr(part).encode("utf-8"))
        h.update(b"\x1e")
    return h.hexdigest()


def _open_journal(spark, path: str, partitions: int) -> tuple[str, int]:
    """The journal's address for executors, and the number of partitions to use:
    that of the unfinished run which began it, so each task finds its replies."""
    elsewhere = spark.conf.get(JOURNAL_KEY, None)
    if elsewhere:
        path = f"{elsewhere.rstrip('/')}/{hashlib.sha1(path.encode()).hexdigest()}"
    _, fs, folder = hadoop_fs(spark, path)
    begun = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    uri = fs.makeQualified(folder).toUri()
    address = python_address(f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getRawPath()}")
    return address, int(begun[0].rsplit("-", 1)[1]) if begun else partitions


def _arriving(backend, request: pd.DataFrame):
    """Replies by position, each as soon as the backend has it."""
    if hasattr(backend, "arriving"):
        yield from backend.arriving(request)
    else:
        yield from enumerate(backend.complete(request)[list(REPLY_COLUMNS)].to_dict("records"))


def call_model(df: DataFrame, factory: BackendFactory, *, keys: Sequence[str], system: str, user: str,
               max_tokens: int, options: Sequence[str] | None = None, menus: DataFrame | None = None,
               menu_of: str | None = None, carry: Sequence[str] = (), journal: str | None = None,
               num_partitions: int | None = None, options_of: str | None = None, due: str | None = None) -> DataFrame:
    """Run one model call per row whose ``user`` text is not null and, if ``due`` names a column, for which it is true.

    ``options`` are the answers to choose from. Where they depend on the row,
    ``menus(parent, menu, options)`` holds them: the row whose ``parent``
    equals the column ``menu_of`` fills ``{context}`` in the prompt, and rows
    without one make no call. Where every row has its own, the column
    ``options_of`` holds them, and ``{context}`` lists them. Calls run in ``num_partitions`` tasks (default:
    the session setting ``triagekit.model.partitions``, else the default
    parallelism).

    Returns the key columns, the ``carry`` columns unchanged, ``called`` and
    the reply columns (reply, model, token counts, created, received, error);
    rows without a call have null replies and ``called = false``.
    """
    spark = df.sparkSession
    ship_package(spark)
    configured = spark.conf.get(PARTITIONS_KEY, None)
    tasks = num_partitions or (int(configured) if configured else spark.sparkContext.defaultParallelism)
    if journal:
        journal, tasks = _open_journal(spark, journal, tasks)
    carry = [c for c in carry if c not in keys]
    passed = [*keys, *carry]
    reply_fields = list(StructType.fromDDL(REPLY_DDL.replace("text STRING", "reply STRING")))
    clash = {f.name for f in reply_fields} & set(carry)
    if clash:
        raise ValueError(f"carried columns clash with reply columns: {sorted(clash)}")
    out_schema = StructType([df.schema[c] for c in passed] + [StructType.fromDDL("called BOOLEAN")[0]] + reply_fields)

    # A text that is returned anyway moves once.
    request = user if user in passed else "_request"
    spread = df.select(*passed, *([F.col(user).alias(request)] if request not in passed else []),
                       *([F.col(due).alias("_due")] if due else []), *([F.col(menu_of).alias("_menu_of")] if menu_of else []),
                       *([F.col(options_of).alias("_own_options")] if options_of else []))
    spread = spread.withColumn("_at", F.xxhash64(*keys)).repartition(tasks, *keys)
    by_row = menus is not None
    if by_row:
        # One menu for each parent of the label sheet; the parents themselves fit in a prompt.
        lookup = menus.select(F.col("parent").alias("_parent"), F.col("menu").alias("_menu"),
                              F.col("options").alias("_options"))
        spread = spread.join(F.broadcast(lookup), F.col("_menu_of") == F.col("_parent"), "left")
    if journal:
        spread = spread.sortWithinPartitions("_at")
    fixed = None if options is None else list(options)

    def run(batches):
        from pyspark import TaskContext

        backend = factory()
        book = Journal(journal, TaskContext.get().partitionId(), tasks)
        last: dict[str, dict] = {}  # replies to the key that the rows before ended with, which may go on
        for batch in batches:
            for start in range(0, batch.num_rows, HELD_ROWS):
                answered, last = answer(batch.slice(start, HELD_ROWS), backend, book, last)
                yield answered
        book.close()

    def answer(batch, backend, book, last):
        size = batch.num_rows
        keys_by_row = list(zip(*[batch.column(k).to_pylist() for k in keys]))
        places = batch.column("_at").to_pylist()
        users = batch.column(request).to_pylist()
        systems, choices = [system] * size, [fixed] * size
        needs = [u is not None for u in users]
        if due:
            needs = [n and d is True for n, d in zip(needs, batch.column("_due").to_pylist())]
        if by_row:
            systems = [system.replace("{context}", m or "") for m in batch.column("_menu").to_pylist()]
            choices = batch.column("_options").to_pylist()
            needs = [n and p is not None for n, p in zip(needs, batch.column("_parent").to_pylist())]
        if options_of:
            choices = batch.column("_own_options").to_pylist()
            systems = [system.replace("{context}", "".join(f"- {o}\n" for o in own)) for own in choices]
        rkeys = [_request_key(list(keys_by_row[i]), systems[i], users[i], choices[i], max_tokens) if needs[i] else None
                 for i in range(size)]
        known = last | book.known(places[0], places[-1])
        replies = {k: known[k] for k in set(rkeys) if k in known}
        waiting = list({k: i for i, k in enumerate(rkeys) if needs[i] and k not in replies}.items())
        for start in range(0, len(waiting), CALL_ROWS):
            group = waiting[start:start + CALL_ROWS]
            requests = pd.DataFrame({
                "system": [systems[i] for _, i in group], "user": [users[i] for _, i in group],
                "options": [choices[i] for _, i in group], "max_tokens": [max_tokens] * len(group),
            })
            for position, reply in _arriving(backend, requests):
                key, i = group[position]
                replies[key] = {c: _plain(reply[c]) for c in REPLY_COLUMNS}
                book.record(places[i], key, replies[key])
        columns = [*(batch.column(c) for c in passed), pa.array(needs, pa.bool_())]
        for c in REPLY_COLUMNS:
            values = [_plain(replies[k].get(c)) if k is not None else None for k in rkeys]
            whole = c in _INT_COLUMNS
            columns.append(pa.array([int(v) if whole and v is not None else v for v in values], pa.int64() if whole else pa.string()))
        ended = {k: replies[k] for k, at in zip(rkeys, places) if k is not None and at == places[-1]}
        return pa.RecordBatch.from_arrays(columns, names=out_schema.names), ended

    return spread.mapInArrow(run, schema=out_schema)
