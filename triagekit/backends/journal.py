"""Replies of the model kept on shared storage while a task is still running.

Each attempt of a task appends its replies to one file, one line as each reply
arrives. Rows reach a task in the order of a hash of their key, so a later
attempt reads the files of earlier ones alongside its rows and holds no more of
them than a batch needs.

Python opens these files itself, through pyarrow: local and mounted folders,
HDFS, S3, Google and Azure storage. Object stores show a file only once it is
closed, so there a new one is begun every few seconds, and a lost executor costs
the replies since then.
"""

from __future__ import annotations

import heapq
import json
import time
import uuid
from collections.abc import Iterator
from itertools import islice

# Requests handed to a backend together. Their replies may arrive in any order,
# so lines are out of order by less than this.
CALL_ROWS = 32
# Seconds after which a file on an object store is closed.
ROLL_SECONDS = 5.0

# Scheme of a Hadoop address -> the scheme under which pyarrow knows the same storage.
_SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs",
            "abfs": "abfs", "abfss": "abfss", "wasb": "abfs", "wasbs": "abfss"}


def python_address(address: str) -> str:
    """The address under which pyarrow opens the Hadoop address ``address``."""
    scheme, _, rest = address.partition(":")
    if scheme == "dbfs":  # mounted on every machine
        return f"file:///dbfs/{rest.lstrip('/')}"
    if scheme not in _SCHEMES:
        raise ValueError(f"replies cannot be kept at {address}: Python opens {', '.join(_SCHEMES)} and dbfs addresses; "
                         "name such a folder in the session setting triagekit.model.journal")
    return f"{_SCHEMES[scheme]}:{rest.replace('.blob.core.', '.dfs.core.') if scheme.startswith('wasb') else rest}"


class Journal:
    """The replies of one partition; without an address, nothing is kept."""

    def __init__(self, address: str | None, partition: int, partitions: int):
        self.folder, self.file, self.opened = None, None, 0.0
        self.waiting: list[dict] = []
        self.earlier: Iterator[dict] = iter(())
        if not address:
            return
        import pyarrow.fs as pafs

        self.fs, root = pafs.FileSystem.from_uri(address)
        self.at_once = isinstance(self.fs, (pafs.LocalFileSystem, pafs.HadoopFileSystem))
        self.folder = f"{root}/part-{partition:05d}-of-{partitions:05d}"
        self.fs.create_dir(self.folder, recursive=True)  # fails here, before any call, if the storage cannot be written
        files = [f.path for f in self.fs.get_file_info(pafs.FileSelector(self.folder)) if f.is_file and f.size]
        self.earlier = heapq.merge(*map(self._lines, sorted(files)), key=lambda r: r["at"])

    def _lines(self, path: str) -> Iterator[dict]:
        """The answered calls of one file in order; a line cut off by a crash is passed over."""

        def records():
            with self.fs.open_input_file(path) as file:
                rest = b""
                while chunk := file.read(1 << 20):
                    *lines, rest = (rest + chunk).split(b"\n")
                    yield from (r for r in map(json.loads, filter(None, lines)) if r["error"] is None)

        source, number = records(), 0
        heap = [(r["at"], n, r) for n, r in enumerate(islice(source, CALL_ROWS))]
        heapq.heapify(heap)
        for number, record in enumerate(source, CALL_ROWS):
            yield heapq.heappushpop(heap, (record["at"], number, record))[2]
        yield from (heapq.heappop(heap)[2] for _ in range(len(heap)))

    def known(self, first: int, last: int) -> dict[str, dict]:
        """Replies to requests whose place lies from ``first`` to ``last``; places may not go back."""
        self.waiting = [r for r in self.waiting if r["at"] >= first]
        while not self.waiting or self.waiting[-1]["at"] <= last:
            record = next(self.earlier, None)
            if record is None:
                break
            if record["at"] >= first:
                self.waiting.append(record)
        return {r["request"]: r for r in self.waiting if r["at"] <= last}

    def record(self, at: int, request: str, reply: dict) -> None:
        if self.folder is None:
            return
        if self.file is None:
            self.file, self.opened = self.fs.open_output_stream(f"{self.folder}/{uuid.uuid4().hex}.jsonl", compression=None), time.monotonic()
        self.file.write(json.dumps({"at": at, "request": request, **reply}).encode() + b"\n")
        self.file.flush()
        if not self.at_once and time.monotonic() - self.opened > ROLL_SECONDS:
            self.close()

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.file = None
