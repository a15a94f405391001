"""The language-model backend interface.

A backend answers a batch of requests. Each request has a system prompt, the
user text, the option labels it may choose from (null for free text such as a
summary) and an output token cap. Each reply carries the text (null on
failure), the model name the service returned, token counts, epoch-second
request and receipt times, and an error message.

Backends are built on the executors, once per task, from a picklable factory,
so clients, connections and rate limiters never travel through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

import pandas as pd

REQUEST_COLUMNS = ("system", "user", "options", "max_tokens")
REPLY_COLUMNS = ("text", "model", "prompt_tokens", "completion_tokens", "total_tokens", "created", "received", "error")

REPLY_DDL = (
    "text STRING, model STRING, prompt_tokens BIGINT, completion_tokens BIGINT, total_tokens BIGINT, "
    "created BIGINT, received BIGINT, error STRING"
)


class Backend(Protocol):
    """A backend may also have ``arriving(requests)``, which yields the position
    and the reply (a dictionary) of each request as soon as it is answered."""

    def complete(self, requests: pd.DataFrame) -> pd.DataFrame:
        """One reply row per request row, in the same order."""


BackendFactory = Callable[[], Backend]


def count_tokens(text: str | None) -> int:
    """Whitespace token count, the unit the offline backends report."""
    return len(text.split()) if text else 0


def reply_frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=list(REPLY_COLUMNS))
    for c in ("prompt_tokens", "completion_tokens", "total_tokens", "created", "received"):
        frame[c] = frame[c].astype("Int64")
    return frame


def in_order(replies: Iterable[tuple[int, dict]]) -> pd.DataFrame:
    """Arrived replies as one frame in the order of their requests."""
    return reply_frame([reply for _, reply in sorted(replies, key=lambda r: r[0])])


class Factory:
    """A picklable backend factory: ``Factory(cls, **kwargs)()`` builds ``cls(**kwargs)``."""

    def __init__(self, cls, **kwargs):
        self.cls = cls
        self.kwargs = kwargs

    def __call__(self):
        return self.cls(**self.kwargs)
