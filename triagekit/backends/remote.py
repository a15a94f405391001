"""A backend for chat-completion services that speak the common JSON shape
(``messages`` in, ``choices[0].message.content`` and ``usage`` out).

Each task builds one client from the factory. Requests of a batch run with
bounded concurrency; a failed request is retried with exponential backoff and
then reported as an error on its own row, so one bad ticket never fails the
task. The service URL and credentials come from the caller.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from urllib.error import HTTPError

import pandas as pd

from triagekit.backends.base import Factory, in_order

Transport = Callable[[str, dict, dict, float], dict]


def http_transport(url: str, payload: dict, headers: dict, timeout: float) -> dict:
    """POST ``payload`` as JSON and return the decoded JSON reply."""
    body = json.dumps(payload).encode("utf-8")
    req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/json", **headers})
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


class ChatCompletionsBackend:
    """Calls ``url`` once per request at temperature 0 with the request's token cap."""

    def __init__(self, url: str, model: str, headers: dict | None = None, concurrency: int = 4,
                 max_retries: int = 4, backoff_seconds: float = 1.0, timeout_seconds: float = 60.0,
                 transport: Transport | None = None, sleep: Callable[[float], None] = time.sleep):
        self.url = url
        self.model = model
        self.headers = headers or {}
        self.concurrency = max(1, concurrency)
        self.max_retries = max_retries
        self.backoff = backoff_seconds
        self.timeout = timeout_seconds
        self.transport = transport or http_transport
        self.sleep = sleep

    def _one(self, system: str, user: str, cap: int) -> dict:
        payload = {
            "model": self.model, "temperature": 0, "max_tokens": int(cap),
            "messages": [{"role": "system", "content": system}, {"role": "user", "content": user or ""}],
        }
        created = int(time.time())
        error = None
        for attempt in range(self.max_retries + 1):
            try:
                reply = self.transport(self.url, payload, self.headers, self.timeout)
                usage = reply.get("usage") or {}
                return {
                    "text": reply["choices"][0]["message"]["content"],
                    "model": reply.get("model", self.model),
                    "prompt_tokens": usage.get("prompt_tokens"),
                    "completion_tokens": usage.get("completion_tokens"),
                    "total_tokens": usage.get("total_tokens"),
                    "created": int(reply.get("created", created)),
                    "received": int(time.time()),
                    "error": None,
                }
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
                if isinstance(exc, HTTPError) and 400 <= exc.code < 500 and exc.code not in (408, 429):
                    break  # a refused key or a bad request fails the same way again
                if attempt < self.max_retries:
                    self.sleep(self.backoff * (2 ** attempt))
        return {"text": None, "model": self.model, "prompt_tokens": None, "completion_tokens": None,
                "total_tokens": None, "created": created, "received": None, "error": error}

    def arriving(self, requests: pd.DataFrame) -> Iterator[tuple[int, dict]]:
        work = zip(requests["system"], requests["user"], requests["max_tokens"])
        with ThreadPoolExecutor(max_workers=self.concurrency) as pool:
            calls = {pool.submit(self._one, *r): position for position, r in enumerate(work)}
            for call in as_completed(calls):
                yield calls[call], call.result()

    def complete(self, requests: pd.DataFrame) -> pd.DataFrame:
        return in_order(self.arriving(requests))


def chat_completions_factory(url: str, model: str, **kwargs):
    """A picklable factory for :class:`ChatCompletionsBackend`."""
    return Factory(ChatCompletionsBackend, url=url, model=model, **kwargs)
