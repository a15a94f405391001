"""Offline backends: a deterministic keyword model and a scripted one.

The keyword backend needs no network. It summarizes by keeping the longest
words of the whole transcript and classifies by counting how many words of each
option label occur in the text, so runs are repeatable and exercise the same
routing, accounting and resume paths as a remote model. Its clock is
logical: every call is stamped with a fixed time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import pandas as pd

from triagekit.backends.base import Factory, count_tokens, in_order

_WORD = re.compile(r"[^\W_]+", re.UNICODE)
UNKNOWN = "UNKNOWN"


class KeywordBackend:
    """Summaries are the longest different words, in the order of the text and as
    many as the request allows; a classification picks
    the option with the most label-word hits (earliest wins a tie) or
    ``UNKNOWN``. With ``reply_format='json'`` the label comes as
    ``{"category": ..., "confidence": ...}``. With ``headings`` a summary deals
    its words out to one section each, every word as an item."""

    def __init__(self, model: str = "chat-small", reply_format: str = "label",
                 clock: int = 0, headings: Sequence[str] = ()):
        self.model = model
        self.reply_format = reply_format
        self.clock = clock
        self.headings = headings

    def _summary(self, user: str, cap: int) -> str:
        words = list(dict.fromkeys(user.split()))
        if self.headings:
            cap = max(0, cap // 2 - sum(len(h.split()) for h in self.headings))  # headings and hyphens count too
        kept = set(sorted(words, key=len, reverse=True)[:cap])
        words = [w for w in words if w in kept]
        if self.headings:
            share = -(-len(words) // len(self.headings))
            dealt = [words[i * share:(i + 1) * share] for i in range(len(self.headings))]
            return "\n".join(f"{h}:" + "".join(f" - {w}" for w in part) for h, part in zip(self.headings, dealt))
        return " ".join(words)

    def _label(self, user: str, options) -> tuple[str, int]:
        words = {w.lower() for w in _WORD.findall(user or "")}
        best, best_hits = UNKNOWN, 0
        for option in options:
            hits = sum(1 for w in _WORD.findall(option.lower()) if w in words)
            if hits > best_hits:
                best, best_hits = option, hits
        return best, best_hits

    def arriving(self, requests: pd.DataFrame) -> Iterator[tuple[int, dict]]:
        for i, (system, user, options, cap) in enumerate(zip(requests["system"], requests["user"], requests["options"],
                                                             requests["max_tokens"])):
            user = user or ""
            if options is None:
                text = self._summary(user, int(cap))
            else:
                label, hits = self._label(user, list(options))
                if self.reply_format == "json":
                    text = json.dumps({"category": label, "confidence": min(100, 20 + 20 * hits)})
                else:
                    text = label
            prompt = count_tokens(system) + count_tokens(user)
            completion = count_tokens(text)
            yield i, {"text": text, "model": self.model, "prompt_tokens": prompt, "completion_tokens": completion,
                      "total_tokens": prompt + completion, "created": self.clock, "received": self.clock, "error": None}

    def complete(self, requests: pd.DataFrame) -> pd.DataFrame:
        return in_order(self.arriving(requests))


class ScriptedBackend:
    """Replies looked up by ``"user|first option"`` (so a child call can be
    scripted apart from its parent call), then by user text; ``fail`` lists
    user texts whose call fails and ``crash`` those that make the whole task
    fail. Unscripted texts get ``default``. Used to exercise off-menu,
    malformed and failing replies and interrupted runs."""

    def __init__(self, replies: dict[str, str], default: str = UNKNOWN, fail: tuple[str, ...] = (),
                 model: str = "scripted", crash: tuple[str, ...] = ()):
        self.replies = replies
        self.default = default
        self.fail = set(fail)
        self.crash = set(crash)
        self.model = model

    def arriving(self, requests: pd.DataFrame) -> Iterator[tuple[int, dict]]:
        for i, (system, user, options) in enumerate(zip(requests["system"], requests["user"], requests["options"])):
            first = options[0] if options is not None and len(options) else ""
            if user in self.crash:
                raise RuntimeError(f"backend crashed on {user!r}")
            if user in self.fail:
                yield i, {"text": None, "model": self.model, "prompt_tokens": None, "completion_tokens": None,
                          "total_tokens": None, "created": 0, "received": None, "error": "scripted failure"}
                continue
            text = self.replies.get(f"{user}|{first}", self.replies.get(user, self.default))
            prompt = count_tokens(system) + count_tokens(user)
            yield i, {"text": text, "model": self.model, "prompt_tokens": prompt,
                      "completion_tokens": count_tokens(text), "total_tokens": prompt + count_tokens(text),
                      "created": 0, "received": 0, "error": None}

    def complete(self, requests: pd.DataFrame) -> pd.DataFrame:
        return in_order(self.arriving(requests))


def keyword_factory(model: str = "chat-small", reply_format: str = "label", headings: Sequence[str] = ()):
    """A picklable factory for :class:`KeywordBackend`."""
    return Factory(KeywordBackend, model=model, reply_format=reply_format, headings=headings)


def scripted_factory(replies: dict[str, str], **kwargs):
    return Factory(ScriptedBackend, replies=replies, **kwargs)
