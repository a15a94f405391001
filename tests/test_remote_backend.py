"""The chat-completion backend with an injected transport (no network)."""

from __future__ import annotations

import pandas as pd

from triagekit.backends.remote import ChatCompletionsBackend


def _requests(users):
    return pd.DataFrame({"system": ["sys"] * len(users), "user": users, "options": [None] * len(users),
                         "max_tokens": [100] * len(users)})


def test_retries_then_reports_error_per_row():
    calls = {}

    def transport(url, payload, headers, timeout):
        user = payload["messages"][1]["content"]
        calls[user] = calls.get(user, 0) + 1
        if user == "always fails":
            raise TimeoutError("slow service")
        if user == "fails once" and calls[user] == 1:
            raise ConnectionError("reset")
        return {"model": "m-1", "choices": [{"message": {"content": f"reply to {user}"}}],
                "usage": {"prompt_tokens": 3, "completion_tokens": 2, "total_tokens": 5}}

    backend = ChatCompletionsBackend("http://service.invalid/v1", "m", transport=transport, max_retries=2,
                                     sleep=lambda s: None)
    out = backend.complete(_requests(["ok", "fails once", "always fails"]))
    assert list(out["text"]) == ["reply to ok", "reply to fails once", None]
    assert out["error"][2].startswith("TimeoutError")
    assert calls == {"ok": 1, "fails once": 2, "always fails": 3}
    assert int(out["total_tokens"][0]) == 5 and out["model"][0] == "m-1"


def test_requests_carry_temperature_zero_and_cap():
    seen = []

    def transport(url, payload, headers, timeout):
        seen.append(payload)
        return {"choices": [{"message": {"content": "x"}}], "usage": {}}

    ChatCompletionsBackend("http://service.invalid/v1", "m", transport=transport).complete(_requests(["a"]))
    assert seen[0]["temperature"] == 0 and seen[0]["max_tokens"] == 100
