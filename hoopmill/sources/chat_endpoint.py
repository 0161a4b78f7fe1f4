"""Text generation client for language models served through a chat-completions API."""

import json
import os
from dataclasses import dataclass
from urllib.request import Request, urlopen


@dataclass(frozen=True)
class ChatEndpoint:
    """Callable client that posts a prompt to ``url`` and returns the model's response.

    ``key_variable`` is the name of the executor environment variable holding the API key, if one
    is required. This keeps the key out of serialized tasks, query plans and logs.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 120.0

    def __call__(self, prompt: str, *, temperature: float, max_tokens: int) -> str:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        payload = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
            "temperature": temperature,
            "max_tokens": max_tokens,
        }
        request = Request(self.url, json.dumps(payload).encode(), headers)
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
