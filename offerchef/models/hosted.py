"""An HTTPS client for hosted models that implement the common chat-completions API."""

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException

from offerchef.models.chat import ChatRequest, ModelError, TransientModelError

# Map API error codes and finish reasons to values of the ``error`` column.
_API_ERROR_CODES = {"context_length_exceeded": "too_long", "content_filter": "filtered"}
_FINISH_REASON_ERRORS = {"length": "cut_off", "content_filter": "filtered"}


def send_over_https(post: urllib.request.Request, timeout_seconds: float) -> bytes:
    with urllib.request.urlopen(post, timeout=timeout_seconds) as response:
        return response.read()


@dataclass(frozen=True)
class HostedChatModel:
    """A client that posts each request to ``url``, the full URL of a chat-completions endpoint.

    The API key is read on the executor from the environment variable ``key_variable``, so it never
    appears in a query plan, a log or a pickled task. It is sent as a bearer token if ``key_header``
    is ``Authorization``, and as a raw value otherwise. ``name`` may be None if the URL selects the
    model. ``transport`` sends the request and returns the response body, raising the same
    exceptions as ``urllib``.

    Incomplete answers are treated as errors. Malformed responses are retryable.
    """

    url: str
    name: str | None = None
    key_variable: str = "OFFERCHEF_MODEL_KEY"
    key_header: str = "Authorization"
    timeout_seconds: float = 60.0
    transport: Callable[[urllib.request.Request, float], bytes] = send_over_https

    def __post_init__(self) -> None:
        if not self.url.startswith("https://"):
            raise ValueError("The model's address must start with https://")

    @property
    def label(self) -> str:
        return self.name or self.url.partition("?")[0]

    def complete(self, request: ChatRequest) -> str:
        try:
            body = self.transport(self._post(request), self.timeout_seconds)
        except urllib.error.HTTPError as exc:
            raise _to_model_error(exc) from exc
        except TimeoutError as exc:
            raise TransientModelError("timeout") from exc
        except (OSError, HTTPException) as exc:
            raise TransientModelError("unreachable") from exc
        return _parse_response(body)

    def _post(self, request: ChatRequest) -> urllib.request.Request:
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise ModelError("no_key")
        body = {
            "messages": [
                {"role": "system", "content": request.system_message},
                {"role": "user", "content": request.prompt},
            ],
            "temperature": request.temperature,
        }
        if self.name:
            body["model"] = self.name
        post = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        use_bearer = self.key_header.lower() == "authorization"
        post.add_unredirected_header(
            self.key_header, f"Bearer {api_key}" if use_bearer else api_key
        )
        return post


def _parse_response(body: bytes) -> str:
    try:
        choice = json.loads(body)["choices"][0]
        if choice.get("finish_reason") in _FINISH_REASON_ERRORS:
            raise ModelError(_FINISH_REASON_ERRORS[choice["finish_reason"]])
        # The UTF-8 round trip rejects non-string content and unpaired surrogates.
        return (choice["message"]["content"] or "").encode().decode()
    except (ValueError, LookupError, TypeError, AttributeError) as exc:
        raise TransientModelError("broken_reply") from exc


def _to_model_error(http_error: urllib.error.HTTPError) -> ModelError:
    retry_header = http_error.headers.get("Retry-After", "")
    retry_after = float(retry_header) if retry_header.isdecimal() else None
    if http_error.code == HTTPStatus.TOO_MANY_REQUESTS:
        return TransientModelError("rate_limited", retry_after)
    if http_error.code == HTTPStatus.REQUEST_TIMEOUT:
        return TransientModelError("timeout", retry_after)
    if http_error.code >= HTTPStatus.INTERNAL_SERVER_ERROR:
        return TransientModelError(f"http_{http_error.code}", retry_after)
    try:
        return ModelError(_API_ERROR_CODES[json.load(http_error)["error"]["code"]])
    except (ValueError, KeyError, TypeError):
        return ModelError(f"http_{http_error.code}")
