"""The chat model interface, with its request and error types."""

from typing import NamedTuple, Protocol

# Identical prompts must produce identical recipes for caching and reruns to be safe.
TEMPERATURE = 0

# Errors caused by the prompt itself. Any other error may be resolved by the next run, for example
# once the service recovers or the API key is fixed.
PROMPT_ERROR_CODES = ("too_long", "filtered", "cut_off", "empty")


class ChatRequest(NamedTuple):
    """A single model request. ``attempt`` is the 1-based attempt number for the same customer."""

    system_message: str
    prompt: str
    temperature: float = TEMPERATURE
    attempt: int = 1


class ModelError(Exception):
    """A failure that is not retried within a run. ``code`` is written to the ``error`` column."""

    def __init__(self, code: str) -> None:
        super().__init__(code)
        self.code = code


class TransientModelError(ModelError):
    """A retryable failure. ``retry_after`` is the service's requested delay in seconds, if any."""

    def __init__(self, code: str, retry_after: float | None = None) -> None:
        super().__init__(code)
        self.retry_after = retry_after


class ChatModel(Protocol):
    """A picklable chat model. Each task gets a copy and may call it from multiple threads."""

    @property
    def label(self) -> str:
        """The model identifier. Cached answers are reused only by a model with the same label."""

    def complete(self, request: ChatRequest) -> str:
        """Return the model's answer, or raise ``ModelError``."""
