"""Stub models for dry runs and failure simulation, with no API cost."""

import hashlib
from dataclasses import dataclass

from offerchef.models.chat import ChatRequest, ModelError, TransientModelError


def _digest(prompt: str) -> str:
    return hashlib.md5(prompt.encode(), usedforsecurity=False).hexdigest()


@dataclass(frozen=True)
class StubModel:
    """Returns a digest of the prompt, which identifies exactly which prompt was sent."""

    label = "stand-in"

    def complete(self, request: ChatRequest) -> str:
        return f"recipe:{_digest(request.prompt)}"


@dataclass(frozen=True)
class FlakyStubModel(StubModel):
    """Permanently rejects long prompts, and rate-limits the first attempt for 1 in 16 prompts."""

    max_prompt_chars: int = 4_000

    def complete(self, request: ChatRequest) -> str:
        if len(request.prompt) > self.max_prompt_chars:
            raise ModelError("too_long")
        if request.attempt == 1 and _digest(request.prompt).startswith("0"):
            raise TransientModelError("rate_limited", retry_after=0)
        return super().complete(request)


@dataclass(frozen=True)
class PartialOutageStubModel(StubModel):
    """Simulates a partial outage by failing every attempt for 1 in 16 prompts."""

    def complete(self, request: ChatRequest) -> str:
        if _digest(request.prompt).startswith("0"):
            raise TransientModelError("unavailable", retry_after=0)
        return super().complete(request)
