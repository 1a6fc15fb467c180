"""Model test doubles that record their calls to disk for tests to inspect."""

import json
import os
import sys
import time
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

from offerchef.models.chat import ChatRequest, ModelError, TransientModelError
from offerchef.models.stand_in import StubModel

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class SpyModel:
    """Records calls and delegates to ``StubModel``, raising on configured prompt substrings."""

    folder: Path
    refuses: str | None = None
    throttles: str | None = None
    crashes: str | None = None
    seconds: float = 0.0
    label: str = "spy"
    refusal: str = "refused"

    def complete(self, request: ChatRequest) -> str:
        start_time = time.time()
        time.sleep(self.seconds)
        call = {**request._asdict(), "started": start_time, "ended": time.time()}
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(call))
        for trigger, error in [
            (self.refuses, ModelError(self.refusal)),
            (self.throttles, TransientModelError("rate_limited")),
            (self.crashes, KeyError("choices")),
        ]:
            if trigger is not None and trigger in request.prompt:
                raise error
        return StubModel().complete(request)

    def calls(self) -> list[dict]:
        return [json.loads(path.read_text()) for path in self.folder.glob("*")]

    def prompts(self) -> list[str]:
        return sorted(call["prompt"] for call in self.calls())


@dataclass(frozen=True)
class CrashingModel(SpyModel):
    """Kills the Python worker after the first call for ``fatal_prompt`` to fail its task."""

    fatal_prompt: str = ""

    def complete(self, request: ChatRequest) -> str:
        response = super().complete(request)
        crash_marker = self.folder.with_suffix(".died")
        if request.prompt == self.fatal_prompt and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return response


@dataclass(frozen=True)
class StallingModel(SpyModel):
    """Blocks on ``slow_prompt`` until ``n_others`` calls complete, with a 60-second timeout."""

    slow_prompt: str = ""
    n_others: int = 0

    def complete(self, request: ChatRequest) -> str:
        deadline = time.monotonic() + 60
        while (
            request.prompt == self.slow_prompt
            and len([*self.folder.glob("*")]) < self.n_others
        ):
            if time.monotonic() > deadline:
                raise ModelError("stalled")
            time.sleep(0.05)
        return super().complete(request)


@dataclass(frozen=True)
class StubTransport:
    """Stub transport for the hosted client. Marks responses to BREAD prompts as truncated."""

    def __call__(self, http_request, timeout_seconds: float) -> bytes:
        prompt = json.loads(http_request.data)["messages"][1]["content"]
        finish_reason = "length" if "BREAD" in prompt else "stop"
        choice = {
            "message": {"content": f"Stew of {prompt}"},
            "finish_reason": finish_reason,
        }
        return json.dumps({"choices": [choice]}).encode()
