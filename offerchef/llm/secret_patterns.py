"""Regex-based secret detection."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PATTERN_KINDS = ("assign", "access", "hex")

_KEY_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""({_KEY_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX_DIGITS = re.compile("[0-9a-f]{16,}")


class Secret(NamedTuple):
    """A secret's span in code points, end exclusive. Redact from ``value_start`` to ``end``."""

    kind: str
    start: int
    end: int
    value_start: int


def find_pattern_secrets(text: str) -> list[Secret]:
    """Return the leftmost matches of each pattern. Matches of different kinds may overlap."""
    secrets = [
        Secret("assign", *match.span(), match.start(2))
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    ]
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX_DIGITS)):
        secrets += [
            Secret(kind, *match.span(), match.start())
            for match in pattern.finditer(text)
        ]
    return secrets


def find_candidate_rows(texts: pa.Array) -> np.ndarray:
    """Return the indices of rows that may match a pattern, using a fast vectorised prefilter."""
    pattern = f"(?i:{_KEY_NAMES})|{_ACCESS_KEY.pattern}|{_HEX_DIGITS.pattern}"
    return np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False))
