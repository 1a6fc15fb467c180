"""Synthetic training examples for the secret tagger, for use with an unlabelled corpus.

Corpus excerpts provide the context and are labelled by the regex patterns. Random strings in common
credential formats and hard negatives are inserted into them. No generated credential is real.
"""

import random
import re
import string
from typing import NamedTuple

from offerchef.llm.secret_patterns import find_pattern_secrets

_EXCERPT_CHARS = 120

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits

# Key names for secret assignments and for non-sensitive settings.
_SECRET_NAMES = (
    "password passwd pwd passphrase secret client_secret secret_key token access_token auth_token"
    " api_key apikey access_key private_key credential credentials auth signing_key db_password"
).split()
_PLAIN_NAMES = (
    "name user host port version path timeout title encoding mode date id".split()
)
_PLAIN_VALUES = "None null true false required string utf-8 localhost default".split()
_ASSIGNMENTS = (
    "{}=",
    "{} = ",
    "{}: ",
    '{}="',
    '{} = "',
    "{} = '",
    '"{}": "',
    "--{} ",
    "{} is ",
)

# Publicly documented API key prefixes of common services.
_KEY_PREFIXES = (
    "ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp- AIza hf_ npm_".split()
)

_FILLER = "the of and to in a is that it for on was with as this from value file page data".split()


class Example(NamedTuple):
    """A training example: the text, its secret spans and its source file kind."""

    text: str
    spans: list[tuple[int, int]]
    file_kind: int


def extract_excerpt(text: str) -> str:
    """Extract whole words around the first digit (most error-prone), or else around the midpoint."""
    first_digit = re.search("[0-9]", text)
    anchor = first_digit.start() if first_digit else len(text) // 2
    start = max(anchor - _EXCERPT_CHARS // 2, 0)
    end = anchor + _EXCERPT_CHARS
    words = text[start:end].split(" ")
    return " ".join(words[start > 0 : len(words) - (end < len(text))])


def generate_synthetic_examples(
    excerpts: list[tuple[str, int]], count: int, seed: int
) -> list[Example]:
    """Generate an example per (text, file kind) excerpt, padding to ``count`` with filler text."""
    rng = random.Random(seed)
    examples = []
    for i in range(max(count, len(excerpts))):
        if i < len(excerpts):
            text, file_kind = excerpts[i]
        else:
            text = " ".join(
                _word(rng) + rng.choice(["", "", ",", "."]) for _ in range(12)
            )
            file_kind = rng.choice(excerpts)[1] if excerpts else 0
        words = text.split(" ")
        insert_at = rng.randint(0, len(words))
        sep = rng.choice("   \n")
        before = " ".join(words[:insert_at]) + sep
        after = sep + " ".join(words[insert_at:])

        prefix, secret, suffix = (
            _generate_secret(rng) if i % 2 else (_generate_hard_negative(rng), "", "")
        )
        start = len(before + prefix)
        spans = _find_pattern_spans(before, 0) + _find_pattern_spans(
            after, start + len(secret + suffix)
        )
        spans += [(start, start + len(secret))] * bool(secret)
        examples.append(
            Example(before + prefix + secret + suffix + after, spans, file_kind)
        )
    return examples


def _find_pattern_spans(text: str, offset: int) -> list[tuple[int, int]]:
    """Return regex match spans, excluding plain numbers so the tagger does not learn to flag them."""
    spans = {(secret.value_start, secret.end) for secret in find_pattern_secrets(text)}
    return [
        (offset + a, offset + b) for a, b in sorted(spans) if not text[a:b].isdigit()
    ]


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    """Generate a synthetic secret and its context as ``(prefix, secret, suffix)``."""

    def rand_str(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    url_safe = _ALPHANUMERIC + "-_"
    long_secrets = [
        rng.choice(_KEY_PREFIXES) + rand_str(_ALPHANUMERIC, 24, 48),
        rng.choice(_KEY_PREFIXES) + rand_str(url_safe, 24, 48),
        f"xoxb-{rand_str(string.digits, 10, 13)}-{rand_str(_ALPHANUMERIC, 24, 24)}",
        rng.choice(["AKIA", "ASIA"])
        + rand_str(string.ascii_uppercase + string.digits, 16, 16),
        f"eyJ{rand_str(url_safe, 17, 33)}.eyJ{rand_str(url_safe, 20, 60)}.{rand_str(url_safe, 43, 43)}",
        rand_str(_ALPHANUMERIC + "+/", 38, 64) + rand_str("=", 0, 2),
        rand_str(_HEX, 32, 64),
    ]
    short_secrets = [
        rand_str(_ALPHANUMERIC, 10, 24),
        _word(rng).title() + rand_str(string.digits, 2, 4),
    ]
    context_draw = rng.random()
    if context_draw < 0.35:
        return "", rng.choice(long_secrets), ""
    if context_draw < 0.45:
        return (
            rng.choice(["Bearer ", "Authorization: Bearer "]),
            rng.choice(long_secrets),
            "",
        )
    if context_draw < 0.55:
        prefix = (
            f"{rng.choice(['postgres', 'mysql', 'https', 'redis'])}://{_word(rng)}:"
        )
        return prefix, rng.choice(short_secrets), f"@{_word(rng)}.example.com"
    name = rng.choice([str.lower, str.upper, str.title])(rng.choice(_SECRET_NAMES))
    prefix = rng.choice(_ASSIGNMENTS).format(name)
    return prefix, rng.choice(long_secrets + 3 * short_secrets), _closing_quote(prefix)


def _generate_hard_negative(rng: random.Random) -> str:
    def rand_int(n_digits: int) -> int:
        return rng.randrange(10 ** (n_digits - 1), 10**n_digits)

    first, second, third = (_word(rng) for _ in range(3))
    plain_prefix = rng.choice(_ASSIGNMENTS).format(rng.choice(_PLAIN_NAMES))
    secret_prefix = rng.choice(_ASSIGNMENTS).format(rng.choice(_SECRET_NAMES))
    return rng.choice(
        [
            plain_prefix
            + rng.choice([first, f"{first.title()}{rand_int(2)}"])
            + _closing_quote(plain_prefix),
            f"{plain_prefix}{rand_int(4)}{_closing_quote(plain_prefix)}",
            secret_prefix + rng.choice(_PLAIN_VALUES) + _closing_quote(secret_prefix),
            f"{rng.choice(_SECRET_NAMES)} {rng.choice(_FILLER)} {first}",
            f"{first}{second.title()}{third.title()}()",
            f"{first}_{second}_{third}".upper(),
            rng.choice([str.lower, str.upper, str.title])(first + second + third),
            f"https://{first}.example.org:{rand_int(4)}/{second}/{rand_int(4)}?page={rand_int(1)}",
            f"{first}.{second}{rand_int(2)}@{third}{rand_int(1)}.example.com",
            f"{first}{rand_int(rng.randint(1, 6))}",
            f"v{rand_int(1)}.{rand_int(2)}.{rand_int(1)} {rand_int(4)}-{rand_int(2)}-{rand_int(2)}",
            str(rand_int(rng.randint(5, 18))),
        ]
    )


def _closing_quote(prefix: str) -> str:
    return prefix[-1] if prefix[-1] in "\"'" else ""


def _word(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(_FILLER)
    syllables = range(rng.randint(2, 5))
    return "".join(
        rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in syllables
    )
