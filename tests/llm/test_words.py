"""Test vectorised tokenisation and hashing against pure Python reference implementations."""

import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerchef.llm.arrays import Ragged, pack_rows, split_by_weight, unpack_rows
from offerchef.llm.minhash import Banding
from offerchef.llm.spans import replace_spans
from offerchef.llm.words import (
    SPLIT_ON_WHITESPACE,
    SPLIT_PUNCTUATION,
    DROP_PUNCTUATION,
    Words,
    select_minimisers,
    shingles,
)
from tests.llm.brute_force import WORD_PATTERN, shingle_set

ESCAPED_PUNCTUATION = re.escape(string.punctuation)
LETTERS_PATTERN = rf"[^\x20\x09-\x0D{ESCAPED_PUNCTUATION}]+"
PATTERNS = {
    SPLIT_ON_WHITESPACE: WORD_PATTERN.pattern,
    SPLIT_PUNCTUATION: f"{LETTERS_PATTERN}|[{ESCAPED_PUNCTUATION}]",
    DROP_PUNCTUATION: LETTERS_PATTERN,
}

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "🍲",
    "abcdefgh",
    "\0",
    "\xa0",
    " ",
    " ",
    "\n",
    "\x0b",
    ".",
    "!",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)
many_examples = settings(max_examples=200, deadline=None)


def one_to_one(keys: list, hashes: list) -> bool:
    return len({*keys}) == len({*hashes}) == len({*zip(keys, hashes, strict=True)})


@many_examples
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_word_spans_match_regex_and_hashes_are_one_to_one(texts, splitting):
    words = Words.of(pa.array(["before the slice", *texts], pa.string())[1:], splitting)
    matches = [
        (row, match)
        for row, text in enumerate(texts)
        for match in re.finditer(PATTERNS[splitting], text or "")
    ]
    indices = np.arange(len(words.starts))
    assert list(zip(*words.spans(indices, indices))) == [
        (n, *m.span()) for n, m in matches
    ]
    assert one_to_one(
        [match[0] for _, match in matches], words.hashes().values.tolist()
    )


@many_examples
@given(TEXTS)
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashed = shingles(
        Words.of(pa.array(texts, pa.string())).hashes(fold_case=True)
    ).distinct()
    expected = [shingle_set(text) for text in texts]
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@many_examples
@given(st.lists(st.lists(st.integers(1, 3), max_size=40), max_size=4))
def test_each_window_has_one_minimiser_determined_by_its_content(rows):
    words = Ragged.from_rows([np.array(row, np.int64) for row in rows])
    minimisers = select_minimisers(words, run_words=3, window_words=7)
    selections = [
        (position - offset, offset)
        for position, left, right in zip(
            minimisers.position, minimisers.left, minimisers.right
        )
        for offset in range(4 - right, left + 1)
    ]
    windows = [
        start + n for start, row in zip(words.starts, rows) for n in range(len(row) - 6)
    ]
    assert sorted(start for start, _ in selections) == windows
    contents = {
        (tuple(words.values[start : start + 7]), offset) for start, offset in selections
    }
    assert len(contents) == len(dict(contents))


def test_lsh_band_collision_rates_are_within_bounds():
    banding = Banding.tuned(0.8, recall=0.995)
    rng = np.random.default_rng(1)
    tokens = rng.integers(-(2**63), 2**63, (4000, 50))

    def collision_rate(left: np.ndarray, right: np.ndarray) -> float:
        keys = [banding.keys(Ragged.from_rows(sets)) for sets in (left, right)]
        return (
            keys[0].like(keys[0].values == keys[1].values).reduce(np.logical_or).mean()
        )

    assert banding.chance(0.8) >= 0.995
    assert collision_rate(tokens[:, :45], tokens[:, 5:]) >= 0.99
    assert collision_rate(tokens[:, :30], tokens[:, 20:]) < 0.05


@pytest.mark.parametrize(
    "spans, expected",
    [
        ([], "abcdef"),
        ([(0, 6)], "_"),
        ([(4, 5), (0, 1)], "_bcd_f"),
        ([(1, 3), (2, 3), (3, 4)], "a_ef"),
    ],
)
def test_replace_spans(spans, expected):
    assert replace_spans("abcdef", spans, "_") == expected


def test_split_by_weight_does_not_split_or_drop_rows():
    assert split_by_weight(np.array([4, 4, 30, 1, 9, 1]), 10) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_pack_rows_round_trip():
    matrix = np.arange(12, dtype=np.float32).reshape(4, 3)
    assert (unpack_rows(pack_rows(matrix)[1:], np.float32) == matrix[1:]).all()
