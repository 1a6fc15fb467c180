"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerchef.llm.queries import secret_spans
from offerchef.llm.secrets import TAGGED, SecretScanner
from tests.helpers import read_rows, collect_rows
from tests.llm.corpus import ProseGenerator, make_df, make_documents_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = (
    "toKen API_key paſſword \N{KELVIN SIGN} AKIA ABCDEFG 0123abcd = : \" ' 🍲 é".split()
)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    rules = [
        (ASSIGNMENT_PATTERN, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(
            ("assign", "access", "hex"), rules
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(
        make_documents_df(
            spark, [ProseGenerator(seed).text(80) for seed in range(300)] + [None, ""]
        )
    )


def hidden(scanner, text: str) -> list[str]:
    return [
        text[span.value_start : span.end] for span in scanner.find(pa.array([text]))[0]
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, " ", "\n"]), max_size=30).map("".join)
)
def test_reports_every_regex_match_with_code_point_offsets(scanner, text):
    [spans] = scanner.find(pa.array([text]))
    assert [span[:3] for span in spans if span.kind != TAGGED] == base_spans(text)


def test_tagger_detects_unseen_secrets_missed_by_regexes(scanner):
    generator, n_detected = ProseGenerator(1), 0
    templates = [
        "ghp_{}",
        "Bearer {}",
        "pwd: {}",
        "redis://app:{}@db.example.org",
        "new_prefix_{}",
    ]
    for template in templates * 20:
        secret = "".join(generator.choices(string.ascii_letters + string.digits, k=24))
        text = f"{generator.text(30)} {template.format(secret)} {generator.text(30)}"
        assert not base_spans(text)
        n_detected += any(
            secret in detected and " " not in detected
            for detected in hidden(scanner, text)
        )
    assert n_detected >= 90


def test_detection_depends_on_surrounding_context(scanner):
    assert hidden(scanner, "then pwd = Tomato42 and") == ["Tomato42"]
    assert hidden(scanner, "then title = Tomato42 and") == []


def test_no_false_positives_on_prose_or_benign_settings(scanner):
    benign_text = "Keep the password safe. A token of thanks: port=8080, see https://example.org/a/17."
    assert hidden(scanner, f"{ProseGenerator(2).text(20_000)}\n{benign_text}") == []


def test_redacts_values_and_preserves_all_rows_and_columns(spark, scanner):
    long_text = ProseGenerator(3).text(200_000)
    access_key = "AKIA" + "MADEUP00" * 2
    rows = [
        (1, f'🍲 token = "{"0a" * 12}" é'),
        (None, f"{long_text} {access_key}"),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    documents_df = make_df(spark, rows)
    redacted_df = scanner.redact(documents_df)
    expected = ['🍲 token = "[SECRET]" é', f"{long_text} [SECRET]", None, "", ""]
    assert [row.text for row in redacted_df.collect()] == expected
    assert collect_rows(redacted_df.drop("text")) == collect_rows(
        documents_df.drop("text")
    )
    assert [len(row.secrets) for row in scanner.scan(documents_df).collect()] == [
        2,
        1,
        0,
        0,
        0,
    ]


def test_reports_secret_spans_for_sample_corpus(spark, sample_dir):
    texts = dict(read_rows(sample_dir, "documents", ["doc_id", "text"]))
    rows = collect_rows(secret_spans(spark, sample_dir))
    assert (
        len(rows) == len(texts)
        and sum(TAGGED in row[-1] for row in rows) < len(rows) / 100
    )
    for doc_id, *counts, digest, spans in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in base_spans(texts[doc_id] or "")
        ]
        assert counts == [
            ",".join(expected_spans).count(kind) for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and TAGGED not in span
        ] == expected_spans
