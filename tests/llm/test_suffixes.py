import pytest

from offerchef.llm.spans import replace_spans
from offerchef.llm.suffixes import remove_repeated_passages
from tests.helpers import assert_same_rows
from tests.llm.brute_force import (
    find_repeated_word_positions,
    find_word_positions_in_spans,
)
from tests.llm.corpus import ProseGenerator, make_df, make_documents_df


def make_overlapping_texts(seed: int, length: int) -> list[str | None]:
    """Generate texts with variable-length excerpts of one source, plus periodic and edge cases."""
    generator = ProseGenerator(seed)
    source_words = generator.words(6 * length)
    texts = [None, "", "x " * 3 * length, "a b c " * length]
    for _ in range(120):
        words = []
        for _ in range(generator.randint(1, 3)):
            start = generator.randrange(len(source_words))
            words += generator.words(generator.choice([0, 1, length]))
            words += source_words[
                start : start + generator.randint(length // 2, 3 * length // 2)
            ]
        texts.append(generator.choice([" ", "\n", " \t"]).join(words))
    return texts + [" ".join(generator.choices("ab", k=60)) for _ in range(20)]


@pytest.mark.parametrize("length, slice_rows", [(50, 2000), (50, 3), (8, 10)])
def test_removed_words_match_brute_force(spark, length, slice_rows):
    texts = make_overlapping_texts(slice_rows, length)
    rows = sorted(
        remove_repeated_passages(
            make_documents_df(spark, texts), length, slice_rows
        ).collect()
    )
    for row, text, expected in zip(
        rows, texts, find_repeated_word_positions(texts, length), strict=True
    ):
        assert find_word_positions_in_spans(
            text, row.spans
        ) == expected and row.n_removed_words == len(expected)
        assert row.text == (text and replace_spans(text, row.spans))


def test_handles_min_length_long_texts_and_null_or_duplicate_ids(spark, as_if_huge):
    words = ProseGenerator(1).words(50)
    long_text = ProseGenerator(2).text(80_000)
    passage = " ".join(words)
    short_passage = " ".join(words[:49])
    unchanged = [
        (-5, passage),
        (-5, passage),
        (1, f"{short_passage} X"),
        (None, passage),
        (3, "other"),
    ]
    rows = [*unchanged, (2, f"🍲 {passage} é"), (3, f"{long_text} X {passage}")]
    result_df = remove_repeated_passages(make_df(spark, rows)).select("doc_id", "text")
    assert_same_rows(result_df, [*unchanged, (2, "🍲  é"), (3, f"{long_text} X ")])
