from collections import Counter

import pytest

from offerchef.llm.paragraphs import ParagraphDeduplicator
from tests.llm.brute_force import (
    links,
    shingle_set,
    connected_components,
    find_word_positions_in_spans,
)
from tests.llm.corpus import ProseGenerator, make_df, make_documents_df


def test_removed_paragraphs_match_brute_force_components(spark, as_if_huge):
    generator, paragraphs = ProseGenerator(1), []
    for size in (40, 70, 150):
        text = original = generator.text(size)
        for _ in range(20):
            text = generator.edited(text, generator.randint(0, 2))
            paragraphs += [
                text,
                generator.edited(original, generator.randint(0, 4)),
                generator.text(size),
            ]
    generator.shuffle(paragraphs)
    shingle_sets = dict(enumerate(map(shingle_set, paragraphs)))
    components = connected_components(shingle_sets, links(shingle_sets))
    expected = {
        (n // 2, n % 2 == 1, min_id // 2)
        for n, min_id in components.items()
        if min_id != n
    }

    documents_df = make_documents_df(
        spark, [f"{a}\n\n{b}" for a, b in zip(paragraphs[::2], paragraphs[1::2])]
    )
    removals_df = ParagraphDeduplicator(recall=0.99999, block_rows=3).removals(
        documents_df
    )
    paragraph_removals = removals_df.where("end - first > 32").collect()
    assert {
        (row.doc_id, row.first > 0, row.keeper_id) for row in paragraph_removals
    } == expected


def test_removes_all_words_from_later_duplicates_of_short_documents(spark):
    generator = ProseGenerator(3)
    multiline_text = "\n".join(generator.text(13) for _ in range(3))
    short_text = generator.text(2)
    titled_text = f"{generator.text(2)}\n{generator.text(40)}"
    texts = [
        multiline_text,
        short_text,
        titled_text,
        " ",
        multiline_text,
        f"{multiline_text} more",
        short_text,
        " ",
    ]
    result_df = (
        ParagraphDeduplicator()
        .deduplicate(make_documents_df(spark, texts))
        .orderBy("doc_id")
    )
    assert [row.n_removed_words for row in result_df.collect()] == [
        0,
        0,
        0,
        0,
        39,
        40,
        2,
        0,
    ]


class TestOnPlantedCopies:
    writer = ProseGenerator(2)
    paragraph, passage, line, long = map(writer.text, (90, 50, 31, 50_000))
    rows = [
        (1, f"{line}\n{paragraph}\n{writer.text(200)} {passage} {writer.text(70)}"),
        (2, f"čaj 🍵\n{writer.edited(paragraph, 1).replace('a', 'A')}\r\nend"),
        (
            3,
            f"{writer.text(100)} {passage.replace(' ', chr(10), 3)} {writer.text(300)}",
        ),
        (4, f"{line}\n{writer.text(120)}"),
        (5, long),
        (5, long),
        (6, f"{writer.text(50_000)}\n{paragraph}"),
        (6, "another text under that id"),
        (None, paragraph),
        (7, None),
        (8, ""),
    ]

    @pytest.fixture(scope="class")
    @classmethod
    def result(cls, spark):
        return ParagraphDeduplicator().deduplicate(make_df(spark, cls.rows)).collect()

    def test_preserves_first_occurrences_short_repeats_and_edge_case_rows(self, result):
        unchanged = [(row.doc_id, row.text) for row in result if not row.spans]
        assert Counter(unchanged) == Counter(
            self.rows[:1] + self.rows[3:6] + self.rows[7:]
        )

    def test_removes_entire_near_duplicate_paragraph(self, result):
        assert [row.text for row in result if row.doc_id == 2] == ["čaj 🍵\n\r\nend"]

    def test_removes_embedded_duplicate_and_preserves_surrounding_text(self, result):
        [row] = [row for row in result if row.doc_id == 3]
        removed_positions = find_word_positions_in_spans(self.rows[2][1], row.spans)
        assert len(
            removed_positions
        ) == row.n_removed_words >= 32 and removed_positions <= set(range(100, 150))

    def test_removes_duplicate_at_end_of_long_text(self, result):
        assert sorted(row.n_removed_words for row in result if row.doc_id == 6) == [
            0,
            90,
        ]
