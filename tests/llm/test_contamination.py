from offerchef.llm.contamination import contained_items, decontaminate
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import shingle_set
from tests.llm.corpus import ProseGenerator, make_df, make_documents_df

ITEM_SCHEMA = "item_id long, text string"


def test_containment_matches_brute_force_across_item_and_document_sizes(
    spark, both_plans
):
    generator = ProseGenerator(1)
    items = [
        generator.text(size)
        for size in (5, 6, 7, 9, 12, 13, 20, 21, 37, 68, 69, 140, 400)
    ]
    texts = [f"{generator.text(100_000)} {items[2]}", " ".join(items)]
    for item in items * 12:
        excerpt = generator.choice(
            [item, generator.edited(item, 1), item.rsplit(" ", len(item) // 30)[0]]
        )
        texts.append(
            " ".join(
                [generator.text(generator.randint(0, 300)), excerpt, generator.text(40)]
            )
        )
    texts += [generator.text(200) for _ in range(50)]

    containment_scores = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingle_set, texts))
        for item_id, item_shingles in enumerate(map(shingle_set, items))
    ]
    assert any(0.7 < score < 0.8 for *_, score in containment_scores)
    matches_df = contained_items(
        make_documents_df(spark, texts),
        make_df(spark, list(enumerate(items)), ITEM_SCHEMA),
    )
    assert_same_rows(matches_df, [row for row in containment_scores if row[2] >= 0.8])


def test_ignores_case_and_punctuation_and_handles_null_and_duplicate_rows(spark):
    # Synthetic question, not taken from a real benchmark.
    question = "Which spice turns rice yellow, and why?"
    items = [
        (1, question),
        (1, question),
        (None, question),
        (2, None),
        (3, " ?"),
        (4, "Why not"),
    ]
    contaminated = 'Quiz: "WHICH spice turns\nrice yellow - and why"'
    rows = [
        (1, contaminated),
        (1, contaminated),
        (2, "why, not!"),
        (3, "so why not"),
        (4, None),
        (5, ""),
    ]
    documents_df = make_df(spark, [*rows, (None, contaminated)])
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    expected = [(1, 1, 1.0), (1, None, 1.0), (2, 4, 1.0)]
    assert_same_rows(contained_items(documents_df, benchmark_df), expected)
    assert_same_rows(
        decontaminate(documents_df, benchmark_df), collect_rows(documents_df)[3:]
    )


def test_empty_benchmark_removes_nothing(spark):
    documents_df = make_documents_df(spark, ["one two three four five six", None])
    assert_same_rows(
        decontaminate(documents_df, make_df(spark, [], ITEM_SCHEMA)),
        collect_rows(documents_df),
    )
