"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import inspect

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

import corpus_pipeline
from offerchef.llm import queries
from offerchef.llm.tables import read_table
from offerchef.sources.literals import create_literal_df
from offerchef.sources.scratch import stage
from tests.helpers import running_queries
from tests.llm.corpus import ProseGenerator, collect_by_id, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
QUERIES = [
    value for value in vars(queries).values() if inspect.getmodule(value) is queries
]


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    generator = ProseGenerator(1)
    fake_secret = "c0ffee" * 5
    benchmark_item, texts = generator.text(20), {
        n: generator.text(100) for n in range(200)
    }
    texts |= {n: " ### ".join(generator.words(60)) for n in range(200, 260)} | {
        260: None,
        261: "",
    }
    texts |= {
        300: texts[0],
        301: generator.edited(texts[1], 1),
        302: f"{generator.text(80)} {benchmark_item}",
    }
    texts[303] = f"{generator.text(100)} password={fake_secret}"
    tables = {
        "documents": [
            (n, text, None, ["a", "b", None][n % 3], None) for n, text in texts.items()
        ],
        "labels": [(n, int(n < 200)) for n in range(100, 240)],
        "benchmark": [(1, benchmark_item)],
    }
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")

    stage_dfs = [read_table(spark, str(tmp_path), "documents")]
    for name, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], str(tmp_path)), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    ids = [collect_by_id(df, "text").keys() for df in stage_dfs[:-1]]
    assert [a - b for a, b in zip(ids, ids[1:])] == [
        set(range(200, 262)),
        {300, 301},
        {302},
        set(),
    ]
    redacted_texts = {n: texts[n].replace(fake_secret, "[SECRET]") for n in ids[-1]}
    assert collect_by_id(stage_dfs[-2], "text") == redacted_texts

    n_words = F.sum(regexp_count("text", lit(r"\S+")))
    words_before_mix, words_after_mix = (
        df.agg(n_words).first()[0] for df in stage_dfs[-2:]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, rel=0.002)


@pytest.mark.parametrize("query", [corpus_pipeline.run, *QUERIES])
class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcome(cls, request, spark, tmp_path_factory):
        data_dir = tmp_path_factory.mktemp("no-corpus")
        for name, schema in SCHEMAS.items():
            create_literal_df(spark, [], schema).write.parquet(
                f"{data_dir}/{name}.parquet"
            )
        with running_queries(request, spark, str(data_dir)) as outcome:
            yield outcome

    def test_returns_no_rows(self, outcome, query):
        assert outcome(query).table.num_rows == 0
