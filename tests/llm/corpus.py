"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offerchef.sources.literals import create_literal_df

# Column names the operators use internally. Added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "id text_hash size count key token score predicted first end family house party row row_hash"
    " secrets n_words node vector rank label cuts _salt"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qi ro su ta vö wi xo zu".split()


class ProseGenerator(random.Random):
    """Generates synthetic text in which word 5-grams are very unlikely to repeat by chance."""

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(_SYLLABLES, k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for _ in range(n_edits):
            pos = self.randrange(len(words))
            words[pos : pos + self.randint(0, 1)] = self.words(self.randint(1, 2))
        return " ".join(words)


def make_df(
    spark, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and ``CONFLICTING_COLUMNS`` added."""
    df = create_literal_df(spark, rows, schema).coalesce(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, texts: list[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)))


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select(df.columns[0], column).collect())
