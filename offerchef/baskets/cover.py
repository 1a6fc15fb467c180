"""Greedy maximum coverage: select a few articles that together cover the most baskets."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, broadcast, col, desc

from offerchef.baskets.food import (
    explode_baskets,
    build_food_baskets,
    with_basket_total,
)
from offerchef.dataset import Dataset
from offerchef.functions.per_company import by_opco
from offerchef.keys import ARTICLE
from offerchef.operators.ordering import top_per_group
from offerchef.sources.literals import create_literal_df

_SHORTLIST_SIZE = 256


def greedy_cover(
    baskets: DataFrame, steps: int, shortlist: int = _SHORTLIST_SIZE
) -> DataFrame:
    """Return the material in most uncovered baskets, and its count, per company and ``step``.

    Each step runs one distributed count for all companies and selects one material per company,
    which is added to the next step's filter. Counts never increase, so after a full count, later
    steps recount only each company's top ``shortlist`` materials, as long as one of them exceeds
    the upper bound for all other materials.
    """
    result_rows, selected_by_opco, uncovered, candidates = (
        [],
        defaultdict(list),
        baskets,
        [],
    )
    for step in range(1, steps + 1):
        items = explode_baskets(uncovered)
        best_rows = (
            _pick_from_shortlist(items, candidates, shortlist) if candidates else None
        )
        if best_rows is None:
            candidates = _collect_top_materials(items, shortlist)
            best_rows = [row for row in candidates if row.place == 1]
        if not best_rows:
            break
        for row in best_rows:
            result_rows.append((row.opco, step, row.material_number, row.n_new))
            selected_by_opco[row.opco].append(row.material_number)
        uncovered = baskets.where(
            ~arrays_overlap("materials", by_opco(selected_by_opco))
        )
    schema = "opco string, step int, material_number string, n_new bigint"
    return create_literal_df(baskets.sparkSession, result_rows, schema)


def _collect_top_materials(items: DataFrame, count: int) -> list[Row]:
    counts = items.groupBy(ARTICLE).agg(F.sum("weight").alias("n_new"))
    return top_per_group(
        counts, ["opco"], [desc("n_new"), "material_number"], count
    ).collect()


def _pick_from_shortlist(
    items: DataFrame, candidates: list[Row], shortlist: int
) -> list[Row] | None:
    """Return each company's best candidate, or None if an unlisted material could tie or beat it."""
    keys = [(row.material_number, row.opco) for row in candidates]
    shortlist_df = create_literal_df(
        items.sparkSession, keys, "material_number string, opco string"
    )
    best_rows = _collect_top_materials(
        items.join(broadcast(shortlist_df), ARTICLE, "left_semi"), 1
    )
    best_counts = {row.opco: row.n_new for row in best_rows}
    cutoffs = [row for row in candidates if row.place == shortlist]
    return (
        best_rows
        if all(best_counts.get(cutoff.opco, 0) > cutoff.n_new for cutoff in cutoffs)
        else None
    )


def fallback_ingredient_cover(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Select food articles whose fallback recipes would cover the most customers in a model outage."""
    data = Dataset(spark, data_dir)
    baskets = build_food_baskets(data.offers, data.catalog)
    cumulative_covered = F.sum("n_new").over(Window.partitionBy("opco").orderBy("step"))
    selected = with_basket_total(greedy_cover(baskets, steps), baskets)
    return selected.withColumn("covered_share", cumulative_covered / col("total")).drop(
        "total"
    )
