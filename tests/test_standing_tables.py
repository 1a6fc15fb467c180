"""Tests for jobs that update stored tables atomically. Recipes and corrupt data are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from offerchef.dataset import Dataset
from offerchef.operators.generation import Generator
from offerchef.plans import bulk_import, erasure
from offerchef.plans.all_or_nothing import publish_all_or_nothing
from offerchef.sources import files
from offerchef.sources.lake import Lake
from offerchef.sources.publish import RECIPE_SCHEMA, standing_recipes
from tests.awkward import make_result_line
from tests.by_hand import stub_recipe
from tests.helpers import assert_same_rows, read_rows, collect_rows, utc
from tests.shop import BREAD, MILK, MONDAY, TUESDAY, make_offer, write_shop
from tests.spy import SpyModel

EARLY = utc("2024-05-06 06:00")
LATE = utc("2024-05-06 07:00")
NOON = utc("2024-05-14 12:00")


def test_bulk_import_reports_outcomes_and_publishes_idempotently(spark, tmp_path):
    lines = [
        (1, EARLY, make_result_line("a", " Čaj\n")),
        (2, LATE, make_result_line("a", status=429)),
        (2, LATE, make_result_line("b", "Sou", "length")),
        (2, LATE, make_result_line(None, "lower batch")),
        (3, LATE, make_result_line(None, "higher batch")),
        (3, LATE, make_result_line("c", "")),
        (3, LATE, make_result_line("d") + make_result_line("d")),
        (3, LATE, '{"status": 200}'),
        (3, LATE, make_result_line("stranger")),
    ]
    rows = [
        (batch, line_no, "RS", TUESDAY, ts, text)
        for line_no, (batch, ts, text) in enumerate(lines)
    ]
    rows.append((9, 1, "RS", MONDAY, EARLY, make_result_line("b", "Monday's soup")))
    offers = [make_offer(customer, MILK) for customer in [*"abcd", None]] + [
        make_offer("b", MILK, MONDAY)
    ]
    data_dir = write_shop(tmp_path, offers, batch_result_lines=rows)
    lake = Lake(spark, f"{tmp_path}/lake")
    snapshots = []
    for day in (MONDAY, TUESDAY, TUESDAY):
        outcomes_df = bulk_import.import_batch_answers(spark, data_dir, day, lake.root)
        snapshots.append(collect_rows(standing_recipes(lake, "RS").read()))

    unanswered = [("b", "cut_off", None, 2, 1), ("c", "failed", None, 3, 1)]
    unanswered += [("d", "missing", None, None, 0)]
    answered = [("a", "ok", " Čaj\n", 1, 2), (None, "ok", "higher batch", 3, 2)]
    assert_same_rows(outcomes_df.drop("opco"), answered + unanswered)
    assert set(snapshots[1]) == set(snapshots[2])
    expected_recipes = {("a", " Čaj\n"), ("b", "Monday's soup"), (None, "higher batch")}
    assert {row[:2] for row in snapshots[2]} == expected_recipes
    resend_df = bulk_import.get_resend_table(lake, TUESDAY).read()
    assert_same_rows(
        resend_df.select("customer_hash", "outcome"), [row[:2] for row in unanswered]
    )
    quarantined_df = (
        bulk_import.get_quarantine_table(lake, TUESDAY)
        .read()
        .select("line_no", "reason")
    )
    assert_same_rows(
        quarantined_df, [(6, "unreadable"), (7, "unreadable"), (8, "no_offers")]
    )


def test_rejected_publish_preserves_table_and_rerun_retries_only_failures(
    spark, tmp_path
):
    data_dir = write_shop(
        tmp_path,
        [
            make_offer("a", MILK),
            make_offer("b", BREAD),
            make_offer("a", MILK, opco="GR"),
        ],
        past_recipes=[("gone", "older", EARLY, "RS"), (None, None, LATE, "RS")],
    )
    lake = Lake(spark, f"{tmp_path}/lake")

    def publish(model, day=TUESDAY):
        return publish_all_or_nothing(
            spark, data_dir, day, None, lake.root, Generator(model)
        )

    spy = SpyModel(tmp_path / "calls")
    gr_row = ("GR", "a", stub_recipe("GR ['MILK']"), NOON)
    failing_model = replace(spy, folder=tmp_path / "first calls", refuses="BREAD")
    assert_same_rows(
        publish(failing_model), [("RS", None, None, LATE, False), (*gr_row, True)]
    )
    failures_df = spark.read.parquet(lake.failure_path("RS", TUESDAY))
    assert collect_rows(failures_df.select("customer_hash", "error")) == [
        ("b", "refused")
    ]

    prompts = {"a": "['MILK']", "b": "['BREAD']"}
    expected = [
        gr_row,
        *(
            ("RS", customer, stub_recipe(prompts[customer]), NOON)
            for customer in prompts
        ),
    ]
    assert_same_rows(publish(spy), [(*row, True) for row in expected])
    assert_same_rows(publish(spy, MONDAY), [(*row, False) for row in expected])
    assert spy.prompts() == ["['BREAD']"]


def test_table_replacement_is_atomic(spark, tmp_path, monkeypatch):
    def make_recipes_df(recipe_expr):
        return (
            spark.range(4)
            .selectExpr("string(id)", recipe_expr, "now()")
            .toDF(*RECIPE_SCHEMA.names)
        )

    def interrupt(*_):
        raise KeyboardInterrupt

    table = standing_recipes(Lake(spark, str(tmp_path)), "RS")
    table.replace(make_recipes_df("'old'"))
    with pytest.raises(Exception, match="lost"):
        table.replace(make_recipes_df("if(id < 3, 'new', raise_error('lost'))"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_file", interrupt)
        table.replace(make_recipes_df("'new'"))
    old_snapshot_df = table.read().groupBy("recipe").count()
    table.replace(make_recipes_df("'new'").where(col("customer_hash") < "2"))
    assert collect_rows(old_snapshot_df) == [("old", 4)]
    assert collect_rows(table.read().groupBy("recipe").count()) == [("new", 2)]


class TestErasure:
    failed = (EARLY, "timeout", None, None, None, None)
    staying = {
        "personal_offers": [
            make_offer("a", MILK),
            *(make_offer(c, MILK, MONDAY) for c in ("a", "a", None)),
        ],
        "recipe_requests": [
            (1, n, c, "RS", MONDAY, EARLY, 9) for n, c in ((1, "a"), (2, None))
        ],
        "model_replies": [(1, 1, 1, *failed), (2, 1, 2, *failed), (3, 2, 3, *failed)],
        "past_recipes": [("a", "Soup", EARLY, "RS"), (None, "Soup", EARLY, "GR")],
    }
    going = {
        "personal_offers": [make_offer("a", MILK, MONDAY, "GR")] * 2,
        "recipe_requests": [(1, 3, "a", "GR", TUESDAY, EARLY, 9)],
        "model_replies": [(4, 1, 3, *failed)] * 3,
        "past_recipes": [("A", "Soup", EARLY, "RS")],
    }

    @pytest.fixture
    def store(self, spark, tmp_path):
        tables = {name: rows + self.going[name] for name, rows in self.staying.items()}
        source = Dataset(
            spark, write_shop(tmp_path, tables.pop("personal_offers"), **tables)
        )
        return erasure.PersonalData.copied_from(source, f"{tmp_path}/store")

    def test_rerun_completes_interrupted_erasure(self, store, tmp_path, monkeypatch):
        original_clean = erasure._clean

        def interrupt_before_replies(table, *args):
            if table == "model_replies":
                raise KeyboardInterrupt
            original_clean(table, *args)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(erasure, "_clean", interrupt_before_replies)
            store.erase(TUESDAY)
        expected_report = [
            ("GR", "a", MONDAY, 2, 1, 3, 0),
            ("RS", "A", None, 0, 0, 0, 1),
        ]
        assert_same_rows(store.erase(TUESDAY), expected_report)
        for table, rows in self.staying.items():
            assert_same_rows(store.current.table(table), rows)
            assert read_rows(f"{tmp_path}/data", table) == rows + self.going[table]
        assert store.erase(TUESDAY).isEmpty()
        assert list((tmp_path / "store").iterdir()) == [Path(store.current.data_dir)]

    def test_row_count_mismatch_aborts_erasure(self, store, monkeypatch):
        wrong_counts_df = erasure.lapsed_customers(store.current, TUESDAY).withColumn(
            "n_replies", lit(0)
        )
        monkeypatch.setattr(erasure, "lapsed_customers", lambda *_: wrong_counts_df)
        with pytest.raises(erasure.ErasureError, match="model_replies"):
            store.erase(TUESDAY)
        assert store.current.table("personal_offers").count() == 6
