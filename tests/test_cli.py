import subprocess
import sys
from pathlib import Path

import pytest

import offerchef
from offerchef.cli import main
from tests.by_hand import stub_recipe
from tests.helpers import collect_rows, write_rows
from tests.shop import BREAD, MILK, make_offer, write_shop


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_shop(tmp_path, [make_offer("a", MILK), make_offer("b", BREAD)])


def test_restore_then_daily(spark, tmp_path, data_dir, capsys):
    lake_args = ["--lake", f"{tmp_path}/lake", "--day", "2024-05-14"]
    daily_args = [
        "daily",
        *lake_args,
        "--settings",
        f"{data_dir}/opco_settings.parquet",
        "--opco",
        "RS",
    ]
    assert main([*daily_args, "--stand-in"]) == 1
    assert "does not exist" in capsys.readouterr().err

    assert main(["restore", *lake_args, "--data", data_dir]) == 0
    assert main(daily_args) == 1
    assert "No model" in capsys.readouterr().err

    assert main([*daily_args, "--stand-in", "--customers", "1"]) == 0
    published = spark.table("recipes_rs").drop("timestamp")
    assert collect_rows(published) == [("a", stub_recipe("['MILK']"))]


def test_ingest(spark, tmp_path):
    file = (
        tmp_path / "in/GR/PersonalOffers/2024-05-14/offer_allocations_GR_20240514.csv"
    )
    file.parent.mkdir(parents=True)
    file.write_text(
        "material_number,customer_public_hash,promotion_header_id\n007,a,1\n"
    )
    assert (
        main(["ingest", "--landing", f"{tmp_path}/in", "--out", f"{tmp_path}/out"]) == 0
    )
    offers = spark.read.parquet(f"{tmp_path}/out/offers")
    assert collect_rows(offers.select("opco", "line_no", "material_number")) == [
        ("GR", 2, "007")
    ]


def test_query_accepts_only_supported_options(data_dir, capsys):
    assert (
        main(["query", "offers_for_customer", "--data", data_dir, "--customer", "b"])
        == 0
    )
    assert "BREAD" in capsys.readouterr().out
    assert (
        main(["query", "offer_articles", "--data", data_dir, "--day", "2024-05-14"])
        == 1
    )


def test_job_writes_tables_to_given_folder(spark, tmp_path, data_dir, capsys):
    backfill_args = [
        "query",
        "recipe_backfill",
        "--data",
        data_dir,
        "--folder",
        f"{tmp_path}/kept",
    ]
    assert main(backfill_args) == 1
    assert "No model" in capsys.readouterr().err
    assert main([*backfill_args, "--stand-in"]) == 0
    assert spark.read.parquet(f"{tmp_path}/kept/recipes").count() == 2


def test_stream_resumes_from_previous_run(tmp_path, data_dir, capsys):
    path_args = [
        "--data",
        data_dir,
        "--landing",
        f"{tmp_path}/in",
        "--folder",
        f"{tmp_path}/job",
    ]
    for material, prompt in [(MILK, "['MILK']"), (BREAD, "['BREAD', 'MILK']")]:
        file = tmp_path / f"in/personal_offers/{material}.parquet"
        write_rows(file, "personal_offers", [make_offer("a", material)])
        assert main(["stream", "recipes", *path_args, "--stand-in"]) == 0
        assert stub_recipe(prompt) in capsys.readouterr().out


def test_application_ships_package_and_removes_only_own_scratch_tables(
    tmp_path, data_dir
):
    shared_dir = tmp_path / "shared folder"
    (shared_dir / "offerchef" / "foreign-table").mkdir(parents=True)
    # Only the driver has the package on its path; Python workers need it shipped to them.
    project_root = str(Path(offerchef.__file__).parents[1])
    script = f"import sys; sys.path.append({project_root!r}); import offerchef.cli; offerchef.cli.main()"
    options = [
        "--data",
        data_dir,
        "--stand-in",
        "--conf",
        f"spark.checkpoint.dir={shared_dir}",
    ]
    command = [sys.executable, "-c", script, "query", "recipe_job_resume", *options]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert stub_recipe("['MILK']") in result.stdout, result.stderr
    remaining = {path.name.partition("-")[0] for path in shared_dir.glob("offerchef/*")}
    assert remaining == {"foreign"}


def test_list_describes_the_queries(capsys):
    assert main(["list"]) == 0
    assert "retry_queue" in capsys.readouterr().out
