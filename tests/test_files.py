import json

from offerchef.dataset import Dataset
from offerchef.plans.bulk_export import read_batches, write_batches
from offerchef.plans.ingest import offer_files_quarantine, offer_files_read
from offerchef.sources.deliveries import read_lines
from tests.awkward import DAY
from tests.helpers import assert_same_rows, collect_rows, session_settings


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    contents = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(3000)],
        "deep/b.csv": ["x", "y"],
    }
    for name, lines in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\r\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = collect_rows(read_lines(spark, str(tmp_path)))
    assert sorted((path.split(f"{tmp_path}/")[1], *rest) for path, *rest in lines) == [
        (name, *line) for name in contents for line in enumerate(contents[name], 1)
    ]


def test_ingest_partitions_by_opco_and_date_and_quarantines_bad_rows(
    spark, tmp_path, awkward_dir
):
    offer_files_read(spark, awkward_dir, str(tmp_path))
    assert {
        str(partition.relative_to(tmp_path))
        for partition in tmp_path.glob("offers/*/*")
    } == {
        "offers/opco=RS/offer_date=2024-05-14",
        "offers/opco=GR/offer_date=2024-02-29",
    }
    quarantined = collect_rows(offer_files_quarantine(spark, awkward_dir))
    assert {row[-1] for row in quarantined} == {
        "bad_path",
        "bad_header",
        "malformed_line",
    }
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), quarantined)


def test_prompts_round_trip_through_batch_request_files(
    spark, tmp_path, awkward_dir, both_plans
):
    prompts = Dataset(spark, awkward_dir).prompts(DAY)
    batch_dir = tmp_path / "batches"
    manifest = write_batches(prompts, str(batch_dir), batch_bytes=2_000)
    exported = read_batches(spark, str(batch_dir))
    message_cols = ["opco", "customer_hash", "system_message", "prompt"]
    assert_same_rows(
        exported.select(message_cols), collect_rows(prompts.select(message_cols))
    )
    manifest_cols = ["opco", "customer_hash", "batch_no"]
    assert_same_rows(
        exported.select(manifest_cols), collect_rows(manifest.select(manifest_cols))
    )

    files = list(batch_dir.rglob("*.json"))
    assert len(files) == manifest.select("opco", "batch_no").distinct().count() > 3
    for line in (line for file in files for line in file.read_bytes().splitlines()):
        request = json.loads(line)
        assert request.keys() == {
            "customer_hash",
            "system_message",
            "prompt",
            "temperature",
        }
        assert request["temperature"] == 0
