from types import SimpleNamespace

import pytest

from offerchef.sources import scratch
from offerchef.sources.files import exists
from offerchef.sources.keyed_table import KeyedTable
from offerchef.sources.revisions import RevisionLog, hash_bucket
from offerchef.sources.scratch import shared_folder, stage, staged
from tests.helpers import assert_same_rows, get_physical_plan, session_settings

SCHEMA = "key string, value int"


def test_upserts_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=3)
    expected = {}
    for value, keys in enumerate(
        [["a", None], ["b"], [], [None, ""], ["a"], ["c"], ["b"], ["d"]]
    ):
        table.upsert(spark.createDataFrame([(key, value) for key in keys], SCHEMA))
        expected.update(dict.fromkeys(keys, value))
        assert_same_rows(table.read().drop("revision"), list(expected.items()))
        assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3


def test_revision_log_compacts_recent_folders_and_skips_large_older_one(
    spark, tmp_path
):
    log = RevisionLog(spark, str(tmp_path), "id long", ["id"], max_folders=2)
    span_lengths = []
    for revision in range(8):
        log.append(spark.range(revision, revision + 1), revision)
        span_lengths.append([span.length for span in log.live()])
    assert span_lengths == [[1], [1, 1], [3], [3, 1], [3, 2], [6], [6, 1], [6, 2]]
    assert_same_rows(log.read(), [(revision, revision) for revision in range(8)])
    assert len(list(tmp_path.iterdir())) == 4

    [bucket] = spark.range(3, 4).select(hash_bucket(["id"])).first()
    assert f"EqualTo(bucket,{bucket})" in get_physical_plan(log.read([bucket]))
    assert_same_rows(log.read([bucket]), [(3, 3)])


def test_folders_created_by_other_runs_are_never_deleted(spark, tmp_path, monkeypatch):
    log = RevisionLog(spark, str(tmp_path), "id long", ["id"])
    log.append(spark.range(1), 0)
    [previous_run_span] = log.live()
    monkeypatch.setattr(scratch, "_own_folders", set())
    for revision in (1, 2):
        log.append(spark.range(1), revision, replacing=True)
    assert log.expire() == [previous_run_span.folder]
    assert len(list(tmp_path.iterdir())) == 2


def test_committed_revision_is_not_rewritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for value in (1, 2):
        table.upsert(spark.createDataFrame([("a", value)], SCHEMA), revision=0)
    assert_same_rows(table.read(), [("a", 1, 0)])


def test_staging_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = stage(spark.range(5), "numbers").inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_staged_context_deletes_only_its_own_table(spark):
    retained_df = stage(spark.range(3), "numbers")
    with staged(spark.range(5), "numbers") as temp_df:
        assert temp_df.count() == 5
    assert not any(exists(spark, path) for path in temp_df.inputFiles())
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_and_reuses_default_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert shared_folder(session) == shared_folder(session) == checkpoint_dirs[1]
