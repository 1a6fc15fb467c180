"""Scratch storage that is shared by all executors and survives executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from offerchef.sources import files

_ARCHIVE_NAME = "offerchef.zip"
_RUN_ID = uuid.uuid4().hex
_distribution_lock = threading.Lock()
_own_folders: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerchef-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that nothing else uses, for output that is kept."""
    return f"{shared_folder(spark)}/offerchef/{purpose}-{uuid.uuid4().hex}"


def working_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted on application exit."""
    run_folder = f"{shared_folder(spark)}/offerchef/working-{_RUN_ID}"
    fs, hadoop_path = files.resolve_path(spark, run_folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{run_folder}/{purpose}-{uuid.uuid4().hex}"


def register_owned_folder(spark: SparkSession, folder: str) -> str:
    """Register a folder that this run is about to create, allowing the run to delete it later."""
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    _own_folders.add(folder)
    return folder


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if this run created it, and return whether it was deleted."""
    if folder not in _own_folders:
        return False
    fs, hadoop_path = files.resolve_path(spark, folder)
    fs.delete(hadoop_path, True)
    _own_folders.discard(folder)
    return True


def store(rows: DataFrame, path: str, rows_per_file: int | None = None) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, purpose: str, rows_per_file: int | None = None) -> DataFrame:
    """Materialize ``rows`` once into a new staging table that is deleted on application exit.

    This truncates the lineage, freezes nondeterministic values, and gives downstream plans column
    pruning and accurate size statistics.
    """
    return store(rows, working_folder(rows.sparkSession, purpose), rows_per_file)


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a staging table that is deleted when the ``with`` block exits.

    Intended for streaming jobs, which cannot rely on cleanup at application exit.
    """
    spark = rows.sparkSession
    folder = register_owned_folder(spark, working_folder(spark, purpose))
    try:
        yield store(rows, folder)
    finally:
        remove_if_owned(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` in memory or on disk, and unpersist when the ``with`` block exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not executors have it installed."""
    sc = spark.sparkContext
    with _distribution_lock:
        if not any(path.endswith(f"/{_ARCHIVE_NAME}") for path in sc.listFiles):
            path = f"{working_folder(spark, 'library')}/{_ARCHIVE_NAME}"
            files.create_file(spark, path, _zip_package())
            sc.addPyFile(files.to_uri(spark, path))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("offerchef", resources.files("offerchef"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
