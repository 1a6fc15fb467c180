"""Helpers for running NumPy code in Spark tasks, on Arrow batches that fit in the CPU cache."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerchef.llm.arrays import Ragged, split_by_weight, is_run_start
from offerchef.sources.scratch import distribute_package

Columns = dict[str, np.ndarray | Ragged | pa.Array | list]

_PIECE_BYTES = 2**20
_CHUNKS = 64
_FAN_IN = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(operator: Callable) -> Callable:
    """Enable shuffle file cleanup after each query while the decorated operator runs.

    Each step of the operator must materialise its output, so the files are never read again.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs):
        conf = SparkSession.active().conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return operator(*args, **kwargs)
        finally:
            if previous_value != "true":
                conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    return wrapper


def apply_arrow_udf(
    work: Callable[..., Columns], schema: str, *columns: Column | str
) -> Column:
    """Apply ``work`` to ``columns`` as a scalar Arrow UDF and return a struct column."""
    distribute_package(SparkSession.active())
    output_schema = arrow_schema(schema)

    def compute(*arrays: pa.Array) -> pa.Array:
        input_batch = pa.record_batch(
            list(arrays), names=[str(n) for n in range(len(arrays))]
        )
        results = [
            to_record_batch(work(*batch.columns), output_schema)
            for batch in pieces([input_batch])
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return arrow_udf(compute, schema)(*columns)


def map_pieces(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns | Iterator[Columns]],
    schema: str,
    cut: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None,
) -> DataFrame:
    """Apply ``work`` to each non-empty batch of ``rows``. It may return or yield its output."""
    distribute_package(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (cut or pieces)(batches):
            result = work(batch)
            for columns in [result] if isinstance(result, dict) else result:
                yield to_record_batch(columns, output_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable,
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Like ``map_pieces``, but each batch holds complete ``key`` groups, sorted by ``order``.

    ``key`` must be a long column. Each call to ``work`` handles many small groups. The caller must
    bound the group size.
    """

    def split_at_group_boundaries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in pieces(batches):
            batch = pa.concat_batches([*pending, batch])
            last_group_start = np.flatnonzero(is_run_start(batch[key].to_numpy()))[-1]
            pending = [batch.slice(last_group_start)]
            if last_group_start:
                yield batch.slice(0, last_group_start)
        yield from pending

    partitioned = rows.repartition(key).sortWithinPartitions(key, *order)
    return map_pieces(partitioned, work, schema, split_at_group_boundaries)


def sum_over_tasks(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Sum element-wise the 1-D arrays of length ``size`` that ``work`` returns for each partition.

    The arrays are chunked and tree-reduced in two shuffles, so only the total reaches the driver.
    """
    distribute_package(rows.sparkSession)
    schema = "chunk int, packed binary"
    bounds = np.linspace(0, size, _CHUNKS + 1).astype(int)

    def encode_chunks(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in enumerate(
            np.split(total.astype(dtype, copy=False), bounds[1:-1])
        ):
            if chunk.any():
                compressed = pa.compress(chunk.tobytes(), "zstd", asbytes=True)
                yield pa.record_batch(
                    {"chunk": pa.array([chunk_id], pa.int32()), "packed": [compressed]}
                )

    def sum_chunks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size, dtype)
        for batch in batches:
            for chunk_id, compressed in zip(
                batch["chunk"].to_pylist(), batch["packed"]
            ):
                chunk = total[bounds[chunk_id] : bounds[chunk_id + 1]]
                chunk += np.frombuffer(
                    pa.decompress(compressed.as_buffer(), chunk.nbytes, "zstd"), dtype
                )
        return total

    chunks = rows.mapInArrow(
        lambda batches: encode_chunks(work(pieces(batches))), schema
    )
    chunks = chunks.withColumn("branch", floor(spark_partition_id() / _FAN_IN))
    for key in (["chunk", "branch"], ["chunk"]):
        chunks = chunks.repartition(*key).mapInArrow(
            lambda batches: encode_chunks(sum_chunks(batches)), schema
        )
    return sum_chunks(chunks.toArrow().to_batches())


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into sub-batches of about 1 MiB. Oversized rows are never split."""
    for batch in batches:
        if not batch.num_rows:
            continue
        string_columns = [
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        ]
        non_string_bytes = batch.nbytes - sum(
            column.nbytes for column in string_columns
        )
        row_bytes = np.full(batch.num_rows, 8 + non_string_bytes // batch.num_rows)
        for column in string_columns:
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in split_by_weight(row_bytes, _PIECE_BYTES))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [columns[name] for name in schema.names]
    arrays = [
        array.to_arrow() if isinstance(array, Ragged) else array for array in arrays
    ]
    return pa.record_batch(arrays, schema=schema)


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
