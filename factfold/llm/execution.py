"""Helpers for running NumPy code over Spark partitions and groups with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable
from itertools import groupby
from operator import itemgetter
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factfold.llm.ragged import run_lengths, run_starts, slice_batches
from factfold.runtime.files import write_bytes
from factfold.runtime.workspace import intermediate_steps, new_scratch_path

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]
Store = Callable[[DataFrame], DataFrame]

_SOURCE_ARCHIVE_NAME = "factfold-sources.zip"
_SHIP_LIBRARY_LOCK = Lock()
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_partitions(
    rows: DataFrame, function: Callable[[Batches], Iterable[Columns]], columns: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to list or array."""
    with _SHIP_LIBRARY_LOCK:
        _ship_library(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def to_arrow_array(values: Any, field: pa.Field) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(field.type) if is_arrow else pa.array(values, field.type)

    def process_partition(batches: Batches) -> Batches:
        for result in function(batches):
            yield pa.record_batch(
                [to_arrow_array(result[f.name], f) for f in schema], schema=schema
            )
        # Spark reuses Python workers, which would otherwise retain each task type's peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, columns)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    columns: str,
    text: str = "text",
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``function`` to batch slices containing roughly ``slice_bytes`` of text each."""
    return map_partitions(
        rows,
        lambda batches: map(function, slice_batches(batches, text, slice_bytes)),
        columns,
    )


def map_groups(
    rows: DataFrame,
    group: str,
    function: Callable[[Batches], Iterable[Columns]],
    columns: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each group's rows through ``function``, sorted by the ``order`` columns.

    Group keys must be integers. They are assigned to partitions modulo the partition count, so
    equally sized groups with consecutive keys are balanced across tasks.
    """

    def split_by_group(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            group_ids = batch[group].to_numpy()
            starts = run_starts(group_ids)
            for start, length in zip(starts, run_lengths(starts, len(batch))):
                yield group_ids[start], batch.slice(start, length)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for _, group_slices in groupby(split_by_group(batches), itemgetter(0)):
            yield from function(map(itemgetter(1), group_slices))

    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = rows.repartitionById(
        num_partitions, pmod(group, lit(num_partitions)).cast("int")
    )
    return map_partitions(
        partitioned.sortWithinPartitions(group, *order), process_partition, columns
    )


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's columns keyed by name, for passing through alongside new columns."""
    return dict(zip(batch.schema.names, batch.columns))


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Wrap ``intermediate_steps`` with Spark settings for resource-intensive steps.

    Within the context, Arrow batches are kept small and each step's shuffle files are deleted once
    it is materialized.
    """
    previous_settings = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        _configure(spark, _STEP_SETTINGS)
        with intermediate_steps(spark) as store:
            yield store
    finally:
        _configure(spark, previous_settings)


def _configure(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


def _ship_library(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext, so they don't need it installed."""
    sc = spark.sparkContext
    if any(path.endswith(_SOURCE_ARCHIVE_NAME) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(package_files("factfold"), "factfold"):
            archive.writestr(name, source)
    scratch_dir = new_scratch_path(spark, "library")
    write_bytes(spark, scratch_dir, _SOURCE_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(f"{scratch_dir}/{_SOURCE_ARCHIVE_NAME}")


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
