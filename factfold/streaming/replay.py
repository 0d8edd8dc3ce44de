"""Replay stored tables through a streaming job, as in a backfill from historical data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, pmod
from pyspark.sql.types import StructType

from factfold.operators.layout import stored_files
from factfold.runtime import files
from factfold.runtime.workspace import get_scratch_root
from factfold.sources.inputs import INPUT_SCHEMAS, read_input

MAX_FILES_PER_BATCH = 1_000
_MIN_BATCHES = 3
_EVEN_PART_FILES_GLOB = "part-????[02468]*"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int,
    file_glob: str = "*",
) -> DataFrame:
    """Stream the Parquet files under ``path`` that match ``file_glob``, regardless of file age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(
        path, recursiveFileLookup=True, pathGlobFilter=file_glob
    )


def _files_per_batch(file_count: int, num_batches: int) -> int:
    return min(MAX_FILES_PER_BATCH, max(1, math.ceil(file_count / num_batches)))


class _ReplaySource:
    """Stages a table's rows, unchanged, in chunks to be moved into a stream's source directory."""

    def __init__(self, rows: DataFrame, base_dir: str, deliveries: int):
        self._spark = rows.sparkSession
        self._waiting = f"{base_dir}/waiting"
        self._inbox = f"{base_dir}/inbox"
        chunk_id = pmod(monotonically_increasing_id(), deliveries)
        rows.withColumn("delivery", chunk_id).write.parquet(
            self._waiting, partitionBy="delivery"
        )
        files.make_folder(self._spark, self._inbox)
        file_count, _ = stored_files(self._spark, self._waiting)
        files_per_batch = _files_per_batch(file_count, deliveries)
        self.stream = read_parquet_stream(
            self._spark, self._inbox, rows.schema, files_per_batch
        )

    def deliver(self, num_chunks: int) -> None:
        for name in files.list_names(self._spark, self._waiting)[:num_chunks]:
            chunk_id = name.partition("=")[2]
            files.move(
                self._spark, f"{self._waiting}/{name}", f"{self._inbox}/{chunk_id}"
            )


def replay(
    dfs: Sequence[DataFrame],
    run_job: Callable[..., None],
    batches_per_run: Sequence[int] = (2, 1),
) -> None:
    """Stream all rows of the DataFrames through ``run_job(*streams)`` over several runs.

    Each run stops after processing its batches, and the next resumes from the checkpoint.
    """
    spark = dfs[0].sparkSession
    with files.OwnFolder(spark, get_scratch_root(spark)) as temp_dir:
        num_chunks = sum(batches_per_run)
        sources = [
            _ReplaySource(df, f"{temp_dir}/{i}", num_chunks) for i, df in enumerate(dfs)
        ]
        for num_batches in batches_per_run:
            for source in sources:
                source.deliver(num_batches)
            run_job(*(source.stream for source in sources))


def replay_inputs(
    spark: SparkSession,
    table_names: Sequence[str],
    data_dir: str,
    run_job: Callable[..., None],
    columns: Sequence[str] = ("*",),
) -> None:
    """Replay input tables, reading them in place if all are unpartitioned and have enough files.

    When reading in place, the first run sees only even-numbered part files and the second resumes
    with the rest. Otherwise, the tables are copied using ``replay``.
    """
    paths = [f"{data_dir}/{name}.parquet" for name in table_names]
    file_counts = [stored_files(spark, path)[0] for path in paths]
    # Streaming a partitioned table in place would lose the columns encoded in its directory names.
    if min(file_counts) < _MIN_BATCHES or any(
        _is_partitioned(spark, path) for path in paths
    ):
        replay(
            [
                read_input(spark, data_dir, name).select(*columns)
                for name in table_names
            ],
            run_job,
        )
        return
    batch_sizes = [_files_per_batch(count, _MIN_BATCHES) for count in file_counts]
    for file_glob in (_EVEN_PART_FILES_GLOB, "*"):
        source_args = zip(paths, map(INPUT_SCHEMAS.get, table_names), batch_sizes)
        run_job(
            *(
                read_parquet_stream(spark, *args, file_glob).select(*columns)
                for args in source_args
            )
        )


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    return spark.read.format("binaryFile").load(path).columns[-1] != "content"
