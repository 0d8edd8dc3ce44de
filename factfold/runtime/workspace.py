"""Scratch space that survives executor loss, and helpers for jobs with multiple Spark actions."""

import atexit
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from factfold.runtime.files import OwnFolder, unique_path

_CONCURRENT_ACTIONS = 6

_run_folders: dict[str, OwnFolder] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="factfold-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str = "job") -> str:
    """Return a unique path in the shared scratch space, cleaned up when the run ends."""
    root = get_scratch_root(spark)
    if root not in _run_folders:
        _run_folders.setdefault(root, OwnFolder(spark, root, "run"))
    return unique_path(_run_folders[root].path, purpose)


@atexit.register
def _remove_run_folders() -> None:
    with suppress(Py4JError, ConnectionError):
        for folder in _run_folders.values():
            folder.remove()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back.

    This truncates lineage in a way that survives executor loss, freezes nondeterministic values,
    and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def intermediate_steps(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose output is deleted when the block exits."""
    with OwnFolder(spark, get_scratch_root(spark)) as temp_dir:
        yield lambda rows: materialize(rows, unique_path(temp_dir, "step"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable, *arguments: Iterable
) -> list:
    """Run independent Spark actions as a concurrent ``map``, so stragglers don't idle executors."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in zip(*arguments)
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    """Create a DataFrame from a few result rows without starting Python workers."""
    structs = array(
        *(struct(*map(lit, row)).cast(f"struct<{columns}>") for row in rows)
    )
    return spark.tvf.inline(structs)
