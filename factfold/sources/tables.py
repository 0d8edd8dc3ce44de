"""Typed Parquet target tables loaded with the write-audit-publish pattern.

Plain Parquet has neither constraints nor transactions, so every load writes to a new directory,
validates the output, and then publishes a versioned JSON manifest listing the table's directories.
If a load fails at any point, the previous version stays readable. Concurrent writers are not
supported. A run deletes its own superseded loads one load later, so readers have time to finish.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from functools import partial
from itertools import accumulate
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from factfold.operators.joins import KeyFilter
from factfold.operators.merge import delete_matching
from factfold.operators.quality import Constraints, enforce_constraints
from factfold.runtime import files
from factfold.runtime.workspace import intermediate_steps

logger = logging.getLogger(__name__)

# Up to this size, shuffling all rows in a merge is cheaper than splitting off the unaffected ones.
MAX_UNSPLIT_BYTES = 4 << 20

_UNPARTITIONED_KEY = "all"
# Hive-style names let Spark read several loads at once and still prune the partitions inside them.
_LOAD_DIR = "load=rows"

_PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class TableSpec:
    """Name, schema, constraints and partitioning of a table.

    Attributes:
        columns: DDL column list. ``NOT NULL`` is enforced.
        key: Primary key columns, which must be non-null and unique in combination.
        labels: Allowed non-null values per string column.
        defaults: SQL default per column, for rows written before the column was added.
        partition_by: A non-null integer or date column, with one directory per value.
    """

    name: str
    columns: str
    key: Sequence[str] = ()
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None


@dataclass
class _TableVersion:
    """Manifest of one table version: directories per partition and writer progress metadata."""

    number: int
    partition_by: str | None
    folders: _PartitionFolders = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    def loads(self) -> set[str]:
        return {path.split("/")[0] for paths in self.folders.values() for path in paths}


class Table:
    """A versioned table defined by ``spec`` and stored at ``<location>/<spec.name>``.

    A load's ``progress`` metadata is committed atomically with its rows, so a job that increments
    stored values can tell after a restart exactly which input it has applied.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{location.rstrip('/')}/{spec.name}"
        declared_schema = StructType.fromDDL(spec.columns)
        required_columns = [
            column.name for column in declared_schema if not column.nullable
        ]
        self._schema = declared_schema.toNullable()
        self._constraints = Constraints(spec.key, required_columns, spec.labels)
        self._versions = f"{self.path}/versions"
        names = files.list_names(spark, self._versions)
        self._seen_number = max(
            (int(name.removesuffix(".json")) for name in names), default=0
        )

    def create(self, replace: bool = False) -> Self:
        """Create the table if it does not exist. With ``replace``, reset an existing one too."""
        version_number = self._latest_number()
        if replace or not version_number:
            self._publish(_TableVersion(version_number, self.spec.partition_by))
        return self

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the latest published version, optionally limited to the given partitions."""
        folders = self._current().folders
        selected = folders if partitions is None else map(str, partitions)
        return self._scan(
            [folder for value in selected for folder in folders.get(value, [])]
        )

    def is_loaded(self, partition: object = None) -> bool:
        """Return whether a load has been published for the table, or for the given partition."""
        folders = self._current().folders
        return bool(folders) if partition is None else str(partition) in folders

    def partitions(self) -> list[str]:
        """Return the values of all partitions with a published load, as strings."""
        return list(self._current().folders)

    def progress(self) -> dict[str, Any]:
        """Return the latest value of each progress metadata key."""
        return self._current().progress

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        progress: Mapping | None = None,
    ) -> None:
        """Overwrite the table, or only the given partitions, to which all rows must belong."""
        self._replace(rows, partitions, progress)

    def replace_files(self, write_fn: Callable[[str], None]) -> None:
        """Overwrite the table with the Parquet files written by ``write_fn(path)``."""
        version = self._current()
        version.folders = self._write_and_audit(write_fn, version)
        self._publish(version)

    def append(self, rows: DataFrame, progress: Mapping | None = None) -> None:
        """Append rows without rewriting existing data, skipping rows whose key already exists."""
        version = self._current()
        with intermediate_steps(self.spark) as materialize:
            if self.spec.key and version.folders:
                rows = materialize(rows.select(*self._typed()))
                existing_df = KeyFilter(rows, self.spec.key).touched(self.read())
                rows = delete_matching(rows, existing_df, self.spec.key)
            for value, folders in self._write(rows, version, sparse=True).items():
                version.folders.setdefault(value, []).extend(folders)
        self._publish(version, progress)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Mapping | None = None,
        on: Sequence[str] = (),
        partitions: Collection | None = None,
    ) -> None:
        """Replace target rows matching the batch's keys with ``merge_fn(matched_df, batch_df)``.

        ``on`` is the merge key and defaults to the primary key. Only the batch's partitions are
        rewritten; passing ``partitions`` can avoid the scan to find them. Unmatched rows in those
        partitions are copied without a shuffle. ``merge_fn`` must pass through any unmatched rows
        it receives, which happens if the partitions are small or the batch is too large for a
        ``KeyFilter``.
        """
        version = self._current()
        if not version.folders:
            self.replace(merge_fn(self.read(), batch_df), progress=progress)
            return
        partitions = partitions if version.partition_by else [_UNPARTITIONED_KEY]
        if partitions is not None and self._is_tiny(version, partitions):
            self.replace(
                merge_fn(self.read(partitions), batch_df), partitions, progress
            )
            return
        with intermediate_steps(self.spark) as materialize:
            batch_df = materialize(batch_df)
            partition_col = version.partition_by or lit(_UNPARTITIONED_KEY)
            partition_counts = dict(batch_df.groupBy(partition_col).count().collect())
            if not partition_counts:
                self._publish(version, progress)
                return
            target_df = self.read(partition_counts)
            if self._is_tiny(version, partition_counts):
                self.replace(merge_fn(target_df, batch_df), partition_counts, progress)
                return
            key_filter = KeyFilter(
                batch_df, on or self.spec.key, sum(partition_counts.values())
            )
            merged_df = merge_fn(key_filter.touched(target_df), batch_df).select(
                *self._typed()
            )
            # When merging on a subset of the primary key, unmatched rows cannot conflict with
            # merged rows, so only the merged rows need validation.
            audited = key_filter if set(on) <= set(self.spec.key) else None
            self._replace(
                key_filter.untouched(target_df).union(merged_df),
                partition_counts,
                progress,
                audited,
            )

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or failed loads, for a retention job to delete."""
        active = self._current().loads()
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{n}"
            for n in names
            if n.startswith(_LOAD_DIR) and n not in active
        ]

    def _is_tiny(self, version: _TableVersion, partitions: Iterable) -> bool:
        folders = (
            path for value in partitions for path in version.folders.get(str(value), [])
        )
        sizes = (files.size(self.spark, f"{self.path}/{folder}") for folder in folders)
        return all(
            total_bytes <= MAX_UNSPLIT_BYTES for total_bytes in accumulate(sizes)
        )

    def _latest_number(self) -> int:
        while files.exists(
            self.spark, f"{self._versions}/{self._seen_number + 1}.json"
        ):
            self._seen_number += 1
        return self._seen_number

    def _current(self) -> _TableVersion:
        if not (version_number := self._latest_number()):
            raise FileNotFoundError(f"no table at {self.path}")
        manifest_json = files.read_text(
            self.spark, f"{self._versions}/{version_number}.json"
        )
        manifest = json.loads(manifest_json)
        return _TableVersion(*(manifest[entry.name] for entry in fields(_TableVersion)))

    def _publish(self, version: _TableVersion, progress: Mapping | None = None) -> None:
        version.number += 1
        version.progress |= progress or {}
        filename = f"{version.number}.json"
        files.write_text(
            self.spark, self._versions, filename, json.dumps(asdict(version))
        )
        logger.info("published version %d of %s", version.number, self.path)

    def _typed(self) -> list[Column]:
        return [col(column.name).cast(column.dataType) for column in self._schema]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = [
                lit(None).cast(c.dataType).alias(c.name) for c in self._schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        rows = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        for name, default in self.spec.defaults.items():
            rows = rows.withColumn(name, coalesce(name, expr(default)))
        return rows.select(*self._schema.names)

    def _replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None,
        progress: Mapping | None,
        audited: KeyFilter | None = None,
    ) -> None:
        version = self._current()
        new_folders = self._write(rows, version, audited=audited)
        if partitions is None:
            version.folders = new_folders
        else:
            cleared_partitions = {str(value): [] for value in partitions}
            if unexpected := new_folders.keys() - cleared_partitions.keys():
                raise ValueError(
                    f"{self.spec.name}: rows for other partitions: {sorted(unexpected)}"
                )
            version.folders |= cleared_partitions | new_folders
        self._publish(version, progress)

    def _write(
        self,
        rows: DataFrame,
        version: _TableVersion,
        sparse: bool = False,
        audited: KeyFilter | None = None,
    ) -> _PartitionFolders:
        rows = rows.select(*self._typed())
        if sparse:
            # Rebalance to avoid every task writing a small file to every partition.
            rows = rows.hint("rebalance", *filter(None, [version.partition_by]))
        write_fn = partial(rows.write.parquet, partitionBy=version.partition_by)
        return self._write_and_audit(write_fn, version, audited)

    def _write_and_audit(
        self,
        write_fn: Callable[[str], None],
        version: _TableVersion,
        audited: KeyFilter | None = None,
    ) -> _PartitionFolders:
        active = version.loads()
        for previous_load in files.OwnFolder.made_under(self.path):
            if previous_load.name not in active:
                previous_load.remove()
        folder = files.OwnFolder(self.spark, self.path, _LOAD_DIR)
        write_fn(folder.path)
        if version.partition_by:
            names = files.list_names(self.spark, folder.path)
            new_folders = {
                name.partition("=")[2]: f"{folder.name}/{name}" for name in names
            }
        else:
            new_folders = {_UNPARTITIONED_KEY: folder.name}
        if self._constraints:
            rows = self._scan(list(new_folders.values()))
            enforce_constraints(
                audited.touched(rows) if audited else rows,
                self._constraints,
                self.spec.name,
            )
        return {value: [path] for value, path in new_folders.items()}
