"""Catalog tables bucketed on a join key for shuffle-free joins."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, pmod, spark_partition_id, xxhash64

from factfold.runtime import files

_WRITERS_PER_BUCKET = 4
_DATA_DIR = "rows"


@dataclass(frozen=True)
class _TableVersion:
    """Metadata needed to register a table version in the Spark catalog."""

    number: int
    folder: str
    columns: str
    buckets: int


class BucketedTable:
    """A bucketed Parquet table stored under ``<location>/<name>``.

    Spark stores bucketing metadata in its catalog. A manifest next to the data records the current
    data directory, schema and bucket count, so any session can re-register the table. The bucket
    count passed in applies on create and replace; an existing table keeps its own.
    """

    def __init__(
        self, spark: SparkSession, location: str, name: str, key: str, num_buckets: int
    ):
        self.spark = spark
        self.path = f"{location.rstrip('/')}/{name}"
        self.name = name
        self.key = key
        self.buckets = num_buckets
        self._versions = f"{self.path}/bucketing"

    def exists(self) -> bool:
        """Return whether any session has published a version of this table."""
        return self._latest_number() > 0

    def read(self) -> DataFrame:
        """Read the current version through the catalog to preserve bucketing."""
        return self.spark.table(self._register(self._current()))

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` to a new directory and, on success, publish it as the current version."""
        self._publish(self._write(self._by_bucket(df, self.buckets), self.buckets))

    def append(self, df: DataFrame) -> None:
        """Append rows to their buckets, creating the table if it does not exist."""
        if not self.exists():
            self.replace(df)
            return
        version = self._current()
        table_name = self._register(version)
        df = df.select(*self.spark.table(table_name).columns)
        self._by_bucket(df, version.buckets).write.insertInto(table_name)

    def compact(self) -> None:
        """Compact each bucket into one file, publishing the result only if the checksums match."""
        version = self._current()
        current_df = self._read_files(version)
        new_version = self._write(
            current_df.repartition(version.buckets, self.key), version.buckets
        )
        if _checksum(self._read_files(new_version)) != _checksum(current_df):
            raise RuntimeError(f"compacting {self.path} changed its rows")
        self._publish(new_version)

    def unused_folders(self) -> list[str]:
        """List directories of other runs' superseded or failed writes, for retention cleanup."""
        names = files.list_names(self.spark, self.path)
        current_dir = self._current().folder
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(_DATA_DIR) and name != current_dir
        ]

    def _latest_number(self) -> int:
        manifest_names = files.list_names(self.spark, self._versions)
        return max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=0
        )

    def _current(self) -> _TableVersion:
        if not (version_number := self._latest_number()):
            raise FileNotFoundError(f"no bucketed table at {self.path}")
        manifest_json = files.read_text(
            self.spark, f"{self._versions}/{version_number}.json"
        )
        return _TableVersion(**json.loads(manifest_json))

    def _catalog_name(self, dir_name: str) -> str:
        return f"{self.name}_{dir_name.rpartition('-')[2]}"

    def _register(self, version: _TableVersion) -> str:
        table_name = self._catalog_name(version.folder)
        if self.spark.catalog.tableExists(table_name):
            self.spark.catalog.refreshTable(table_name)
            return table_name
        path = files.qualify_path(self.spark, f"{self.path}/{version.folder}")
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE `{table_name}` ({version.columns}) USING parquet CLUSTERED BY (`{self.key}`) "
            f"SORTED BY (`{self.key}`) INTO {version.buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return table_name

    def _read_files(self, version: _TableVersion) -> DataFrame:
        return self.spark.read.schema(version.columns).parquet(
            f"{self.path}/{version.folder}"
        )

    def _write(self, df: DataFrame, num_buckets: int) -> _TableVersion:
        data_dir = files.OwnFolder(self.spark, self.path, _DATA_DIR)
        writer = df.write.bucketBy(num_buckets, self.key).sortBy(self.key)
        path = files.qualify_path(self.spark, data_dir.path)
        writer.saveAsTable(self._catalog_name(data_dir.name), "parquet", path=path)
        schema_ddl = df.schema.toNullable().toDDL()
        return _TableVersion(
            self._latest_number() + 1, data_dir.name, schema_ddl, num_buckets
        )

    def _publish(self, version: _TableVersion) -> None:
        manifest_json = json.dumps(asdict(version))
        files.write_text(
            self.spark, self._versions, f"{version.number}.json", manifest_json
        )
        for data_dir in files.OwnFolder.made_under(self.path):
            if data_dir.name != version.folder:
                self.spark.sql(
                    f"DROP TABLE IF EXISTS `{self._catalog_name(data_dir.name)}`"
                )
                data_dir.remove()

    def _by_bucket(self, df: DataFrame, num_buckets: int) -> DataFrame:
        # Salt each bucket across a few tasks to spread hot keys while keeping the file count low.
        # Unlike a repartition, a rebalance also splits partitions that are still too large.
        bucket_id = pmod(F.hash(self.key), num_buckets)
        writer_id = (
            bucket_id * _WRITERS_PER_BUCKET + spark_partition_id() % _WRITERS_PER_BUCKET
        )
        return (
            df.withColumn("_writer", writer_id)
            .hint("rebalance", "_writer")
            .drop("_writer")
        )


def _checksum(df: DataFrame) -> tuple:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first())
