"""Bucketed warehouse tables that can be joined on their bucket columns without a shuffle."""

from collections.abc import Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from obsync.functions.values import literal
from obsync.sinks.tables import DatePartitionedTable


class BucketedTable(DatePartitionedTable):
    """A table partitioned by month of ``obs_day``, then bucketed and sorted by ``keys``.

    Spark only gets bucketing metadata from a catalog, so each table version is registered on first read as an
    external table whose partitions point to the current directories. No persistent metastore is required.
    The bucket count is fixed by the first write. ``notes`` are persisted with the next write.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int
    ) -> None:
        super().__init__(spark, path, col("obs_day"))
        self._keys = list(keys)
        self.buckets = self._manifest.get("buckets", buckets)
        self.notes = self._manifest.get("notes", {})

    def _write(self, df: DataFrame, folder: str | None = None) -> list[str]:
        version_dir = self._new_folder()
        table_name = f"obsync_{uuid4().hex}"
        # One task per bucket writes one file per month. Input that already has this partitioning is not reshuffled.
        writer = (
            df.withColumn("month", self._label)
            .repartition(self.buckets, *self._keys)
            .write.partitionBy("month")
        )
        writer = writer.bucketBy(self.buckets, *self._keys).sortBy(*self._keys)
        writer.saveAsTable(
            table_name,
            "parquet",
            path=f"{self._files.uri()}/{version_dir}",
            **self._options,
        )
        # The table is external, so dropping it keeps the data files.
        self.spark.sql(f"DROP TABLE {table_name}")
        return [f"{version_dir}/{name}" for name in self._files.names(version_dir)]

    def _commit(
        self, folders: list[str], schema: StructType, batch: int | None = None
    ) -> None:
        super()._commit(folders, schema, batch, buckets=self.buckets, notes=self.notes)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return super()._read(folders)
        return (
            self.spark.table(self._entry())
            .filter(col("month").isin([*map(_parse_partition_month, folders)]))
            .drop("month")
        )

    def _entry(self) -> str:
        root = self._files.uri()
        bucket_cols = ", ".join(self._keys)
        table_name = f"obsync_{sha256(' '.join([root, *self._folders]).encode()).hexdigest()[:32]}"
        schema_ddl = StructType.fromJson(self._manifest["schema"]).toDDL()
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}, month STRING) USING parquet PARTITIONED BY (month)
                CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.buckets} BUCKETS LOCATION {literal(root)}"""
        )
        partition_specs = (
            f"PARTITION (month = '{_parse_partition_month(folder)}') LOCATION {literal(f'{root}/{folder}')}"
            for folder in self._folders
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return table_name


def _parse_partition_month(folder: str) -> str:
    return folder.rpartition("=")[2]
