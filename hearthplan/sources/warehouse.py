"""Storage for job output: Parquet tables with atomic writes."""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthplan.schema import ID, TYPED_SCHEMA
from hearthplan.session import TABLE_FOLDERS, get_shuffle_partitions, get_tuning_setting
from hearthplan.sources import filesystem
from hearthplan.sources.buckets import read_bucketed_table, write_bucketed_table
from hearthplan.sources.scratch import new_scratch_path

_TAG_PATTERN = r"[A-Za-z0-9_-]*"
_SUBFOLDER_PATTERN = re.compile(rf"(\d+)\.(replace|append)\.({_TAG_PATTERN})\.(\w+)")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


class _WriteMetadata(NamedTuple):
    """Metadata of a single write, encoded in its subfolder name."""

    number: str
    kind: str
    tag: str
    attempt: str


class TableFolder:
    """A table stored as numbered subfolders, one per write.

    A write is committed once Spark adds the success marker to its subfolder. The table consists of
    the latest ``replace`` plus every later ``append``. Nothing is overwritten, so a failed write leaves
    the table unchanged and readers are unaffected. A write may carry a ``tag``; repeating a tag is a
    no-op, which makes job restarts and batch replays idempotent. Only one job may write at a time.
    An append compacts the table once ``spark.hearthplan.tableFolders`` subfolders are in use.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._own_writes: list[_WriteMetadata] = []
        self._view: str | None = None

    def exists(self) -> bool:
        return bool(self._writes())

    def has(self, tag: str) -> bool:
        return any(write.tag == tag for write in self._writes())

    def folders(self) -> list[str]:
        """Return the Parquet folders of the current snapshot, for tools that read the files directly."""
        return [self._folder(write) for write in self._recent_writes()]

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if a schema is declared and nothing has been written."""
        return self._scan(self._recent_writes(), self.schema)

    def is_crowded(self) -> bool:
        return len(self._recent_writes()) >= get_tuning_setting(
            self.spark, TABLE_FOLDERS
        )

    def replace(
        self, df: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        self._write(df, "replace", tag, partition_by)

    def append(
        self, df: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        if self.is_crowded():
            self._fold(self.read().unionByName(df, allowMissingColumns=True), tag)
        else:
            self._write(df, "append", tag, partition_by)

    def register(self, view_name: str) -> None:
        """Register the table as a temporary view that is refreshed whenever this instance writes."""
        self._view = view_name
        self.read().createOrReplaceTempView(view_name)

    def prune(self, keep: int = 1) -> None:
        """Delete this instance's writes that precede the table's last ``keep`` replacements.

        Writes from other runs are never deleted.
        """
        retained_writes = self._recent_writes(keep) if keep else []
        for write in self._own_writes:
            if write not in retained_writes:
                filesystem.remove(self.spark, self._folder(write))
        self._own_writes = [
            write for write in self._own_writes if write in retained_writes
        ]

    def drop(self) -> None:
        """Empty the table. Writes from a stopped run are superseded rather than deleted."""
        if set(self._writes()) <= set(self._own_writes):
            self.prune(keep=0)
        else:
            self.replace(self.read().limit(0))
            self.prune()

    def _fold(self, snapshot_df: DataFrame, tag: str) -> None:
        self.replace(snapshot_df, tag)
        self.prune(keep=2)

    def _write(
        self, df: DataFrame, kind: str, tag: str, partition_by: Sequence[str]
    ) -> None:
        if not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(f"A tag holds only letters, digits, '_' and '-': {tag!r}")
        self.schema = self.schema or df.schema
        mismatched_columns = [
            field.name
            for field in self.schema
            if (field.name, field.dataType.simpleString()) not in df.dtypes
        ]
        if mismatched_columns:
            raise ValueError(
                f"These columns of {self.path} are missing or of another type: {', '.join(mismatched_columns)}"
            )
        committed_writes = self._writes()
        if tag and any(write.tag == tag for write in committed_writes):
            return
        version = int(committed_writes[-1].number) + 1 if committed_writes else 1
        self._save(
            df,
            _WriteMetadata(f"{version:09d}", kind, tag, uuid.uuid4().hex[:12]),
            partition_by,
        )
        if self._view:
            self.register(self._view)

    def _save(
        self, df: DataFrame, write: _WriteMetadata, partition_by: Sequence[str]
    ) -> None:
        self._begin(df, write).parquet(
            self._folder(write), partitionBy=list(partition_by) or None
        )

    def _begin(self, df: DataFrame, write: _WriteMetadata) -> DataFrameWriter:
        self._own_writes.append(write)
        return df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )

    def _scan(
        self, writes: list[_WriteMetadata], schema: StructType | None
    ) -> DataFrame:
        if writes:
            reader = (
                self.spark.read.schema(schema)
                if schema
                else self.spark.read.option("mergeSchema", True)
            )
            return reader.parquet(*map(self._folder, writes))
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return empty_table(self.spark, schema)

    def _writes(self) -> list[_WriteMetadata]:
        folder_names = filesystem.list_committed_folders(self.spark, self.path)
        return [
            _WriteMetadata(*match.groups())
            for match in map(_SUBFOLDER_PATTERN.fullmatch, folder_names)
            if match
        ]

    def _recent_writes(self, n_replacements: int = 1) -> list[_WriteMetadata]:
        writes = self._writes()
        replace_indices = [
            index for index, write in enumerate(writes) if write.kind == "replace"
        ]
        return (
            writes[replace_indices[-n_replacements] :]
            if len(replace_indices) >= n_replacements
            else writes
        )

    def _folder(self, write: _WriteMetadata) -> str:
        return f"{self.path}/{'.'.join(write)}"


class KeyedTable(TableFolder):
    """A merge-on-read table with one row per ``key``, where appends are upserts.

    An upsert writes only the changed rows. All subfolders share the same bucketing on the key, so
    neither reads nor key lookups shuffle the table. A ``replace`` uses the session's shuffle partition
    count as the bucket count and produces a single folder that other tools can read without merging.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        super().__init__(spark, filesystem.to_absolute_path(spark, path), schema)
        self.key = key

    def read(self) -> DataFrame:
        writes = self._recent_writes()
        base_writes = [write for write in writes if write.kind == "replace"]
        base_df = self._scan(base_writes, self.schema)
        if writes == base_writes:
            return base_df
        changes_df = self._scan(
            writes[len(base_writes) :],
            StructType([*self.schema]).add("_gone", "boolean").add("_at", "long"),
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("_at"))
        )
        return self._changed(
            base_df, changes_df.withColumn("_at", recency_rank).filter("_at = 1")
        )

    def of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``. Only the lookup keys are shuffled."""
        return self.read().join(
            keys_df.select(self.key).distinct().hint("shuffle_hash"), self.key, "semi"
        )

    def append(self, df: DataFrame, tag: str = "", gone: Column | None = None) -> None:
        """Upsert ``df``, which must have unique keys. Where ``gone`` is true, delete the key's row instead."""
        changes_df = df.select(
            *self.schema.names, F.lit(False if gone is None else gone).alias("_gone")
        )
        if self.is_crowded():
            self._fold(self._changed(self.read(), changes_df), tag)
        else:
            self._write(changes_df, "append", tag, ())

    def _changed(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(
            changes_df.select(self.key).hint("shuffle_hash"), self.key, "anti"
        )
        return unchanged_df.select(*self.schema.names).union(
            changes_df.filter("NOT _gone").select(*self.schema.names)
        )

    def _save(
        self, df: DataFrame, write: _WriteMetadata, partition_by: Sequence[str]
    ) -> None:
        n_buckets = get_shuffle_partitions(self.spark)
        if write.kind == "append":
            n_buckets = next(map(self._buckets, self._recent_writes()), n_buckets)
            df = df.withColumn("_at", F.lit(int(write.number)).cast("long"))
        write = write._replace(attempt=f"{write.attempt}_{n_buckets}")
        writer = self._begin(df.repartition(n_buckets, self.key), write)
        write_bucketed_table(
            df.sparkSession, writer, self._folder(write), self.key, n_buckets
        )

    def _scan(
        self, writes: list[_WriteMetadata], schema: StructType | None
    ) -> DataFrame:
        if not writes:
            return empty_table(self.spark, schema)
        path_glob = self.path + "/{" + ",".join(map(".".join, writes)) + "}"
        return read_bucketed_table(
            self.spark, path_glob, schema, self.key, self._buckets(writes[0])
        )

    @staticmethod
    def _buckets(write: _WriteMetadata) -> int:
        return int(write.attempt.rpartition("_")[2])


class Warehouse:
    """An output folder and its tables. Defaults to a new scratch path if no folder is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "warehouse")
        self.certificates = self.keyed_table("certificates", TYPED_SCHEMA)

    @classmethod
    def starting_from(cls, certificates: DataFrame, folder: str | None = None) -> Self:
        """Create a warehouse and seed its typed table with ``certificates``, unless that table already exists."""
        warehouse = cls(certificates.sparkSession, folder)
        if not warehouse.certificates.exists():
            warehouse.certificates.replace(certificates.select(*TYPED_SCHEMA.names))
        return warehouse

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType | None = None) -> TableFolder:
        return TableFolder(self.spark, self.path(name), schema)

    def keyed_table(self, name: str, schema: StructType, key: str = ID) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key)
