"""Materialized copy of the scored view for dashboards to import, partitioned by department."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.operators.skew import split_by_candidate_keys
from hearthplan.schema import DEPARTMENT, ID, SCORED_SCHEMA, with_text_column
from hearthplan.sources import filesystem
from hearthplan.sources.warehouse import Warehouse

_PARTITION_COLUMN = "department"


def _encode_partition_value(code: Column) -> Column:
    """Map each code to a unique, path-safe value. Spark would conflate null and empty strings and read '02' as 2."""
    return (
        F.when(code.isNull(), "none")
        .when(code.rlike(r"\A[0-9A-Z]*\z"), F.concat(F.lit("is-"), code))
        .otherwise(F.concat(F.lit("hex-"), F.hex(code)))
    )


def _partition_for_write(scored_df: DataFrame) -> DataFrame:
    """Rebalance the rows by department and add the partition column.

    Rebalancing splits a large department across tasks and coalesces a small one into a single task, so
    the file count scales with data size rather than with tasks times departments.
    """
    rebalanced_df = scored_df.select(*SCORED_SCHEMA.names).hint("rebalance", DEPARTMENT)
    return rebalanced_df.withColumn(
        _PARTITION_COLUMN, _encode_partition_value(F.col(DEPARTMENT))
    )


class ReportingCopy:
    """Materialized scored view. Each department is read from the latest write that contains its partition."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(
            "reporting_copy", with_text_column(SCORED_SCHEMA, _PARTITION_COLUMN)
        )

    def exists(self) -> bool:
        return self._table.exists()

    def replace(self, scored_df: DataFrame) -> None:
        """Overwrite the entire copy."""
        self._table.replace(
            _partition_for_write(scored_df), partition_by=[_PARTITION_COLUMN]
        )

    def exchange(self, deletes_df: DataFrame, inserts_df: DataFrame) -> None:
        """Apply deletes and inserts in one write, rewriting only the affected partitions unless compaction is due.

        Unchanged rows in those partitions are copied without a shuffle.
        """
        affected_departments_df = (
            deletes_df.select(DEPARTMENT)
            .union(inserts_df.select(DEPARTMENT))
            .distinct()
        )
        # Safe to collect: one row per partition folder, and Spark lists those on the driver anyway.
        departments = [code for (code,) in affected_departments_df.collect()]
        if not departments:
            return
        needs_compaction = self._table.is_crowded()
        candidates_df, unchanged_df = split_by_candidate_keys(
            self._read_filed(() if needs_compaction else departments), deletes_df, ID
        )
        # A placeholder row with a null ID ensures that an emptied department still gets a partition folder.
        partitioned_inserts_df = _partition_for_write(
            inserts_df.unionByName(affected_departments_df, allowMissingColumns=True)
        )
        output_df = unchanged_df.unionByName(
            candidates_df.join(deletes_df.select(ID), ID, "anti")
        ).unionByName(partitioned_inserts_df)
        (self._table.replace if needs_compaction else self._table.append)(
            output_df, partition_by=[_PARTITION_COLUMN]
        )

    def read(self, departments: Sequence[str | None] = ()) -> DataFrame:
        """Read the copy with the view's schema, pruning partitions to ``departments`` if any are given."""
        return self._read_filed(departments).drop(_PARTITION_COLUMN)

    def _read_filed(self, departments: Sequence[str | None]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self._table.path}")
        spark = self._table.spark
        version_dfs = []
        seen_partitions = []
        for folder in reversed(self._table.folders()):
            version_dfs.append(
                spark.read.schema(self._table.schema)
                .parquet(folder)
                .filter(~F.col(_PARTITION_COLUMN).isin(seen_partitions))
            )
            seen_partitions += filesystem.list_subfolder_suffixes(
                spark, folder, f"{_PARTITION_COLUMN}="
            )
        df = reduce(DataFrame.union, version_dfs).filter(F.col(ID).isNotNull())
        if departments:
            df = df.filter(
                F.col(_PARTITION_COLUMN).isin(
                    [
                        _encode_partition_value(F.lit(code).cast("string"))
                        for code in departments
                    ]
                )
            )
        return df
