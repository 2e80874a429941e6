"""Read and write bucketed Parquet folders without a permanent catalog entry.

Spark supports bucketing only through its catalog, so each read and write uses a temporary table name.
The tables are external, so dropping them leaves the data files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@contextmanager
def borrowed_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. DataFrames created from it stay valid."""
    table_name = f"hearthplan_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed_table(
    spark: SparkSession, writer: DataFrameWriter, path: str, key: str, num_buckets: int
) -> None:
    with borrowed_name(spark) as table_name:
        writer.format("parquet").bucketBy(num_buckets, key).option(
            "path", path
        ).saveAsTable(table_name)


def read_bucketed_table(
    spark: SparkSession, path_glob: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the folders matching ``path_glob`` as one table that joins and groups on ``key`` without a shuffle."""
    with borrowed_name(spark) as table_name:
        table_ddl = f"({schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} LOCATION {{folders}}",
            folders=path_glob,
        )
        return spark.table(table_name)
