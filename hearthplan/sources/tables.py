"""Input table readers. Each table is ``<data_dir>/<name>.parquet``, either a single file or a folder of files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthplan.session import BATCH_BYTES, get_shuffle_partitions, get_tuning_setting
from hearthplan.sources.warehouse import Warehouse

TYPED_TABLE = "dpe_final"


@dataclass(frozen=True)
class Inputs:
    """Input locations. Pass this as any job's ``data_dir`` to read the output of upstream jobs."""

    folder: str  # directory containing the input tables
    warehouse: str | None = (
        None  # read the typed table from this ``output_dir`` of a load, merge or stream
    )
    table: str | None = None  # or from this catalog table
    view: str | None = (
        None  # read dashboard data from this scored view, using the view's own assumptions
    )
    copy: str | None = None  # or from the reporting copy in this ``output_dir``


DataDir = str | Inputs


def resolve_input_source(data_dir: DataDir) -> Inputs:
    return data_dir if isinstance(data_dir, Inputs) else Inputs(data_dir)


def table_path(data_dir: DataDir, name: str) -> str:
    return f"{resolve_input_source(data_dir).folder}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    source = resolve_input_source(data_dir)
    if name == TYPED_TABLE and source.table:
        return spark.table(source.table)
    if name == TYPED_TABLE and source.warehouse:
        certificates = Warehouse(spark, source.warehouse).certificates
        if not certificates.exists():
            raise FileNotFoundError(f"No table has been written to {certificates.path}")
        return certificates.read()
    return spark.read.parquet(table_path(source, name))


def read_tables(spark: SparkSession, data_dir: DataDir, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: DataDir, name: str, schema: StructType
) -> DataFrame:
    """Stream the table's existing and new files in micro-batches sized to the cluster. Order is not guaranteed."""
    batch_bytes = get_shuffle_partitions(spark) * get_tuning_setting(spark, BATCH_BYTES)
    # The file source treats a plain path as a directory. Braces make it a glob, which also matches a single file.
    path_glob = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path_glob)
    )
