"""Spark helpers shared by the corpus operators, for building document keys and joining results back to documents."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthplan.operators.skew import lookup_join
from hearthplan.session import overridden
from hearthplan.sources.scratch import materialize

NULL_ID_RANK = 2**63 - 1


def id_to_rank(id_column: Column | str) -> Column:
    """Convert an id to a non-null long sort key. Null ids sort last."""
    return F.coalesce(id_column, F.lit(NULL_ID_RANK)).cast("long")


def unique_row_key(id_column: str = "doc_id") -> Column:
    """Build a key that sorts by id and uses a text hash to distinguish rows with null or duplicate ids."""
    return F.struct(
        id_to_rank(id_column).alias("rank"), F.xxhash64("text").alias("text_hash")
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str = "finding") -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of ``struct_column`` as a top-level column."""
    temp_name = unique_column_name(df)
    df = df.withColumn(temp_name, struct_column)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def left_join_column(
    docs: DataFrame, join_key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` from ``lookup``, a two-column (unique key, value) table. Unmatched rows get null."""
    key_name = unique_column_name(docs, f"{name}_key")
    joined = lookup_join(
        docs.withColumn(key_name, join_key),
        lookup.toDF(key_name, name),
        [key_name],
        "left",
    )
    return joined.drop(key_name)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its upstream shuffle files.

    Downstream stages read the written table, so the result is not recomputed and survives executor loss.
    """
    spark = df.sparkSession
    with (
        overridden(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        overridden(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        return materialize(df)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include the code that a plain broadcast would omit."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def known_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return (doc_id, label) with one binary label per id. Nulls are dropped and conflicting labels resolve to 1."""
    binary_labels = labels.select(
        "doc_id", (F.col(column).cast("double") > 0).cast("int").alias("label")
    ).dropna()
    return binary_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
