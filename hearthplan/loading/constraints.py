"""Primary key, string length and foreign key constraints. Parquet enforces none of these, so jobs validate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthplan.schema import ID, MAX_LENGTHS


class ConstraintViolation(ValueError):
    """Raised when rows would violate the typed table's primary key or length constraints."""


def too_long() -> Column:
    """Return a non-null boolean column that is true if any string exceeds its declared length."""
    condition = " OR ".join(
        f"length({name}) > {limit}" for name, limit in MAX_LENGTHS.items()
    )
    return F.expr(f"coalesce({condition}, false)")


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the constraint a row violates, or null if the row is valid."""
    return df.withColumn(
        "reason", F.when(F.col(ID).isNull(), "null_id").when(too_long(), "too_long")
    )


def accepted(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter("reason IS NULL").drop("reason")


def get_rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, rebalanced to avoid writing one small file per task."""
    return checked_df.filter("reason IS NOT NULL").hint("rebalance")


def count_key_violations(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Count the rows and ids whose key is null, duplicated or already in ``existing_df``."""
    id_counts = (
        df.groupBy(ID)
        .count()
        .join(existing_df.select(ID, F.lit(True).alias("loaded")), ID, "left")
    )
    violations = {
        "null_key": f"{ID} IS NULL",
        "repeated_key": f"{ID} IS NOT NULL AND count > 1",
        "already_loaded": "loaded",
    }
    agg_exprs = [
        F.expr(
            f"struct('{name}' AS violation, coalesce(sum(count) FILTER (WHERE {condition}), 0) AS n_rows,"
            f" count({ID}) FILTER (WHERE {condition}) AS n_keys)"
        )
        for name, condition in violations.items()
    ]
    return id_counts.agg(F.array(*agg_exprs).alias("findings")).select(
        F.inline("findings")
    )


def count_length_violations(df: DataFrame) -> DataFrame:
    """Report each string column's length limit, the number of rows exceeding it and the maximum observed length."""
    agg_exprs = [
        F.expr(
            f"struct('{name}' AS column_name, {limit} AS max_len,"
            f" count_if(length({name}) > {limit}) AS n_rows, max(length({name})) AS longest)"
        )
        for name, limit in MAX_LENGTHS.items()
    ]
    return df.agg(F.array(*agg_exprs).alias("findings")).select(F.inline("findings"))


def enforce_constraints(df: DataFrame, existing_df: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if appending ``df`` to ``existing_df`` would violate a constraint."""
    key_violations = count_key_violations(df, existing_df).select("violation", "n_rows")
    length_violations = count_length_violations(df).selectExpr(
        "'too_long ' || column_name", "n_rows"
    )
    violations = key_violations.union(length_violations).filter("n_rows > 0").collect()
    if violations:
        raise ConstraintViolation(
            ", ".join(f"{violation}: {count} rows" for violation, count in violations)
        )


def count_foreign_key_violations(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row counting ``foreign_key`` values that are null or match no ``parent_key`` in ``parent_df``."""
    key_counts = df.groupBy(F.col(foreign_key).alias("key")).count()
    parent_keys = parent_df.select(
        F.col(parent_key).alias("key"), F.lit(True).alias("known")
    ).distinct()
    is_dangling = F.col("key").isNotNull() & F.col("known").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return key_counts.join(parent_keys, "key", "left").agg(
        count_rows_where(F.lit(True)).alias("n_rows"),
        count_rows_where(F.col("key").isNull()).alias("n_null"),
        count_rows_where(is_dangling).alias("n_dangling"),
        F.count_if(is_dangling).alias("n_unknown_keys"),
    )
