"""Incrementally maintained key figures for the feed's certificates, including corrections and withdrawals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, DoubleType, LongType

from hearthplan.analysis.priorities import scorable, with_metrics
from hearthplan.functions.figures import TOTALS
from hearthplan.loading.changes import get_latest_messages
from hearthplan.policy import DEFAULT_ASSUMPTIONS, Assumptions
from hearthplan.schema import (
    AREA,
    CONSUMPTION,
    DEPARTMENT,
    DWELLING_COUNT,
    METRIC_COLUMNS,
    ID,
    LABEL,
    MEAN_SCORE,
    SCORE,
    get_feed_column_types,
    build_schema,
)
from hearthplan.sources.scratch import materialize
from hearthplan.sources.warehouse import Warehouse
from hearthplan.streaming.batches import start_foreach_batch

_VERSION_COLUMNS = ["changed_at", "message_id"]
_CERTIFICATE_STATE_SCHEMA = build_schema(
    get_feed_column_types(
        *_VERSION_COLUMNS, ID, "withdrawn", DEPARTMENT, LABEL, AREA, CONSUMPTION
    )
)

# Running totals use six-place decimals, so retracting a value leaves no rounding error.
_EXACT_DECIMAL_TYPE = DecimalType(38, 6)
# Values of at least this magnitude are counted by value in separate rows instead of summed, which is also reversible.
_OUTSIZED_THRESHOLD = 1e18
_LEDGER_KEYS = [DEPARTMENT, LABEL, "outsized"]
_LEDGER_SCHEMA = build_schema(
    get_feed_column_types(DEPARTMENT, LABEL)
    | {
        "outsized": build_schema(dict.fromkeys(METRIC_COLUMNS, DoubleType())),
        DWELLING_COUNT: LongType(),
    }
    | dict.fromkeys(METRIC_COLUMNS, _EXACT_DECIMAL_TYPE)
)
_KEY_FIGURES_SCHEMA = build_schema(
    get_feed_column_types(DEPARTMENT, LABEL)
    | {DWELLING_COUNT: LongType()}
    | dict.fromkeys([*TOTALS.values(), MEAN_SCORE], DoubleType())
)


def track_key_figures(
    feed: DataFrame,
    warehouse: Warehouse,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of key figures per department and label, updated after every batch.

    A newer message adds its own metrics and retracts those of the message it supersedes, so only the
    certificates in the batch are scored.
    """
    state_table = warehouse.keyed_table("counted_states", _CERTIFICATE_STATE_SCHEMA)
    ledger_table = warehouse.table("ledger", _LEDGER_SCHEMA)
    figures_table = warehouse.table("live_figures", _KEY_FIGURES_SCHEMA)
    state_struct = F.struct(*_CERTIFICATE_STATE_SCHEMA.names)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_state_df = get_latest_messages(
            batch_df.filter(F.col(ID).isNotNull())
        ).select(ID, state_struct.alias("new"))
        old_state_df = state_table.of(batch_df).select(ID, state_struct.alias("old"))
        changes_df = materialize(
            new_state_df.join(old_state_df, ID, "left").filter(
                "old IS NULL OR new > old"
            )
        )
        ledger_table.replace(
            _aggregate_ledger_entries(
                _build_ledger_entries(changes_df, assumptions).union(
                    ledger_table.read()
                )
            ),
            tag,
        )
        figures_table.replace(_compute_key_figures(ledger_table.read()), tag)
        state_table.append(changes_df.select("new.*"), tag)
        ledger_table.prune(keep=2)
        figures_table.prune(keep=2)

    return start_foreach_batch(feed, process_batch, warehouse, "live_figures", every)


def live_figures(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("live_figures", _KEY_FIGURES_SCHEMA).read()


def _build_ledger_entries(changes_df: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Build an addition for each new state and a retraction for each old one, skipping withdrawn or unscorable states."""
    signed_df = changes_df.selectExpr(
        "stack(2, 1, new, -1, old) AS (sign, state)"
    ).select("sign", "state.*")
    sign = F.col("sign")
    outsized_metrics = F.struct(
        *[
            F.when(F.abs(name) >= _OUTSIZED_THRESHOLD, F.col(name)).alias(name)
            for name in METRIC_COLUMNS
        ]
    )
    exact_deltas = [
        F.when(
            F.abs(name) < _OUTSIZED_THRESHOLD,
            (sign * F.col(name)).cast(_EXACT_DECIMAL_TYPE),
        )
        for name in METRIC_COLUMNS
    ]
    scored_df = with_metrics(scorable(signed_df.filter("NOT withdrawn")), assumptions)
    return scored_df.select(
        DEPARTMENT, LABEL, outsized_metrics, sign, *exact_deltas
    ).toDF(*_LEDGER_SCHEMA.names)


def _aggregate_ledger_entries(entries_df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in (DWELLING_COUNT, *METRIC_COLUMNS)]
    return (
        entries_df.groupBy(*_LEDGER_KEYS).agg(*sums).filter(F.col(DWELLING_COUNT) > 0)
    )


def _compute_key_figures(ledger_df: DataFrame) -> DataFrame:
    def sum_metric(metric: str) -> Column:
        exact_sum = F.sum(metric).cast("double")
        outsized_sum = F.sum(F.col("outsized")[metric] * F.col(DWELLING_COUNT))
        return F.coalesce(exact_sum + outsized_sum, exact_sum, outsized_sum)

    return ledger_df.groupBy(DEPARTMENT, LABEL).agg(
        F.sum(DWELLING_COUNT).alias(DWELLING_COUNT),
        *[sum_metric(metric).alias(name) for metric, name in TOTALS.items()],
        (sum_metric(SCORE) / F.sum(DWELLING_COUNT)).alias(MEAN_SCORE),
    )
