"""Test sketches and samples against the exact values they approximate."""

import math

import pytest

from hearthplan.analysis import summaries
from tests.support import run_sql, values
from tests.tables import certificate, create_df

parametrize_datasets = pytest.mark.parametrize("tables", ["supplied", "odd", "empty"])


def query_values_by_key(query, data_dir):
    """Run the query and return a dict of its last column, keyed by the preceding columns."""
    rows = [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]
    return {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in rows}


def test_audit_sample_is_uniform_and_depends_on_seed_not_row_order(spark):
    certificates = [certificate(f"{number:05}") for number in range(10_000)]

    def sample_ids(rows, seed):
        return values(
            summaries.draw_audit_sample(
                create_df(spark, "dpe_final", rows), 0.07, seed
            ),
            "numero_dpe",
        )

    sample = sample_ids(certificates, seed=1)
    assert len(sample) == 700
    assert sum(int(numero_dpe) < 5000 for numero_dpe in sample) == pytest.approx(
        350, abs=45
    )
    assert sample_ids(certificates[::-1], seed=1) == sample
    assert len(set(sample_ids(certificates, seed=2)) & set(sample)) < 100
