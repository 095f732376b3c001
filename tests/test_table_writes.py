"""Tests that large table writes do not add a shuffle."""

import pytest

from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.tables import DIM_CLIENTS, FACT_PAYMENTS, FACT_RIDES
from tests.builders import at, frame
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "spec", [FACT_RIDES, FACT_PAYMENTS, DIM_CLIENTS], ids=lambda spec: spec.name
)
def test_large_writes_avoid_shuffle_and_only_compaction_merges_files(
    large_session, shuffles, spec
):
    table = Warehouse(large_session).table(spec)
    timestamps = {
        name: at("10:00")
        for name, data_type in spec.columns.items()
        if data_type == "timestamp_ntz"
    }
    df = frame(large_session, spec.stored_columns, [timestamps] * 4)
    table.append(df)
    table.replace(table.read().union(df))
    assert shuffles == []

    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df) * 2
