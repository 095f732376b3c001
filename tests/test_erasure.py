"""Tests that erasure removes client PII regardless of formatting. All phone and card numbers are synthetic."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetmart.clients.erasure import erase_clients
from fleetmart.functions.times import OPEN_END
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.tables import (
    DIM_CLIENTS,
    FACT_PAYMENTS,
    FACT_RIDES,
    REP_CLIENTS_HIST,
)
from tests.builders import at, frame
from tests.support import collect_sorted_rows

OLD = at("01-10 12:00")
CUT_OFF = at("01-22 00:00")
CARD_USAGES = [
    ("+7 111", OLD, "5555 1"),
    ("7111", OLD, "6666"),
    ("+7 222", OLD, "6666"),
    ("7222", CUT_OFF, None),
    ("none", OLD, "8888"),
]


@pytest.fixture
def loaded(spark, warehouse):
    base_ride = {
        "point_from_txt": "home",
        "price_amt": Decimal(5),
        "ride_arrival_dt": OLD,
    }
    rows_by_table = {
        DIM_CLIENTS: [(*usage, "N", OPEN_END) for usage in CARD_USAGES],
        FACT_RIDES: [
            base_ride | {"ride_id": i, "client_phone_num": usage[0]}
            for i, usage in enumerate(CARD_USAGES)
        ],
        FACT_PAYMENTS: [
            (i, CUT_OFF, card, Decimal(5))
            for i, card in enumerate(["55551", "6666", "8888"])
        ],
        REP_CLIENTS_HIST: [(i, usage[0]) for i, usage in enumerate(CARD_USAGES)],
    }
    for spec, rows in rows_by_table.items():
        warehouse.table(spec).append(frame(spark, spec.stored_columns, rows))
    return warehouse


def collect_stored_values(warehouse):
    rows = (
        row
        for file in Path(warehouse.root).rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    )
    return {value for row in rows for value in row.values()}


def test_erasure_resumes_after_failure_and_is_idempotent(loaded, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(loaded.table(FACT_PAYMENTS), "replace", None)
        erase_clients(loaded, CUT_OFF)
    assert collect_sorted_rows(erase_clients(loaded, CUT_OFF)) == [
        ("dim_clients", 2, 1, 3),
        ("fact_payments", 1, 1, 3),
        ("fact_rides", 0, 0, 5),
        ("rep_clients_hist", 2, 1, 3),
    ]
    assert not collect_stored_values(loaded) & {"+7 111", "7111", "5555 1", "55551"}
    anonymized_df = loaded.read(FACT_RIDES).where("client_phone_num IS NULL")
    assert collect_sorted_rows(
        anonymized_df.select("ride_id", "point_from_txt", "price_amt")
    ) == [(0, None, 5), (1, None, 5)]
    assert {row.erased_cnt for row in erase_clients(loaded, CUT_OFF).collect()} == {0}


def test_folders_from_previous_runs_are_logged_but_not_deleted(spark, loaded, caplog):
    erase_clients(Warehouse(spark, loaded.root), CUT_OFF)
    folders = loaded.table(DIM_CLIENTS).unused_folders()
    assert folders and all(
        folder in caplog.text and Path(folder).exists() for folder in folders
    )
