"""Tests that processing a late-arriving row reads and rewrites only its order block or key bucket."""

from datetime import timedelta
from pathlib import Path

import pytest

from fleetmart.corrections.late_versions import merge_late_rows
from fleetmart.sources.inputs import Sources
from fleetmart.sources.tables import MOVEMENT, ORDERS
from fleetmart.storage.table import Table
from fleetmart.streaming import cars, orders
from fleetmart.streaming.feeds import run_available_now, read_table_stream
from fleetmart.warehouse.dimensions import CLIENT_HISTORY
from fleetmart.warehouse.orders import ORDERS_PER_BLOCK
from fleetmart.warehouse.tables import DIM_CLIENTS
from tests.builders import at, frame, write_sources
from tests.support import collect_sorted_rows

MONDAYS = [at("01-08 12:00") + timedelta(weeks=week) for week in range(4)]
RIDES = [
    (week * ORDERS_PER_BLOCK + key, f"key {key}", day)
    for week, day in enumerate(MONDAYS)
    for key in range(12)
]
LATE_EVENT_TIME = MONDAYS[1] - timedelta(minutes=5)


def make_order(ride_id, key, placed_at):
    return {
        "ride_id": ride_id,
        "dt": placed_at,
        "client_phone": key,
        "distance": 50.0,
        "landed_dt": placed_at,
    }


EARLY_ORDERS = [make_order(*ride) for ride in RIDES]
LATE_ORDER = make_order(ORDERS_PER_BLOCK + 99, "key 3", LATE_EVENT_TIME) | {
    "landed_dt": at("02-10 00:00")
}
EARLY_EVENTS = [
    (
        10 * ride_id + step,
        ride_id,
        key,
        event,
        placed_at + timedelta(minutes=step),
        placed_at,
    )
    for ride_id, key, placed_at in RIDES
    for step, event in enumerate(["READY", "BEGIN", "END"], start=1)
]
LATE_EVENT = (
    10 * (ORDERS_PER_BLOCK + 3),
    ORDERS_PER_BLOCK + 3,
    "key 3",
    "BEGIN",
    LATE_EVENT_TIME,
    at("02-10 00:00"),
)


def partitions_of(files):
    return {Path(file).parent.name.removeprefix("part=") for file in files}


@pytest.fixture
def opened(monkeypatch):
    """Record the input files of every `Table.read` call."""
    files, original_read = [], Table.read

    def read_spy(table, partitions=None):
        df = original_read(table, partitions)
        files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read", read_spy)
    return files


@pytest.mark.parametrize(
    ("spec", "job", "needs"),
    [
        (orders.LIVE_RIDES, orders.assemble_rides, ["events", "sources"]),
        (orders.SPEED_ALERTS, orders.alert_speeding, ["events", "sources"]),
        (orders.PICKUP_WAITS, orders.match_pickups, ["orders", "events"]),
        (orders.LIVE_CLIENTS, orders.track_clients, ["orders"]),
        (cars.CAR_SESSIONS, cars.track_car_sessions, ["events"]),
    ],
    ids=["rides", "speed alerts", "pickup waits", "clients", "car sessions"],
)
def test_late_stream_row_reads_and_rewrites_only_its_block_or_bucket(
    spark, warehouse, tmp_path, opened, spec, job, needs
):
    sources = Sources.from_archive(
        spark, write_sources(tmp_path / "sources", rides=EARLY_ORDERS)
    )

    def ingest_batch(new_orders, new_events):
        for table, rows in ((ORDERS, new_orders), (MOVEMENT, new_events)):
            frame(spark, table.columns, rows).coalesce(1).write.parquet(
                f"{tmp_path}/{table.name}.parquet", "append"
            )
        streams = {
            "orders": read_table_stream(spark, tmp_path, ORDERS),
            "events": read_table_stream(spark, tmp_path, MOVEMENT),
        }
        run_available_now(
            job(*(streams.get(name, sources) for name in needs), warehouse)
        )

    ingest_batch(EARLY_ORDERS, EARLY_EVENTS)
    assert len(partitions_of(warehouse.read(spec).inputFiles())) >= len(MONDAYS)
    opened.clear()
    ingest_batch([LATE_ORDER], [LATE_EVENT])
    assert (
        len({partition.rpartition("_")[2] for partition in partitions_of(opened)}) == 1
    )
    replaced, written = (
        partitions_of(df.inputFiles()) for df in warehouse.table(spec).read_change(1, 2)
    )
    assert len(replaced | written) == 1


def test_late_dimension_row_rewrites_one_partition(spark, warehouse):
    merge_late_rows(
        CLIENT_HISTORY, warehouse, frame(spark, ORDERS.columns, EARLY_ORDERS)
    )
    all_orders_df = frame(spark, ORDERS.columns, [*EARLY_ORDERS, LATE_ORDER])
    merged_df = merge_late_rows(
        CLIENT_HISTORY, warehouse, all_orders_df, since=MONDAYS[2]
    )
    assert collect_sorted_rows(
        merged_df.where("action <> 'kept'").select("action", "start_dt", "end_dt")
    ) == [
        ("inserted", LATE_EVENT_TIME, MONDAYS[1]),
        ("updated", MONDAYS[0], LATE_EVENT_TIME),
    ]
    replaced, written = (
        partitions_of(df.inputFiles())
        for df in warehouse.table(DIM_CLIENTS).read_change(1, 2)
    )
    assert len(replaced | written) == 1
