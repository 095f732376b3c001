"""Tests for the shuffle behaviour of ride loads."""

from fleetmart.defaults import AS_OF
from fleetmart.definitions import load_definition
from fleetmart.plans.nightly import run_warehouse
from fleetmart.sources.inputs import Sources
from fleetmart.sources.tables import MOVEMENT, ORDERS
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse import rides
from fleetmart.warehouse.tables import FACT_RIDES, FACT_WAYBILLS
from tests.builders import at, frame
from tests.support import assert_matches_sql, collect_sorted_rows


def test_load_shuffles_addresses_and_events_once(large_session, odd_dir, shuffles):
    warehouse = Warehouse(large_session)
    run_warehouse(
        Sources.of(large_session, odd_dir), warehouse, AS_OF, only=[FACT_RIDES]
    )
    for column in ("point_from_txt", "movement_id"):
        assert [shuffle.keys for shuffle in shuffles if column in shuffle.columns] == [
            {"ride"}
        ]
    assert_matches_sql(
        warehouse.read(FACT_RIDES), load_definition("fact_rides_load"), odd_dir
    )


def test_duplicate_order_produces_single_ride(spark):
    event_rows = [
        (order_id, event, at(f"0{order_id}:00"))
        for order_id in (1, 2)
        for event in ("READY", "CANCEL")
    ]
    events = frame(
        spark,
        MOVEMENT.columns,
        [
            (i, order_id, None, *fields)
            for i, (order_id, *fields) in enumerate(event_rows)
        ],
    )
    orders = frame(spark, ORDERS.columns, [(1,), (1,), (2,), (None,)])
    rides_df = rides.build_rides(
        events, orders, frame(spark, FACT_WAYBILLS.columns, [])
    )
    assert collect_sorted_rows(rides_df.select("ride_id", "ride_arrival_dt")) == [
        (1, at("01:00")),
        (3, at("02:00")),
    ]
