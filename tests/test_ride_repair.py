"""Tests for shuffle behaviour and change detection in ride repairs."""

from datetime import timedelta
from decimal import Decimal

from fleetmart.corrections import ride_repair
from fleetmart.corrections.ride_repair import repair_rides
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.tables import FACT_RIDES
from tests.builders import at, frame
from tests.support import collect_sorted_rows


def _make_ride(ride_no, **overrides):
    return {
        "ride_id": ride_no,
        "car_plate_num": f"car {ride_no}",
        "ride_arrival_dt": at("01:00"),
        **overrides,
    }


def test_rides_are_compared_by_natural_key_once_then_replaced_by_id(
    large_session, shuffles
):
    def make_rides(drivers):
        rows = [
            {
                "ride_id": i,
                "ride_arrival_dt": at(f"0{i}:00"),
                "driver_pers_num": drivers[i],
            }
            for i in drivers
        ]
        return frame(large_session, FACT_RIDES.stored_columns, rows)

    table = Warehouse(large_session).table(FACT_RIDES)
    table.append(make_rides({1: "kept", 2: "old", 3: "gone"}))
    repair_rides(table, make_rides({1: "kept", 2: "new", 7: "added"}))
    assert collect_sorted_rows(table.read().select("ride_id", "driver_pers_num")) == [
        (1, "kept"),
        (2, "new"),
        (4, "added"),
    ]
    assert sum("ride_arrival_dt" in shuffle.keys for shuffle in shuffles) == 2


def test_only_changed_rides_are_fully_compared(large_session, monkeypatch):
    def make_rides(drivers):
        rows = [
            _make_ride(ride_no, driver_pers_num=driver)
            for ride_no, driver in drivers.items()
        ]
        return frame(large_session, FACT_RIDES.stored_columns, rows)

    compared_ids = []
    original_compare = ride_repair._differences

    def recording_compare(*dfs):
        compared_ids.extend(collect_sorted_rows(df.select("ride_id")) for df in dfs)
        return original_compare(*dfs)

    monkeypatch.setattr(ride_repair, "_differences", recording_compare)
    table = Warehouse(large_session).table(FACT_RIDES)
    unchanged = dict.fromkeys(range(10, 500), "kept")
    table.append(make_rides(unchanged | {2: "old", 3: "gone"}))
    differences = repair_rides(table, make_rides(unchanged | {2: "new", 7: "added"}))
    assert compared_ids == [[(2,), (3,)], [(2,), (7,)]]
    assert collect_sorted_rows(differences.select("action")) == [
        ("delete",),
        ("insert",),
        ("update",),
    ]
    assert dict(
        collect_sorted_rows(table.read().select("ride_id", "driver_pers_num"))
    ) == unchanged | {2: "new", 500: "added"}


def test_repair_detects_subtle_value_changes(spark):
    changed_pairs = [
        ({"point_from_txt": "a"}, {"point_to_txt": "a"}),
        (
            {"point_from_txt": "ab", "point_to_txt": "c"},
            {"point_from_txt": "a", "point_to_txt": "bc"},
        ),
        ({"client_phone_num": None}, {"client_phone_num": ""}),
        ({"driver_pers_num": None}, {"driver_pers_num": "-"}),
        ({"distance_val": None}, {"distance_val": float("nan")}),
        ({"distance_val": 0.3}, {"distance_val": 0.1 + 0.2}),
        ({"price_amt": Decimal("1.00")}, {"price_amt": Decimal("1.01")}),
        (
            {"ride_start_dt": at("01:00")},
            {"ride_start_dt": at("01:00") + timedelta(microseconds=1)},
        ),
    ]
    equal_pairs = [
        ({"distance_val": 0.0}, {"distance_val": -0.0}),
        ({"distance_val": float("nan")},) * 2,
    ]

    def make_rides(overrides):
        return frame(
            spark,
            FACT_RIDES.stored_columns,
            [_make_ride(i, **values) for i, values in enumerate(overrides)],
        )

    stored, expected = map(make_rides, zip(*changed_pairs, *equal_pairs))
    table = Warehouse(spark).table(FACT_RIDES)
    table.append(stored)
    differences = repair_rides(table, expected).select("stored_ride_id", "action")
    assert collect_sorted_rows(differences) == [
        (ride_id, "update") for ride_id in range(len(changed_pairs))
    ]


def test_stale_duplicate_of_correct_ride_is_updated(spark):
    rows = [
        _make_ride(1, driver_pers_num="new"),
        _make_ride(1, ride_id=2, driver_pers_num="old"),
    ]
    table = Warehouse(spark).table(FACT_RIDES)
    table.append(frame(spark, FACT_RIDES.stored_columns, rows))
    differences = repair_rides(table, table.read().where("ride_id = 1"))
    assert collect_sorted_rows(differences.select("stored_ride_id", "action")) == [
        (2, "update")
    ]
