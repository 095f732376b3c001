"""Tests for the business rules of the core tables, using small inputs and hand-calculated expected results."""

import math
from datetime import date
from decimal import Decimal

from fleetmart.functions.times import OPEN_END
from fleetmart.sources.tables import CAR_POOL, DRIVERS, MOVEMENT, ORDERS
from fleetmart.warehouse.client_history import build_client_history
from fleetmart.warehouse.dimensions import CAR_HISTORY, DRIVER_HISTORY
from fleetmart.warehouse.driver_reports import (
    build_overtime_report,
    compute_payouts,
    build_violations_report,
)
from fleetmart.warehouse.matching import match_rides_to_payments
from fleetmart.warehouse.rides import (
    build_candidate_rides,
    deduplicate_and_assign_drivers,
)
from fleetmart.warehouse.tables import (
    DIM_CLIENTS,
    DIM_DRIVERS,
    FACT_PAYMENTS,
    FACT_RIDES,
    FACT_WAYBILLS,
)
from fleetmart.warehouse.waybills import with_driver
from tests.builders import at, frame
from tests.support import assert_same_rows, collect_sorted_rows


def make_waybill_row(driver, start, end, waybill_num="w"):
    return waybill_num, None, "A1", at(start), at(end), driver


def ride(
    ride_id,
    start,
    end=None,
    km=None,
    price=None,
    driver="d",
    phone="p",
    arrival="08:00",
):
    timestamps = at(arrival), start and at(start), end and at(end)
    return (
        ride_id,
        None,
        None,
        km,
        price and Decimal(price),
        phone,
        driver,
        "A1",
        *timestamps,
    )


def test_car_write_off_stays_open_and_does_not_close_previous_version(spark):
    car_rows = [
        ("A1", "M", at(time), None, flag)
        for time, flag in (("08:00", "N"), ("09:00", "Y"), ("10:00", "N"))
    ]
    cars_df = CAR_HISTORY.build(frame(spark, CAR_POOL.columns, car_rows)).select(
        "start_dt", "deleted_flag", "end_dt"
    )
    expected = [
        (at("08:00"), "N", at("10:00")),
        (at("09:00"), "Y", OPEN_END),
        (at("10:00"), "N", OPEN_END),
    ]
    assert_same_rows(collect_sorted_rows(cars_df), expected)


def test_licence_whitespace_variants_map_to_same_driver(spark):
    driver_rows = [
        {"driver_license": "00 1", "card_num": " ", "update_dt": at("08:00")},
        {"driver_license": "\t00\xa01", "card_num": "11 22", "update_dt": at("09:00")},
    ]
    drivers_df = DRIVER_HISTORY.build(frame(spark, DRIVERS.columns, driver_rows))
    assert collect_sorted_rows(
        drivers_df.select("personnel_num", "card_num", "deleted_flag", "end_dt")
    ) == [
        ("001", "", "Y", at("09:00")),
        ("001", "11 22", "N", OPEN_END),
    ]


def test_rides_are_built_from_qualifying_event_sequences(spark):
    events_by_order = {
        1: "READY 01:00, BEGIN 01:10, END 01:20",
        2: "READY 02:00, CANCEL 02:10",
        3: "READY 03:00, BEGIN 03:10",
        4: "READY 01:00, BEGIN 01:15, END 01:20",
        5: "READY 05:00, BEGIN 05:10, CANCEL 05:20",
        6: "READY 06:00, END 06:10",
        99: "READY 07:00, CANCEL 07:10",
    }
    events = [
        (order_id, *entry.split())
        for order_id, sequence in events_by_order.items()
        for entry in sequence.split(", ")
    ]
    event_rows = [
        (movement_id, order_id, " A1\t", event, at(time))
        for movement_id, (order_id, event, time) in enumerate(events)
    ]
    events_df = frame(spark, MOVEMENT.columns, event_rows)
    orders_df = frame(spark, ORDERS.columns, [(order_id,) for order_id in range(1, 8)])
    waybills_df = frame(
        spark, FACT_WAYBILLS.columns, [make_waybill_row("d", "00:00", "02:00")]
    )
    rides_df = deduplicate_and_assign_drivers(
        build_candidate_rides(events_df, orders_df), waybills_df
    )
    assert collect_sorted_rows(
        rides_df.select(
            "ride_id",
            "driver_pers_num",
            "ride_arrival_dt",
            "ride_start_dt",
            "ride_end_dt",
        )
    ) == [
        (1, "d", at("01:00"), at("01:10"), at("01:20")),
        (2, "d", at("02:00"), None, at("02:10")),
        (4, None, at("05:00"), at("05:10"), at("05:20")),
        (5, None, at("05:10"), None, at("05:20")),
        (6, None, at("06:00"), at("06:10"), None),
    ]


def test_overlapping_shifts_resolve_to_earliest_with_inclusive_end(spark):
    shifts = [
        make_waybill_row("first", "08:00", "12:00"),
        make_waybill_row("inside", "09:00", "10:00"),
        make_waybill_row("next", "11:00", "14:00"),
    ]
    expected_drivers = {
        "07:59:59": None,
        "08:00": "first",
        "09:30": "first",
        "12:00": "first",
        "12:00:00.000001": "next",
        "14:00": "next",
    }
    arrivals_df = frame(
        spark,
        {"car_plate_num": "string", "dt": "timestamp_ntz"},
        [("A1", at(time)) for time in expected_drivers],
    )
    result_df = with_driver(
        arrivals_df, frame(spark, FACT_WAYBILLS.columns, shifts), "dt"
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [("A1", at(time), driver) for time, driver in expected_drivers.items()],
    )


def test_speeding_is_strictly_above_limit_and_ignores_whole_days_in_duration(spark):
    rides = [
        ride(1, "08:00", "09:00", 85.0),
        ride(2, "08:00", "09:00", 85.001),
        ride(3, "08:00", "08:00", 10.0),
        ride(4, "08:00", "02-02 09:00", 100.0),
        ride(5, "08:00", "09:00", math.nan),
        ride(6, "08:00", "09:00", 90.125, driver=None),
    ]
    violations = collect_sorted_rows(
        build_violations_report(frame(spark, FACT_RIDES.columns, rides))
    )
    assert_same_rows(
        violations, [("d", 2, 85.0, 0), ("d", 4, 100.0, 1), (None, 6, 90.13, 0)]
    )


def test_payouts_round_half_to_even_and_exclude_as_of_date(spark):
    rides = [
        ride(1, "01-30 23:59", km=25.0, price="1000"),
        ride(2, "01-31 08:00", km=75.0, price="1000", driver="unknown"),
        ride(3, "02-01 00:00", km=1.0, price="1000"),
        ride(4, None, km=1.0, price="1000"),
    ]
    driver_versions = [
        {"personnel_num": "d", "card_num": "old", "deleted_flag": "Y"},
        {"personnel_num": "d", "card_num": "new", "deleted_flag": "N"},
    ]
    drivers_df = frame(spark, DIM_DRIVERS.columns, driver_versions)
    payouts_df = compute_payouts(
        frame(spark, FACT_RIDES.columns, rides), drivers_df, as_of=date(2024, 2, 1)
    )
    # The unrounded amounts are 592.295 and 176.885.
    assert collect_sorted_rows(
        payouts_df.select("driver_pers_num", "card_num", "amount")
    ) == [
        ("d", "new", Decimal("592.30")),
        ("unknown", None, Decimal("176.88")),
    ]


def test_overtime_requires_second_shift_within_24_hours(spark):
    shifts = [
        make_waybill_row("alone", "00:00", "12:00"),
        *(
            make_waybill_row("eight", "00:00", "04:00"),
            make_waybill_row("eight", "10:00", "14:00"),
        ),
        *(
            make_waybill_row("cut", "00:00", "07:00"),
            make_waybill_row("cut", "22:30", "02-02 06:00"),
        ),
        *(
            make_waybill_row("all day", "00:00", "12:00"),
            make_waybill_row("all day", "12:00", "02-02 00:00"),
        ),
        *(
            make_waybill_row("too recent", "02-02 00:00", "02-02 08:00"),
            make_waybill_row("too recent", "02-02 09:00", "02-02 12:00"),
        ),
    ]
    report_df = build_overtime_report(
        frame(spark, FACT_WAYBILLS.columns, shifts), as_of=date(2024, 2, 3)
    )
    assert collect_sorted_rows(report_df.drop("start_dt")) == [
        ("all day", "00:00", 86_400),
        ("cut", "08:30", 30_600),
    ]


def test_client_history_from_rides_cards_and_payments(spark):
    clients_df = frame(
        spark, DIM_CLIENTS.columns, [("p", at("07:00"), "card", "N", OPEN_END)]
    )
    payment_rows = [
        (1, at("09:30"), "card", Decimal(100)),
        (2, at("07:00"), "card", Decimal(7)),
    ]
    payments_df = frame(spark, FACT_PAYMENTS.columns, payment_rows)
    rides = [
        ride(
            1, "06:10", price="7", arrival="06:00"
        ),  # Unpaid: its payment timestamp equals the card's start_dt.
        ride(2, "08:10", price="100", arrival="08:00"),
        ride(
            3, "09:10", price="100", arrival="09:00"
        ),  # Excluded: the second ride matched to payment 1.
        ride(
            4, "10:10", price="20", arrival="10:00"
        ),  # Excluded: the second row without a payment.
        ride(5, "11:10", price="30", arrival="11:00"),
        ride(6, "11:10", price="40", arrival="11:05"),
        ride(7, None, price="50", arrival="05:00"),
    ]
    history_df = build_client_history(
        match_rides_to_payments(
            frame(spark, FACT_RIDES.columns, rides), clients_df, payments_df
        )
    )
    assert collect_sorted_rows(history_df.drop("phone_num", "deleted_flag")) == [
        (1, 7, 1, 100, 77, at("05:00"), at("06:00")),
        (2, 1, 0, 0, 7, at("06:00"), at("08:00")),
        (3, 2, 0, 100, 7, at("08:00"), at("11:00")),
        (4, 5, 0, 100, 77, at("11:00"), at("11:05")),
        (5, 6, 0, 100, 77, at("11:05"), OPEN_END),
    ]
