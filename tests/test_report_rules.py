"""Boundary tests for the finance and fleet reports, with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

from fleetmart.finance.settlement import age_debts, settle_orders
from fleetmart.fleet.capacity import compute_hourly_capacity
from fleetmart.fleet.performance import (
    compute_shift_utilisation,
    build_weekly_scorecard,
)
from fleetmart.fleet.registers import find_compliance_violations
from fleetmart.fleet.working_time import split_into_duty_days
from fleetmart.quality.crosswalk import key_crosswalk
from fleetmart.sources.tables import CAR_POOL, MOVEMENT, ORDERS
from fleetmart.warehouse.tables import (
    DIM_DRIVERS,
    FACT_PAYMENTS,
    FACT_RIDES,
    FACT_WAYBILLS,
)
from tests.builders import at, frame
from tests.support import collect_sorted_rows

TODAY = date(2024, 2, 1)


def ride(arrival, minutes=10, driver="D", plate="A", price=100, km=5.0):
    """Build a ride row that starts at the car's arrival time, or a cancelled ride if `minutes` is None."""
    start = None if minutes is None else at(arrival)
    end = at(arrival) + timedelta(minutes=minutes or 0)
    return (
        None,
        None,
        km,
        Decimal(price),
        None,
        driver,
        plate,
        at(arrival),
        start,
        end,
    )


def rides(spark, *rows):
    return frame(
        spark,
        FACT_RIDES.columns,
        [(ride_id, *row) for ride_id, row in enumerate(rows, start=1)],
    )


def shifts(spark, *rows):
    return frame(
        spark,
        FACT_WAYBILLS.columns,
        [("w", None, "A", at(start), at(end), driver) for driver, start, end in rows],
    )


def test_payment_settles_oldest_prior_order_or_stays_unmatched(spark):
    times = {1: "10:00", 2: "10:00", 3: "09:00", 4: "12:00"}
    orders = [
        {"ride_id": key, "dt": at(times[key]), "price": Decimal(5), "card_num": "c"}
        for key in times
    ]
    events = [
        (key, key, "A", "CANCEL" if key == 3 else "END", at("13:00")) for key in times
    ]
    payments = [
        (key, at(time), "c", Decimal(5))
        for key, time in enumerate(["10:00", "11:00", "11:00", "11:30"], start=7)
    ]
    inputs = zip((ORDERS, MOVEMENT, FACT_PAYMENTS), (orders, events, payments))
    settled = settle_orders(
        *(frame(spark, table.columns, rows) for table, rows in inputs)
    )
    assert collect_sorted_rows(settled.select("ride_id", "transaction_id")) == [
        (1, 8),
        (2, 9),
        (4, None),
    ]


def test_debt_ageing_bucket_changes_after_7_and_30_days(spark):
    columns = {
        "order_dt": "timestamp_ntz",
        "price": "decimal(12,2)",
        "client_phone": "string",
        "transaction_id": "int",
    }
    debts = [
        (at("23:59") - timedelta(days=age), Decimal(2**n))
        for n, age in enumerate([0, 1, 7, 8, 30, 31])
    ]
    free_or_paid_orders = [
        (at("01-20 00:00"), Decimal(0)),
        (at("01-20 00:00"), Decimal(99), None, 1),
    ]
    aged_debts = age_debts(frame(spark, columns, debts + free_or_paid_orders), TODAY)
    assert collect_sorted_rows(aged_debts) == [
        (None, 5, 62, at("01-01 23:59"), 2 + 4, 8 + 16, 32)
    ]


def test_compliance_uses_driver_and_car_records_as_of_arrival(spark):
    licence = {
        "personnel_num": "D",
        "start_dt": at("08:00"),
        "end_dt": at("03-01 00:00"),
        "driver_license_dt": TODAY,
    }
    car_versions = [
        ("A", None, at("08:00"), None, "N"),
        *(("A", None, at("02-03 00:00"), None, flag) for flag in "NY"),
    ]
    boundary_rides = [
        ride(time)
        for time in ("07:59:59", "08:00", "23:59:59", "02-02 00:00", "02-03 00:00")
    ]
    rides_df = rides(
        spark, *boundary_rides, ride("09:00", driver=None), ride("07:00", minutes=None)
    )
    drivers = frame(spark, DIM_DRIVERS.columns, [licence])
    cars = frame(spark, CAR_POOL.columns, car_versions)
    assert collect_sorted_rows(
        find_compliance_violations(rides_df, drivers, cars).select("ride_id", "finding")
    ) == [
        (1, "unknown_car"),
        (1, "unknown_driver"),
        (4, "expired_license"),
        (5, "expired_license"),
        (5, "retired_car"),
        (6, "no_waybill"),
    ]


def test_utilisation_counts_full_duration_of_rides_arriving_at_shift_boundaries(spark):
    rides_df = rides(
        spark,
        ride("08:00"),
        ride("09:00", 50),
        ride("08:30", None),
        ride("08:40", -5),
        ride("09:00:01"),
    )
    waybills = shifts(
        spark,
        *[("D", "08:00", "09:00")] * 2,
        ("E", "08:00", "09:00"),
        ("F", "08:00", "08:00")
    )
    utilisation = compute_shift_utilisation(waybills, rides_df).drop(
        "car_plate_num", "work_start_dt", "work_end_dt"
    )
    assert collect_sorted_rows(utilisation) == [
        ("D", 4, 1, 300, 3600, 1.0),
        ("E", 0, 0, 0, 0, 0.0),
    ]


def test_new_duty_day_starts_at_24_hour_boundary(spark):
    times = [
        ("08:00", "16:00"),
        ("02-02 07:59", "02-02 08:59"),
        *[("02-02 08:00", "02-02 16:00")] * 2,
    ]
    assert collect_sorted_rows(
        split_into_duty_days(shifts(spark, *(("D", *shift) for shift in times)))
    ) == [
        ("D", 1, at("08:00"), 2, 9 * 3600, 3600),
        ("D", 2, at("02-02 08:00"), 1, 8 * 3600, 0),
    ]


def test_scorecard_week_starts_on_monday_and_ties_share_rank(spark):
    sunday, monday = "02-04 23:59:59", "02-05 00:00"
    other_rides = [
        ride(sunday, driver="E"),
        ride(sunday, None, driver="F"),
        ride(sunday, driver=None),
    ]
    rides_df = rides(spark, ride(sunday, km=20.0), ride(monday), *other_rides)
    waybills = shifts(spark, ("D", "08:00", "13:00"), ("D", "14:00", "17:01"))
    assert collect_sorted_rows(
        build_weekly_scorecard(rides_df, waybills, date(2024, 2, 15))
    ) == [
        ("D", date(2024, 1, 29), 1, 0, 100, 1, 1, 1),
        ("D", date(2024, 2, 5), 1, 0, 100, 0, 0, 1),
        ("E", date(2024, 1, 29), 1, 0, 100, 0, 0, 1),
        ("F", date(2024, 1, 29), 1, 1, 0, 0, 0, 3),
    ]


def test_capacity_counts_distinct_drivers_and_excludes_interval_ends(spark):
    waybills = shifts(
        spark,
        ("D", "01-20 00:00", "01:00"),
        ("D", "00:15", "00:45"),
        ("E", "00:30", "02:15"),
    )
    rides_df = rides(spark, ride("00:00", 30), ride("00:30", 30), ride("01:30", -9))
    capacity = compute_hourly_capacity(
        frame(spark, ORDERS.columns, [(1, at("01:00"))]),
        waybills,
        rides_df,
        TODAY,
        TODAY,
    )
    assert [tuple(row)[1:] for row in capacity.orderBy("hour_dt").collect()] == [
        (0, 2, 1, 1.5, 1.0),
        (1, 1, 0, 1.0, 0.0),
        (0, 1, 0, 0.25, 0.0),
        *[(0, 0, 0, 0.0, 0.0)] * 21,
    ]


def test_crosswalk_maps_key_variants_to_most_frequent_spelling(spark):
    raw_keys = {
        "plate": ["a1\N{NO-BREAK SPACE}ё", "А1ё", "А1ё", " ", None],
        "card": ["0 1", "01", "none"],
    }
    crosswalk = key_crosswalk(
        {
            kind: [frame(spark, {"value": "string"}, zip(raw_keys[kind]))]
            for kind in raw_keys
        }
    )
    assert collect_sorted_rows(crosswalk.drop("spelling")) == [
        *[("card", "01", 1, 2, "0 1")] * 2,
        ("plate", "А1ё", 1, 2, "А1ё"),
        ("plate", "А1ё", 2, 2, "А1ё"),
    ]
