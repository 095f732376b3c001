"""Tests that payment matching is linear in input and output size, even when clients share or switch cards."""

from datetime import timedelta
from decimal import Decimal

import pytest

from fleetmart.finance.reconciliation import find_unmatched_payments
from fleetmart.functions.times import OPEN_END
from fleetmart.warehouse.matching import (
    PayerSearchIntervals,
    join_payments_to_cardholders,
    match_rides_to_payments,
)
from fleetmart.warehouse.tables import DIM_CLIENTS, FACT_PAYMENTS, FACT_RIDES
from tests.builders import at, frame
from tests.support import collect_sorted_rows

COUNT = 5000


def at_minute(minutes):
    return at("00:00") + timedelta(minutes=minutes)


def tables(spark, trips):
    """Build ride, client version and payment DataFrames with one row per (phone, card, fare, card usage end time)."""
    rides, clients, payments = [], [], []
    for i, (phone, card, fare, valid_to) in enumerate(trips):
        start = at_minute(i)
        timestamps = {"ride_arrival_dt": start, "ride_start_dt": start}
        rides.append(
            {
                "ride_id": i,
                "client_phone_num": phone,
                "price_amt": Decimal(fare),
                **timestamps,
            }
        )
        clients.append((phone, start, card, "N", valid_to or at_minute(i + 1)))
        payments.append((i, at_minute(i + 0.5), card, Decimal(fare)))
    specs = (FACT_RIDES, DIM_CLIENTS, FACT_PAYMENTS)
    return [
        frame(spark, spec.columns, rows)
        for spec, rows in zip(specs, (rides, clients, payments))
    ]


@pytest.mark.parametrize(
    "trips",
    [
        [(f"phone {n}", "firm", 100, None) for n in range(COUNT)],
        [(f"phone {n}", "firm", n, OPEN_END) for n in range(COUNT)]
        + [("restless", f"card {n % 2}", n, None) for n in range(COUNT)],
    ],
    ids=[
        "handed on at a flat fare",
        "held by all, beside a phone that keeps changing cards",
    ],
)
def test_payer_search_scales_linearly(spark, trips):
    rides_df, clients_df, payments_df = tables(spark, trips)
    search_intervals = PayerSearchIntervals.plan(rides_df, clients_df, payments_df)
    assert search_intervals.holdings.count() + search_intervals.claims.count() == len(
        trips
    )
    assert search_intervals.payers(payments_df).count() == len(trips)
    matches_df = match_rides_to_payments(rides_df, clients_df, payments_df).select(
        "ride_id", "transaction_id"
    )
    assert sorted(collect_sorted_rows(matches_df)) == [
        (i, i) for i in range(len(trips))
    ]


def test_finds_unmatched_payments_without_join_fanout_on_shared_card(spark):
    rides_df, clients_df, payments_df = tables(
        spark, [(f"phone {n}", "firm", 100, OPEN_END) for n in range(COUNT)]
    )
    payments_df = payments_df.union(
        frame(
            spark, FACT_PAYMENTS.columns, [(-1, at_minute(COUNT), "firm", Decimal(7))]
        )
    )
    assert join_payments_to_cardholders(
        PayerSearchIntervals.plan(rides_df, clients_df, payments_df).holdings,
        payments_df,
    ).isEmpty()
    unmatched_df = find_unmatched_payments(rides_df, clients_df, payments_df).select(
        "transaction_id", "holder_cnt", "reason"
    )
    assert collect_sorted_rows(unmatched_df) == [(-1, COUNT, "no_ride")]


def test_matches_include_only_requested_payment_columns(spark):
    rides_df, clients_df, payments_df = tables(
        spark, [(f"phone {n}", f"card {n}", 100, None) for n in range(3)]
    )
    matches_df = match_rides_to_payments(
        rides_df, clients_df, payments_df, ("transaction_id", "transaction_dt")
    )
    assert not {"card_num", "transaction_amt"} & set(matches_df.columns)
    assert collect_sorted_rows(matches_df) == collect_sorted_rows(
        match_rides_to_payments(rides_df, clients_df, payments_df).select(
            matches_df.columns
        )
    )
