"""Payment reconciliation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.numbers import to_money_total
from fleetmart.functions.times import day_of, whole_seconds_between
from fleetmart.operators.ordered import group_and_sort, lag_value
from fleetmart.storage.scratch import stage_for_reuse
from fleetmart.warehouse.matching import PayerSearchIntervals, with_holder_count

DOUBLE_CHARGE_WINDOW_SECONDS = 300


def compute_daily_balance(rides: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the daily difference between fares of started rides and payments, with a running balance."""
    fares = rides.where("ride_start_dt IS NOT NULL").selectExpr(
        "ride_start_dt AS dt", "ride_id", "price_amt"
    )
    receipts = payments.selectExpr("transaction_dt AS dt", "transaction_amt")
    daily_totals = (
        fares.unionByName(receipts, allowMissingColumns=True)
        .groupBy(*named(report_dt=day_of("dt")))
        .agg(
            *named(
                ride_cnt="count(ride_id)",
                fare_amt=to_money_total("sum(price_amt)"),
                payment_cnt="count(transaction_amt)",
                paid_amt=to_money_total("sum(transaction_amt)"),
            )
        )
        .selectExpr("*", f"{to_money_total('fare_amt - paid_amt')} AS gap_amt")
    )
    # The aggregation leaves one row per calendar day, so an unpartitioned window is safe.
    return daily_totals.selectExpr(
        "*",
        f"{to_money_total('sum(gap_amt) OVER (ORDER BY report_dt)')} AS balance_amt",
    )


def find_double_charges(payments: DataFrame) -> DataFrame:
    """Find charges made within five minutes of the previous charge with the same card and amount."""
    charges = payments.where("card_num IS NOT NULL AND transaction_amt > 0")
    return (
        group_and_sort(
            charges,
            ["card_num", "transaction_amt"],
            ["transaction_dt", "transaction_id"],
        )
        .add(
            previous_id=lag_value("transaction_id"),
            before_dt=lag_value("transaction_dt"),
        )
        .rows()
        .selectExpr(
            "* EXCEPT (before_dt)",
            f"{whole_seconds_between('before_dt', 'transaction_dt')} AS gap_seconds",
        )
        .where(f"gap_seconds <= {DOUBLE_CHARGE_WINDOW_SECONDS}")
    )


def find_unmatched_payments(
    rides: DataFrame, clients: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find payments that match no ride through the client history, with the failed step as `reason`.

    A payment has a match if a cardholder's earliest ride at that price precedes it, so the matching
    pairs are never materialized.
    """
    rides = stage_for_reuse(
        rides.select("client_phone_num", "price_amt", "ride_arrival_dt")
    )
    return with_holder_count(
        PayerSearchIntervals.plan(rides, clients, payments).unmatched(payments), clients
    ).selectExpr(
        "*",
        """CASE WHEN card_num IS NULL THEN 'no_card'
                WHEN holder_cnt = 0 THEN 'no_client'
                ELSE 'no_ride' END AS reason""",
    )
