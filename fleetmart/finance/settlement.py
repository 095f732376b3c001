"""One-to-one settlement of orders against payments, and ageing of outstanding debt."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.numbers import to_money_total
from fleetmart.functions.times import day_of, timestamp_literal
from fleetmart.operators.ordered import (
    preceding_max,
    group_and_sort,
    running_sum,
    union_timeline,
)
from fleetmart.warehouse.orders import get_completed_orders


def settle_orders(
    orders: DataFrame, events: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each completed order with the payment that settles it, if any.

    Matching is FIFO: each payment settles the oldest open order with the same card and amount placed
    strictly before it. Payments with no such order are discarded. No iteration is needed: a payment
    is unmatched exactly when the running count of payments minus orders reaches a new maximum, and
    the n-th remaining payment settles the n-th order.
    """
    receivables = get_completed_orders(orders, events).selectExpr(
        "card_num", "price", "dt", "ride_id", "client_phone"
    )
    card_payments = payments.where("card_num IS NOT NULL").selectExpr(
        "card_num", "transaction_amt AS price", "transaction_dt AS dt", "transaction_id"
    )
    timeline = (
        group_and_sort(
            union_timeline(receivables, card_payments),
            ["card_num", "price"],
            ["dt", "ride_id NULLS FIRST", "transaction_id"],
        )
        .add(
            order_no=running_sum("int(ride_id IS NOT NULL)"),
            payment_no=running_sum("int(ride_id IS NULL)"),
        )
        .add(highest_surplus=preceding_max("payment_no - order_no"))
        .rows()
        .selectExpr("*", "greatest(highest_surplus, 0) AS unused_before")
        .where("payment_no - order_no <= unused_before")
    )
    queue_position = named(
        turn="if(ride_id IS NULL, payment_no - unused_before, order_no)"
    )
    settlements = timeline.groupBy("card_num", "price", *queue_position).agg(
        *named(
            ride_id="max(ride_id)",
            order_dt="min(dt)",
            client_phone="max(client_phone)",
            transaction_id="max(transaction_id)",
            transaction_dt="max(if(ride_id IS NULL, dt, NULL))",
        )
    )
    return settlements.selectExpr(
        "ride_id",
        "order_dt",
        "client_phone",
        "price",
        "transaction_id",
        "transaction_dt",
    )


def age_debts(settlements: DataFrame, as_of: date) -> DataFrame:
    """Sum each client's unsettled orders placed before `as_of` into ageing buckets: 1-7, 8-30 and over 30 days."""
    debts = settlements.where(
        f"transaction_id IS NULL AND price > 0 AND order_dt < {timestamp_literal(as_of)}"
    )
    return (
        debts.selectExpr("*", f"datediff(DATE '{as_of}', {day_of('order_dt')}) AS age")
        .groupBy("client_phone")
        .agg(
            *named(
                debt_cnt="count(*)",
                debt_amt=to_money_total("sum(price)"),
                oldest_dt="min(order_dt)",
                week_amt=to_money_total("sum(price) FILTER (WHERE age <= 7)"),
                month_amt=to_money_total(
                    "sum(price) FILTER (WHERE age > 7 AND age <= 30)"
                ),
                older_amt=to_money_total("sum(price) FILTER (WHERE age > 30)"),
            )
        )
    )
