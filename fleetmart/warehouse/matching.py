"""Match payments to clients and rides.

A payment record has a card number but no ride id. Each payment is therefore attributed to the phone numbers
that held the card at transaction time, and matched to their earlier rides with the same price.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.operators.intervals import (
    IntervalBounds,
    count_covering_intervals,
    range_join,
    sum_within_intervals,
)
from fleetmart.operators.ordered import group_and_sort, lag_value, running_sum
from fleetmart.operators.skew import lookup_join
from fleetmart.storage.scratch import stage_for_reuse, stage
from fleetmart.warehouse.tables import FACT_PAYMENTS

# At this average number of cardholders per payment, a direct join costs about as much as planning a narrower one.
LISTED_HOLDERS_PER_PAYMENT = 8

_RIDE_COLUMNS = (
    "ride_id",
    "client_phone_num",
    "price_amt",
    "ride_arrival_dt",
    "ride_start_dt",
    "ride_end_dt",
)
_CARD_AND_AMOUNT = ("card_num", "transaction_amt")
_CARD_HOLDING_SPAN = IntervalBounds(
    "start_dt", "end_dt", includes_start=False, includes_end=False
)
_AFTER_ARRIVAL_SPAN = IntervalBounds(
    "ride_arrival_dt", "CAST(NULL AS timestamp_ntz)", includes_start=False
)


def join_payments_to_cardholders(clients: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each payment to the client versions that held its card at transaction time (exclusive bounds)."""
    pairs = range_join(
        _get_card_holdings(clients),
        payments,
        ["card_num"],
        _CARD_HOLDING_SPAN,
        "transaction_dt",
    )
    return pairs.selectExpr(*FACT_PAYMENTS.columns, "phone_num", "start_dt", "end_dt")


def with_holder_count(payments: DataFrame, clients: DataFrame) -> DataFrame:
    """Add `holder_cnt`, each payment's row count in `join_payments_to_cardholders`, without running that join."""
    return count_covering_intervals(
        payments,
        _get_card_holdings(clients),
        ["card_num"],
        "transaction_dt",
        _CARD_HOLDING_SPAN,
        "holder_cnt",
    )


@dataclass(frozen=True)
class PayerSearchIntervals:
    """Intervals that together cover each (payment, phone) pair with a matching ride exactly once.

    `holdings` is joined on card, and `claims` on card and amount. Every payment within a claim is a
    match. `fares` holds the earliest ride_arrival_dt per phone_num and price (aliased as transaction_amt).
    """

    fares: DataFrame
    holdings: DataFrame
    claims: DataFrame | None

    @classmethod
    def plan(
        cls, rides: DataFrame, clients: DataFrame, payments: DataFrame
    ) -> PayerSearchIntervals:
        """Choose a join strategy whose cost is roughly linear in the input and output size.

        Joining payments to holders is quadratic for a card shared by many phones at once, and joining holders
        to fares is quadratic for a phone that often changes cards. Each continuous (phone, card) interval thus
        uses the join with the smaller fan-out. Counting is skipped if joining all holders is known to be linear.
        """
        rides_by_fare = rides.groupBy(
            *named(phone_num="client_phone_num", transaction_amt="price_amt")
        )
        fares = rides_by_fare.agg(*named(ride_arrival_dt="min(ride_arrival_dt)"))
        holdings = stage_for_reuse(
            _get_card_holdings(clients).where("phone_num IS NOT NULL")
        )
        if (
            _estimate_holders_per_payment(holdings, payments)
            <= LISTED_HOLDERS_PER_PAYMENT
        ):
            return cls(fares, holdings, None)

        fares = stage(fares)
        intervals = sum_within_intervals(
            _merge_consecutive_holdings(holdings, payments),
            payments,
            ["card_num"],
            _CARD_HOLDING_SPAN,
            "transaction_dt",
            {"payment_cnt": "1"},
        )
        fare_counts = fares.groupBy("phone_num").agg(*named(fare_cnt="count(*)"))
        intervals = stage(
            lookup_join(intervals.where("payment_cnt > 0"), fare_counts, ["phone_num"])
        )
        claims = intervals.where("payment_cnt > fare_cnt").join(fares, "phone_num")
        claims = claims.where("ride_arrival_dt < end_dt").selectExpr(
            "phone_num",
            "card_num",
            "transaction_amt",
            "greatest(start_dt, ride_arrival_dt) AS start_dt",
            "end_dt",
        )
        return cls(
            fares,
            intervals.where("payment_cnt <= fare_cnt").drop("payment_cnt", "fare_cnt"),
            claims,
        )

    def payers(self, payments: DataFrame) -> DataFrame:
        """Return payments with each candidate cardholder's phone_num, including every pair that matches a ride."""
        columns = (*FACT_PAYMENTS.columns, "phone_num")
        by_card = join_payments_to_cardholders(self.holdings, payments).selectExpr(
            *columns
        )
        if self.claims is None:
            return by_card
        by_amount = range_join(
            self.claims,
            payments,
            _CARD_AND_AMOUNT,
            _CARD_HOLDING_SPAN,
            "transaction_dt",
        )
        return by_card.union(by_amount.selectExpr(*columns))

    def unmatched(self, payments: DataFrame) -> DataFrame:
        """Return payments with no matching ride. Claims are counted rather than joined to avoid fan-out."""
        by_card = lookup_join(
            join_payments_to_cardholders(self.holdings, payments),
            self.fares,
            ["phone_num", "transaction_amt"],
        )
        matched_ids = (
            by_card.where("ride_arrival_dt < transaction_dt")
            .select("transaction_id")
            .distinct()
        )
        remaining_payments = payments.join(matched_ids, "transaction_id", "left_anti")
        if self.claims is None:
            return remaining_payments
        with_counts = count_covering_intervals(
            remaining_payments,
            self.claims,
            _CARD_AND_AMOUNT,
            "transaction_dt",
            _CARD_HOLDING_SPAN,
            "claim_cnt",
        )
        return with_counts.where("claim_cnt = 0").drop("claim_cnt")


def match_rides_to_payments(
    rides: DataFrame,
    clients: DataFrame,
    payments: DataFrame,
    payment_columns: Collection[str] = FACT_PAYMENTS.columns,
) -> DataFrame:
    """Join each ride to every later payment of the same amount by its client.

    `payment_columns` must include the transaction id and time. A cancelled or unmatched ride also gets one row
    with null payment columns. Matching is many-to-many; `fleetmart.finance.settlement` matches orders and
    payments one-to-one.
    """
    rides = stage_for_reuse(rides.selectExpr(*_RIDE_COLUMNS))
    candidate_payments = (
        PayerSearchIntervals.plan(rides, clients, payments)
        .payers(payments)
        .selectExpr(
            "phone_num AS client_phone_num",
            "transaction_amt AS price_amt",
            *payment_columns,
        )
    )
    pairs = range_join(
        rides,
        candidate_payments,
        ["client_phone_num", "price_amt"],
        _AFTER_ARRIVAL_SPAN,
        "transaction_dt",
        "left",
    )
    return pairs.where(
        "transaction_id IS NOT NULL OR ride_start_dt IS NOT NULL"
    ).unionByName(rides.where("ride_start_dt IS NULL"), allowMissingColumns=True)


def _get_card_holdings(clients: DataFrame) -> DataFrame:
    """Return the client versions that can match a payment. A payment's card_num is never an empty string."""
    return clients.where("start_dt < end_dt AND card_num <> ''").drop("deleted_flag")


def _estimate_holders_per_payment(holdings: DataFrame, payments: DataFrame) -> float:
    """Estimate an upper bound on the mean number of cardholders per payment, ignoring validity intervals.

    Cards and phones are counted by hash, since the estimate only chooses between two exact join strategies.
    """
    holdings = holdings.selectExpr(
        "hash(card_num) AS card_num", "hash(phone_num) AS phone_num"
    )
    payments = payments.selectExpr("hash(card_num) AS card_num")
    shared_cards = (
        holdings.groupBy("card_num")
        .agg(*named(phone_cnt="count(DISTINCT phone_num)"))
        .where("phone_cnt > 1")
    )
    card_stats = (
        payments.groupBy("card_num").count().join(shared_cards, "card_num", "left")
    )
    return card_stats.selectExpr(
        "coalesce(sum(double(count) * coalesce(phone_cnt, 1)) / sum(count), 0)"
    ).first()[0]


def _merge_consecutive_holdings(holdings: DataFrame, payments: DataFrame) -> DataFrame:
    """Merge adjacent client versions with the same phone and card into one interval.

    A payment exactly on the boundary between two versions belongs to neither, so those versions are not merged.
    """
    payment_times = payments.selectExpr(
        "card_num", "transaction_dt AS start_dt", "true AS is_paid_at_start"
    ).distinct()
    flagged_holdings = lookup_join(
        holdings, payment_times, ["card_num", "start_dt"], "left"
    )
    return (
        group_and_sort(flagged_holdings, ["phone_num", "card_num"], ["start_dt"])
        .add(previous_end_dt=lag_value("end_dt"))
        .add(
            spell_no=running_sum(
                "if(previous_end_dt = start_dt AND is_paid_at_start IS NULL, 0, 1)"
            )
        )
        .rows()
        .groupBy("phone_num", "card_num", "spell_no")
        .agg(*named(start_dt="min(start_dt)", end_dt="max(end_dt)"))
        .drop("spell_no")
    )
