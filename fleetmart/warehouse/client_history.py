"""The client history report: each client's cumulative rides, cancellations, spend and debt after every ride."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.numbers import to_money_total
from fleetmart.functions.times import OPEN_END, timestamp_literal
from fleetmart.operators.numbering import number_rows
from fleetmart.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null,
    group_and_sort,
    lag_value,
    running_sum,
    union_timeline,
)
from fleetmart.storage.scratch import stage
from fleetmart.storage.table import Batch
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.matching import match_rides_to_payments
from fleetmart.warehouse.run import Run
from fleetmart.warehouse.tables import (
    DIM_CLIENTS,
    FACT_PAYMENTS,
    FACT_RIDES,
    REP_CLIENTS_HIST,
)

# Cancelled rides have a null start time, so they sort last.
_START_ORDER = (
    "ride_start_dt NULLS LAST",
    "ride_id NULLS FIRST",
    "transaction_id NULLS LAST",
)
_ARRIVAL_ORDER = ("start_dt", "ride_id", "transaction_id NULLS LAST")

# A matched payment's amount equals the ride price, so the report needs only these payment columns.
_PAYMENT_COLUMNS = ("transaction_id", "transaction_dt")


def build_client_history(matches: DataFrame) -> DataFrame:
    """Build one client version per ride-payment match, with running counts, spend and debt."""
    matches = stage(
        matches.selectExpr(
            "client_phone_num AS phone_num",
            "ride_start_dt",
            "ride_id",
            "transaction_id",
            "ride_arrival_dt AS start_dt",
            "price_amt",
            "transaction_id IS NULL OR transaction_dt < ride_arrival_dt + INTERVAL 1 HOUR AS is_prompt",
        )
    )
    versions = _compute_running_totals(
        matches.drop("is_prompt"), _find_duplicate_claims(matches)
    ).add(end_dt=lead_value("start_dt"))
    return number_rows(
        versions.rows(),
        _ARRIVAL_ORDER,
        "client_id",
        without=["ride_id", "transaction_id"],
    ).selectExpr(
        "client_id",
        "phone_num",
        "rides_cnt",
        "cancelled_cnt",
        "spent_amt",
        "debt_amt",
        "start_dt",
        f"coalesce(end_dt, {timestamp_literal(OPEN_END)}) AS end_dt",
        "'N' AS deleted_flag",
    )


def rebuild_client_history(warehouse: Warehouse, batch: Batch | None = None) -> None:
    """Run a full refresh of the report, since a new payment can settle a ride of any age."""
    rides, clients, payments = (
        warehouse.read(spec) for spec in (FACT_RIDES, DIM_CLIENTS, FACT_PAYMENTS)
    )
    matches = match_rides_to_payments(rides, clients, payments, _PAYMENT_COLUMNS)
    warehouse.table(REP_CLIENTS_HIST).replace(build_client_history(matches), batch)


def load_client_history(run: Run) -> None:
    """Rebuild the report from the tables updated by this run."""
    rebuild_client_history(run.warehouse, run.batch)


def _find_duplicate_claims(matches: DataFrame) -> DataFrame:
    """Return the matches to exclude: each payment's second ride, if paid less than an hour after that ride's arrival.

    Rows without a payment share one window partition, and its second row is always excluded.
    """
    # Spark also applies the rank limit before the shuffle, so each task shuffles at most two rows per payment.
    ranked = matches.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY transaction_id ORDER BY {', '.join(_START_ORDER)}) AS claim_no",
    )
    duplicates = ranked.where("claim_no = 2 AND is_prompt")
    return duplicates.select("phone_num", "ride_start_dt", "ride_id", "transaction_id")


def _compute_running_totals(matches: DataFrame, excluded: DataFrame) -> OrderedGroups:
    """Compute running totals per client, returned in arrival order. `excluded` matches count only towards rides_cnt.

    Each `excluded` row is added as a marker that sorts directly before the match to drop. Matches with
    the same start time share the totals of the last one, backfilled by a pass in reverse order.
    """
    timeline = union_timeline(matches, excluded.selectExpr("*", "true AS is_mark"))
    passthrough_columns = ("ride_id", "transaction_id", "start_dt", "rides_cnt")
    totals_struct = f"struct(cancelled_cnt, {to_money_total('spent')} AS spent_amt, {to_money_total('debt')} AS debt_amt)"
    is_tied = "next_cnt IS NOT NULL AND next_start_dt <=> ride_start_dt"
    return (
        group_and_sort(timeline, ["phone_num"], [*_START_ORDER, "is_mark NULLS LAST"])
        .add(
            rides_cnt=running_sum("int(is_mark IS NULL)"),
            is_left_out=lag_value("is_mark"),
        )
        .where("is_mark IS NULL AND is_left_out IS NULL")
        .add(
            cancelled_cnt=running_sum("int(ride_start_dt IS NULL)"),
            spent=running_sum(
                "if(ride_start_dt IS NOT NULL AND transaction_id IS NOT NULL, price_amt, 0)"
            ),
            debt=running_sum(
                "if(ride_start_dt IS NOT NULL AND transaction_id IS NULL, price_amt, 0)"
            ),
            next_start_dt=lead_value("ride_start_dt"),
            next_cnt=lead_value("rides_cnt"),
        )
        .reorder(
            ["rides_cnt DESC"],
            [
                *passthrough_columns,
                f"if({is_tied}, NULL, {totals_struct}) AS own_totals",
            ],
        )
        .add(totals=last_non_null("own_totals"))
        .reorder(_ARRIVAL_ORDER, [*passthrough_columns, "totals.*"])
    )
