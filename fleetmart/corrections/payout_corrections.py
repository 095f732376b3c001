"""Record corrections for differences between driver payouts and the recomputed amounts due."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.numbers import MONEY_TOTAL_TYPE
from fleetmart.storage.table import TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.tables import REP_DRIVERS_PAYMENTS

PAYOUT_CORRECTIONS = TableSpec(
    "payout_corrections",
    {
        "driver_pers_num": "string",
        "report_dt": "date",
        "paid_amt": MONEY_TOTAL_TYPE,
        "due_amt": MONEY_TOTAL_TYPE,
        "correction_amt": MONEY_TOTAL_TYPE,
    },
)


def find_payout_differences(paid: DataFrame, due: DataFrame) -> DataFrame:
    """Return nonzero differences between two payout reports by driver and day, treating missing amounts as 0."""
    key_columns = ("driver_pers_num", "report_dt")
    combined = paid.selectExpr(*key_columns, "amount AS paid_amt").unionByName(
        due.selectExpr(*key_columns, "amount AS due_amt"), allowMissingColumns=True
    )
    return (
        combined.groupBy(*key_columns)
        .agg(*named(paid_amt="max(paid_amt)", due_amt="max(due_amt)"))
        .selectExpr(
            "*", "coalesce(due_amt, 0) - coalesce(paid_amt, 0) AS correction_amt"
        )
        .where("correction_amt <> 0")
    )


def overwrite_corrections(warehouse: Warehouse, due: DataFrame) -> None:
    """Recompute all corrections to the stored payout report, overwriting earlier ones to avoid double counting."""
    warehouse.table(PAYOUT_CORRECTIONS).replace(
        find_payout_differences(warehouse.require(REP_DRIVERS_PAYMENTS), due)
    )
