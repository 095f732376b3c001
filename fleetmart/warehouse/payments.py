"""Load the payment fact table: one row per valid line in the bank files, with a generated transaction id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.times import half_hour_slot
from fleetmart.operators.numbering import number_rows
from fleetmart.sources.payment_lines import (
    get_accepted_lines,
    parse_payment_lines,
    payment_file_name,
    get_rejected_lines,
)
from fleetmart.storage.scratch import cached
from fleetmart.warehouse.ledger import FileLedger
from fleetmart.warehouse.run import Run
from fleetmart.warehouse.tables import FACT_PAYMENTS, PAYMENT_REJECTS


def assign_payment_ids(parsed_lines: DataFrame, after_id: int = 0) -> DataFrame:
    """Return the valid `parsed_lines` with transaction ids assigned in file name and line order."""
    payments = number_rows(
        get_accepted_lines(parsed_lines),
        ["file_name", "line_id"],
        "transaction_id",
        after_id,
    )
    return payments.drop("file_name", "line_id")


def loaded_payment_files(payments: DataFrame) -> DataFrame:
    """Infer loaded file names from the half-hour slots of stored payments. Used when there is no ledger."""
    slots = payments.selectExpr(
        f"{half_hour_slot('transaction_dt')} AS slot_dt"
    ).distinct()
    return slots.selectExpr(f"{payment_file_name('slot_dt')} AS file_name")


def load_payments(run: Run) -> None:
    """Append payments from files not yet loaded. Invalid lines are quarantined individually."""
    table = run.warehouse.table(FACT_PAYMENTS)
    (last_id,) = table.largest("transaction_id")
    ledger = FileLedger(run.warehouse, FACT_PAYMENTS)
    loaded_files = ledger.names(
        otherwise=None if last_id is None else loaded_payment_files(table.read())
    )
    with cached(
        parse_payment_lines(run.sources.payment_lines(loaded_files))
    ) as parsed_lines:
        run.quarantine(PAYMENT_REJECTS, get_rejected_lines(parsed_lines))
        ledger.note(parsed_lines, run)
        run.append(FACT_PAYMENTS, assign_payment_ids(parsed_lines, last_id or 0))
