"""Reconcile the payment and waybill fact tables with their source files.

Without a file ledger, the nightly load treats a bank file as loaded once any payment in its half-hour window
is stored, so it skips late files whose window overlaps another file. For both sources, it also reloads
files resent under a different name. A repair fixes both problems and starts the ledger to prevent recurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.corrections.row_repair import repair_rows
from fleetmart.sources.inputs import Sources
from fleetmart.sources.payment_lines import (
    get_accepted_lines,
    parse_payment_lines,
    get_rejected_lines,
)
from fleetmart.sources.waybill_xml import (
    get_accepted_waybills,
    parse_waybill_files,
    get_rejected_files,
)
from fleetmart.storage.scratch import stage
from fleetmart.storage.table import TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.ledger import NO_RUN_NUMBER, FileLedger
from fleetmart.warehouse.tables import (
    FACT_PAYMENTS,
    FACT_WAYBILLS,
    PAYMENT_REJECTS,
    WAYBILL_REJECTS,
)


def repair_payments(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Ensure the payment fact table has each valid bank line exactly once. Returns the inserted and deleted rows."""
    parsed = stage(parse_payment_lines(sources.payment_lines()))
    _quarantine_rejects(warehouse, PAYMENT_REJECTS, get_rejected_lines(parsed))
    changes = repair_rows(
        warehouse.table(FACT_PAYMENTS), get_accepted_lines(parsed), "transaction_id"
    )
    FileLedger(warehouse, FACT_PAYMENTS).start(parsed)
    return changes


def repair_waybills(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Ensure the waybill fact table has each valid waybill exactly once. Returns the inserted and deleted rows."""
    parsed = stage(parse_waybill_files(sources.waybill_files()))
    _quarantine_rejects(warehouse, WAYBILL_REJECTS, get_rejected_files(parsed))
    changes = repair_rows(warehouse.table(FACT_WAYBILLS), get_accepted_waybills(parsed))
    FileLedger(warehouse, FACT_WAYBILLS).start(parsed.where("valid_cnt > 0"))
    return changes


def _quarantine_rejects(
    warehouse: Warehouse, quarantine_spec: TableSpec, rejects: DataFrame
) -> None:
    with_run_no = rejects.selectExpr("*", f"{NO_RUN_NUMBER} AS run_no")
    warehouse.table(quarantine_spec).replace(
        with_run_no, partitions=[str(NO_RUN_NUMBER)]
    )
