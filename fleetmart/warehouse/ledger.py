"""Ledgers that track which source files have been loaded into a fact table.

By default a load infers the loaded files from the stored rows, so it skips some and reloads others. Once
a fact table has a ledger, loads use it instead. A repair initializes the ledger so later loads don't undo it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.storage.table import TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.run import NIGHTLY_WRITER, Run
from fleetmart.warehouse.tables import FACT_PAYMENTS, FACT_WAYBILLS

WAYBILL_LEDGER = TableSpec(
    "loaded_waybill_files",
    {"file_name": "string"},
    {"run_no": "int"},
    partition_by="run_no",
)
PAYMENT_LEDGER = TableSpec(
    "loaded_payment_files",
    {"file_name": "string"},
    {"run_no": "int"},
    partition_by="run_no",
)

# Sentinel run_no for ledger entries and rejects written outside a nightly run.
NO_RUN_NUMBER = 0


class FileLedger:
    """A record of the files loaded into the waybill or payment fact table."""

    def __init__(self, warehouse: Warehouse, fact_spec: TableSpec):
        self._fact = warehouse.table(fact_spec)
        self._entries = warehouse.table(
            {FACT_WAYBILLS: WAYBILL_LEDGER, FACT_PAYMENTS: PAYMENT_LEDGER}[fact_spec]
        )

    def is_kept(self) -> bool:
        """Return whether the ledger has been initialized."""
        return self._entries.exists()

    def start(self, files: DataFrame) -> None:
        """Initialize or reset the ledger, recording `files` as the complete set of loaded files."""
        self._entries.replace(
            files.select("file_name")
            .distinct()
            .selectExpr("*", f"{NO_RUN_NUMBER} AS run_no")
        )

    def names(self, otherwise: DataFrame | None) -> DataFrame | None:
        """Return the loaded file names, excluding those from uncommitted runs, or `otherwise` if there is no ledger."""
        if not self.is_kept():
            return otherwise
        return (
            self._entries.read()
            .where(f"run_no <= {self._last_run()}")
            .select("file_name")
        )

    def note(self, files: DataFrame, run: Run) -> None:
        """If the ledger exists, record the files `run` is about to load, overwriting entries from failed runs."""
        if self.is_kept():
            uncommitted_runs = [
                str(run_no) for run_no in range(self._last_run() + 1, run.number + 1)
            ]
            self._entries.replace(
                run.stamp(files.select("file_name").distinct()),
                partitions=uncommitted_runs,
            )

    def _last_run(self) -> int:
        return self._fact.last_batch(NIGHTLY_WRITER) or NO_RUN_NUMBER
