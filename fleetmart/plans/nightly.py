"""The nightly warehouse load: ten sequential steps in dependency order."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from fleetmart.sources.inputs import Sources
from fleetmart.sources.tables import CAR_POOL, DRIVERS, MOVEMENT, ORDERS, SourceTable
from fleetmart.storage.files import Folder
from fleetmart.storage.scratch import scratch_scope
from fleetmart.storage.table import TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse import tables
from fleetmart.warehouse.client_history import load_client_history
from fleetmart.warehouse.dimensions import (
    CAR_HISTORY,
    CLIENT_HISTORY,
    DRIVER_HISTORY,
    load_dimension,
)
from fleetmart.warehouse.driver_reports import (
    load_overtime,
    load_payouts,
    load_violations,
)
from fleetmart.warehouse.ledger import FileLedger
from fleetmart.warehouse.payments import load_payments, loaded_payment_files
from fleetmart.warehouse.rides import load_rides
from fleetmart.warehouse.run import NIGHTLY_WRITER, Run
from fleetmart.warehouse.waybills import load_waybills, loaded_waybill_files

log = logging.getLogger(__name__)

_RUN_FILE = "run-{:010d}.json"


@dataclass(frozen=True)
class Step:
    """A load step: `load` populates `table` from source tables (`reads`) and upstream warehouse tables (`needs`).

    Table freshness is measured by the maximum value of the `dated_by` column.
    """

    table: TableSpec
    load: Callable[[Run], None]
    dated_by: str | None
    reads: tuple[SourceTable, ...] = ()
    needs: tuple[TableSpec, ...] = ()


STEPS = (
    Step(
        tables.DIM_CARS,
        partial(load_dimension, CAR_HISTORY),
        "start_dt",
        reads=(CAR_POOL,),
    ),
    Step(
        tables.DIM_CLIENTS,
        partial(load_dimension, CLIENT_HISTORY),
        "start_dt",
        reads=(ORDERS,),
    ),
    Step(
        tables.DIM_DRIVERS,
        partial(load_dimension, DRIVER_HISTORY),
        "start_dt",
        reads=(DRIVERS,),
    ),
    Step(tables.FACT_WAYBILLS, load_waybills, "work_start_dt"),
    Step(
        tables.FACT_RIDES,
        load_rides,
        "ride_arrival_dt",
        reads=(ORDERS, MOVEMENT),
        needs=(tables.FACT_WAYBILLS,),
    ),
    Step(tables.FACT_PAYMENTS, load_payments, "transaction_dt"),
    Step(
        tables.REP_DRIVERS_VIOLATIONS, load_violations, None, needs=(tables.FACT_RIDES,)
    ),
    Step(
        tables.REP_DRIVERS_PAYMENTS,
        load_payouts,
        "report_dt",
        needs=(tables.FACT_RIDES, tables.DIM_DRIVERS),
    ),
    Step(
        tables.REP_DRIVERS_OVERTIME,
        load_overtime,
        "start_dt",
        needs=(tables.FACT_WAYBILLS,),
    ),
    Step(
        tables.REP_CLIENTS_HIST,
        load_client_history,
        "start_dt",
        needs=(tables.DIM_CLIENTS, tables.FACT_RIDES, tables.FACT_PAYMENTS),
    ),
)


class StepFailed(RuntimeError):
    """Raised when a step fails, leaving later steps unstarted. `statuses` holds the status of every step."""

    def __init__(self, table_name: str, statuses: dict[str, str]):
        super().__init__(
            f"The step {table_name} failed; run the same command again to finish the work."
        )
        self.statuses = statuses


def run_warehouse(
    sources: Sources,
    warehouse: Warehouse,
    as_of: date,
    only: Collection[TableSpec] = (),
) -> dict[str, str]:
    """Load all tables, or those in `only` and their dependencies, and return each step's status.

    If the last run is incomplete and had the same dates and steps, resume it and skip its completed
    steps. Otherwise, start a new run and execute every step.
    """
    steps = resolve_steps(only)
    run = _resume_or_start_run(sources, warehouse, as_of, steps)

    def execute_step(step: Step) -> None:
        for source in step.reads:
            sources.check(source)
        step.load(run)

    completed = [
        step.table.name
        for step in steps
        if warehouse.table(step.table).has_applied(run.batch)
    ]
    return run_steps(
        f"run {run.number}",
        {step.table.name: partial(execute_step, step) for step in steps},
        completed,
    )


def run_steps(
    run_name: str,
    steps: Mapping[str, Callable[[], object]],
    completed: Collection[str] = (),
) -> dict[str, str]:
    """Run `steps` in order until one fails, skipping `completed` ones and cleaning up scratch data after each."""
    statuses = dict.fromkeys(steps, "not started")
    for name, step in steps.items():
        start_time = time.monotonic()
        try:
            if name not in completed:
                with scratch_scope():
                    step()
        except Exception as error:
            statuses[name] = "failed"
            log.error("%s stopped: %s", run_name, statuses)
            raise StepFailed(name, statuses) from error
        statuses[name] = "already done" if name in completed else "done"
        log.info(
            "%s, %s: %s in %.1f s",
            run_name,
            name,
            statuses[name],
            time.monotonic() - start_time,
        )
    return statuses


def backfill(
    sources: Sources,
    warehouse: Warehouse,
    missed_runs: Sequence[datetime],
    only: Collection[TableSpec] = (),
) -> None:
    """Backfill missed runs in order. Each uses the data landed by its run time, with that day as its as-of date."""
    for run_time in sorted(missed_runs):
        run_warehouse(sources.seen_at(run_time), warehouse, run_time.date(), only)


def enable_file_ledgers(warehouse: Warehouse) -> None:
    """Enable tracking of loaded files for future runs, seeding each new ledger with names inferred from stored rows."""
    for fact_spec, infer_loaded_files in (
        (tables.FACT_WAYBILLS, loaded_waybill_files),
        (tables.FACT_PAYMENTS, loaded_payment_files),
    ):
        ledger = FileLedger(warehouse, fact_spec)
        if not ledger.is_kept():
            ledger.start(infer_loaded_files(warehouse.read(fact_spec)))


def load_in_two_runs(
    sources: Sources,
    warehouse: Warehouse,
    earlier_run: datetime,
    as_of: date,
    only: Collection[TableSpec] = (),
) -> None:
    """Backfill the run at `earlier_run`, then run again with all available data."""
    backfill(sources, warehouse, [earlier_run], only)
    run_warehouse(sources, warehouse, as_of, only)


def resolve_steps(only: Collection[TableSpec]) -> list[Step]:
    """Return the ordered steps for the given tables and their transitive dependencies, or all if `only` is empty."""
    required_tables = set(only or (step.table for step in STEPS))
    for step in reversed(STEPS):
        if step.table in required_tables:
            required_tables.update(step.needs)
    return [step for step in STEPS if step.table in required_tables]


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the current row count and latest timestamp of each core table."""
    summaries = [
        warehouse.table(step.table)
        .read()
        .selectExpr(
            f"'{step.table.name}' AS table_name",
            f"{step_no} AS step_no",
            "count(*) AS row_cnt",
            f"max(CAST({step.dated_by or 'NULL'} AS timestamp_ntz)) AS latest_dt",
        )
        for step_no, step in enumerate(STEPS, start=1)
    ]
    return reduce(DataFrame.union, summaries)


def _resume_or_start_run(
    sources: Sources, warehouse: Warehouse, as_of: date, steps: Sequence[Step]
) -> Run:
    """Resume the last run if its plan matches and its final step is uncommitted, or record a new run in `_runs`."""
    run_log = Folder(warehouse.spark, f"{warehouse.root}/_runs")
    plan = {
        "as_of": str(as_of),
        "landed_by": str(sources.landed_by),
        "steps": [step.table.name for step in steps],
    }
    last_entry_number = run_log.last_number(_RUN_FILE)
    if last_entry_number:
        last_entry = json.loads(run_log.read_text(_RUN_FILE.format(last_entry_number)))
        run = Run(sources, warehouse, as_of, last_entry.pop("number"))
        if last_entry == plan and not warehouse.table(steps[-1].table).has_applied(
            run.batch
        ):
            return run
        run_number = run.number + 1
    else:
        run_number = 1 + max(
            warehouse.table(step.table).last_batch(NIGHTLY_WRITER) or 0
            for step in STEPS
        )
    run_log.publish_text(
        _RUN_FILE.format(last_entry_number + 1),
        json.dumps({"number": run_number, **plan}),
    )
    return Run(sources, warehouse, as_of, run_number)
