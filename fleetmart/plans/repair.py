"""Full warehouse repair: backfill rows that the nightly runs missed and remove duplicates they introduced."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from fleetmart.corrections.drop_repair import repair_payments, repair_waybills
from fleetmart.corrections.late_versions import merge_late_rows
from fleetmart.corrections.payout_corrections import (
    PAYOUT_CORRECTIONS,
    overwrite_corrections,
)
from fleetmart.corrections.ride_repair import repair_rides
from fleetmart.corrections.row_repair import repair_rows
from fleetmart.corrections.violation_restatement import restate_violations
from fleetmart.operators.multisets import count_copies
from fleetmart.plans.nightly import STEPS, run_steps
from fleetmart.sources.inputs import Sources
from fleetmart.sources.tables import MOVEMENT, ORDERS, SOURCE_TABLES
from fleetmart.storage.table import TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse import tables
from fleetmart.warehouse.client_history import rebuild_client_history
from fleetmart.warehouse.dimensions import (
    CAR_HISTORY,
    CLIENT_HISTORY,
    DRIVER_HISTORY,
    Dimension,
)
from fleetmart.warehouse.driver_reports import build_overtime_report, compute_payouts
from fleetmart.warehouse.rides import build_rides

Snapshot = dict[TableSpec, DataFrame]

_REPAIRED_TABLES = (*(step.table for step in STEPS), PAYOUT_CORRECTIONS)


def repair_warehouse(
    sources: Sources, warehouse: Warehouse, as_of: date
) -> dict[str, str]:
    """Repair the dimensions, facts and reports to match an initial load, and return each step's status.

    Retained rides and payments keep their ids. Past payouts are left unchanged, and the differences are
    recorded in payout_corrections. Each step is atomic and idempotent, so an interrupted repair
    can safely be rerun.
    """
    for source in SOURCE_TABLES:
        sources.check(source)

    def repair_dimension(dimension: Dimension) -> None:
        merge_late_rows(dimension, warehouse, sources.read(dimension.source))

    def repair_fact_rides() -> None:
        expected_rides = build_rides(
            sources.read(MOVEMENT),
            sources.read(ORDERS),
            warehouse.read(tables.FACT_WAYBILLS),
        )
        repair_rides(warehouse.table(tables.FACT_RIDES), expected_rides)

    def write_payout_corrections() -> None:
        expected_payouts = compute_payouts(
            warehouse.read(tables.FACT_RIDES), warehouse.read(tables.DIM_DRIVERS), as_of
        )
        overwrite_corrections(warehouse, expected_payouts)

    def repair_overtime_report() -> None:
        repair_rows(
            warehouse.table(tables.REP_DRIVERS_OVERTIME),
            build_overtime_report(warehouse.read(tables.FACT_WAYBILLS), as_of),
        )

    steps = {
        **{
            dimension.table: partial(repair_dimension, dimension)
            for dimension in (CAR_HISTORY, CLIENT_HISTORY, DRIVER_HISTORY)
        },
        tables.FACT_WAYBILLS: partial(repair_waybills, sources, warehouse),
        tables.FACT_RIDES: repair_fact_rides,
        tables.FACT_PAYMENTS: partial(repair_payments, sources, warehouse),
        tables.REP_DRIVERS_VIOLATIONS: partial(restate_violations, warehouse),
        PAYOUT_CORRECTIONS: write_payout_corrections,
        tables.REP_DRIVERS_OVERTIME: repair_overtime_report,
        tables.REP_CLIENTS_HIST: partial(rebuild_client_history, warehouse),
    }
    return run_steps("repair", {spec.name: step for spec, step in steps.items()})


def take_snapshot(warehouse: Warehouse) -> Snapshot:
    """Return the current contents of the core tables and the payout corrections."""
    return {spec: warehouse.read(spec) for spec in _REPAIRED_TABLES}


def get_table_versions(warehouse: Warehouse) -> dict[TableSpec, int]:
    """Return the current version of each table covered by `take_snapshot`."""
    return {spec: warehouse.table(spec).version() for spec in _REPAIRED_TABLES}


def summarize_changes(
    warehouse: Warehouse, before: Mapping[TableSpec, int]
) -> DataFrame:
    """Count each table's rows at version `before`, rows removed and added since, and current rows.

    An updated row counts as both removed and added, as does every row of the rebuilt client history.
    Ride and transaction ids are ignored. Directories shared by both versions are counted but not compared.
    """

    def summarize_table(spec: TableSpec, current_df: DataFrame) -> DataFrame:
        table = warehouse.table(spec)
        version_dfs = table.read_change(before[spec], table.version())
        old_df, new_df = (
            df.select(*spec.columns).drop("ride_id", "transaction_id")
            for df in version_dfs
        )
        if spec is tables.REP_CLIENTS_HIST:
            old_df = old_df.selectExpr("'old' AS side")
            new_df = new_df.selectExpr("'new' AS side")
        count_deltas = count_copies(old_df, new_df).selectExpr(
            "new_cnt - old_cnt AS gained", "0L AS stored"
        )
        metrics = {
            "before_cnt": "stored - gained",
            "removed_cnt": "greatest(-gained, 0)",
            "added_cnt": "greatest(gained, 0)",
            "row_cnt": "stored",
        }
        sum_exprs = (
            f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items()
        )
        return count_deltas.union(current_df.selectExpr("0L", "1L")).selectExpr(
            f"'{spec.name}' AS table_name", *sum_exprs
        )

    return reduce(
        DataFrame.union,
        (summarize_table(spec, df) for spec, df in take_snapshot(warehouse).items()),
    )
