"""Reconcile the stored speeding report with the repaired ride fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.storage.scratch import stage
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.driver_reports import build_violations_report
from fleetmart.warehouse.tables import FACT_RIDES, REP_DRIVERS_VIOLATIONS

_VALUE_COLUMNS = ("personnel_num", "speed", "violations_cnt")


def restate_violations(warehouse: Warehouse) -> DataFrame:
    """Recompute the report from the stored rides and update it atomically. Returns each ride with its `action`.

    Reassigning a ride to another driver changes both drivers' running counts, so the whole report is compared.
    """
    table = warehouse.table(REP_DRIVERS_VIOLATIONS)
    values_sql = f"struct({', '.join(_VALUE_COLUMNS)})"
    stored = table.read().selectExpr("ride", "run_no", f"{values_sql} AS old")
    expected = build_violations_report(warehouse.require(FACT_RIDES)).selectExpr(
        "ride", f"{values_sql} AS new"
    )
    action_sql = """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                     WHEN old <=> new THEN 'keep' ELSE 'update' END"""
    compared = stage(
        stored.join(expected, "ride", "full").selectExpr("*", f"{action_sql} AS action")
    )
    if not compared.where("action <> 'keep'").isEmpty():
        table.replace(
            compared.where("action <> 'delete'").select("ride", "new.*", "run_no")
        )
    return compared.selectExpr(
        "ride",
        "action",
        "new.*",
        *(f"old.{name} AS old_{name}" for name in _VALUE_COLUMNS),
    )
