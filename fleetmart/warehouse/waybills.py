"""Load and query the waybill fact table, which records the driver, car and time interval of each shift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from fleetmart.functions.times import timestamp_literal
from fleetmart.operators.intervals import (
    DeduplicationRule,
    IntervalBounds,
    count_covering_intervals,
    lookup_version,
)
from fleetmart.operators.ordered import preceding_max, group_and_sort
from fleetmart.sources.waybill_xml import (
    get_accepted_waybills,
    parse_waybill_files,
    get_rejected_files,
)
from fleetmart.storage.scratch import cached
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.ledger import FileLedger
from fleetmart.warehouse.run import Run
from fleetmart.warehouse.tables import FACT_WAYBILLS, WAYBILL_REJECTS

SHIFT_SPAN = IntervalBounds("work_start_dt", "work_end_dt")

# The fact table retains waybills that end before they start, but their intervals are treated as empty.
_HAS_VALID_INTERVAL = "work_start_dt <= work_end_dt"


def loaded_waybill_files(waybills: DataFrame) -> DataFrame:
    """Infer loaded file names from the stored waybill numbers."""
    return waybills.selectExpr("waybill_num || '.xml' AS file_name").distinct()


def load_waybills(run: Run) -> None:
    """Append waybills from files not yet loaded. Invalid files are quarantined and retried on later runs."""
    table = run.warehouse.table(FACT_WAYBILLS)
    ledger = FileLedger(run.warehouse, FACT_WAYBILLS)
    loaded_files = ledger.names(
        otherwise=loaded_waybill_files(table.read()) if table.exists() else None
    )
    with cached(
        parse_waybill_files(run.sources.waybill_files(loaded_files))
    ) as parsed_files:
        run.quarantine(WAYBILL_REJECTS, get_rejected_files(parsed_files))
        ledger.note(parsed_files.where("valid_cnt > 0"), run)
        run.append(FACT_WAYBILLS, get_accepted_waybills(parsed_files))


def read_waybills_after(warehouse: Warehouse, cutoff: datetime | None) -> DataFrame:
    """Read the stored waybills that start strictly after `cutoff`, or all waybills if it is None."""
    table = warehouse.table(FACT_WAYBILLS)
    if cutoff is None:
        return table.read()
    return table.read_since("work_start_dt", cutoff).where(
        f"work_start_dt > {timestamp_literal(cutoff)}"
    )


def build_car_assignments(waybills: DataFrame) -> DataFrame:
    """Convert each car's shifts into non-overlapping intervals [start_dt, end_dt).

    Shift bounds are inclusive. When shifts overlap, the earliest start takes precedence (ties go to the
    smaller waybill number, then personnel number), and the next assignment begins when that shift ends.
    """
    sort_columns = ["work_start_dt", "waybill_num", "driver_pers_num", "work_end_dt"]
    shifts = waybills.where(_HAS_VALID_INTERVAL).selectExpr(
        "car_plate_num", *sort_columns
    )
    ordered_shifts = (
        group_and_sort(shifts, ["car_plate_num"], sort_columns)
        .add(taken_until=preceding_max("work_end_dt"))
        .rows()
    )
    return ordered_shifts.selectExpr(
        "car_plate_num",
        "waybill_num",
        "driver_pers_num",
        "greatest(work_start_dt, taken_until + INTERVAL 1 MICROSECOND) AS start_dt",
        "work_end_dt + INTERVAL 1 MICROSECOND AS end_dt",
    )


def with_driver(
    df: DataFrame,
    waybills: DataFrame,
    time_column: str,
    dedup_rule: DeduplicationRule | None = None,
) -> DataFrame:
    """Add the car's driver_pers_num as of `time_column` (or null), optionally deduplicating by `dedup_rule`."""
    return lookup_version(
        df,
        build_car_assignments(waybills),
        ["car_plate_num"],
        time_column,
        ["driver_pers_num"],
        dedup_rule,
    )


def with_waybill_candidates(
    df: DataFrame, waybills: DataFrame, time_column: str
) -> DataFrame:
    """Add the count of waybills covering the car at `time_column`, and the selected waybill's number and driver."""
    with_counts = count_covering_intervals(
        df,
        waybills.where(_HAS_VALID_INTERVAL),
        ["car_plate_num"],
        time_column,
        SHIFT_SPAN,
        "candidate_cnt",
    )
    return lookup_version(
        with_counts,
        build_car_assignments(waybills),
        ["car_plate_num"],
        time_column,
        ["waybill_num", "driver_pers_num"],
    )
