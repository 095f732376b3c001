"""Multi-run tests for the nightly load: failures, restarts, idempotency and repair of missed data."""

import shutil
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from fleetmart.clients.registers import CURRENT_CLIENTS, upsert_clients
from fleetmart.corrections.drop_repair import repair_payments
from fleetmart.corrections.late_versions import merge_late_rows
from fleetmart.corrections.payout_corrections import (
    PAYOUT_CORRECTIONS,
    overwrite_corrections,
)
from fleetmart.corrections.ride_repair import repair_rides
from fleetmart.defaults import AS_OF, EARLIER_RUN
from fleetmart.definitions import load_definition
from fleetmart.plans.change_feed import (
    REPLICA_TABLE_SPECS,
    apply_changes,
    export_changes,
)
from fleetmart.plans.marts import Marts
from fleetmart.plans.nightly import (
    STEPS,
    StepFailed,
    backfill,
    enable_file_ledgers,
    run_warehouse,
    summarize_tables,
)
from fleetmart.plans.repair import repair_warehouse, take_snapshot
from fleetmart.sources.drops import PaymentArchive
from fleetmart.sources.inputs import Sources
from fleetmart.sources.tables import MOVEMENT, ParquetTables, SchemaMismatch
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse import tables
from fleetmart.warehouse.dimensions import CAR_HISTORY, CLIENT_HISTORY, DRIVER_HISTORY
from fleetmart.warehouse.driver_reports import compute_payouts
from tests.builders import build_arrow_table, write_sources
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def complete(spark, odd_dir):
    return Marts.open(spark, odd_dir)


@pytest.fixture(scope="module")
def restarted(spark, complete):
    """Return a warehouse whose second run failed on missing bank files and was restarted, plus both step statuses."""
    warehouse = Warehouse(spark)
    backfill(complete.sources, warehouse, [EARLIER_RUN])
    with pytest.raises(StepFailed) as exc_info:
        run_warehouse(
            replace(
                complete.sources, payment_drop=PaymentArchive(spark, warehouse.root)
            ),
            warehouse,
            AS_OF,
        )
    return (
        warehouse,
        exc_info.value.statuses,
        run_warehouse(complete.sources, warehouse, AS_OF),
    )


@pytest.fixture
def copy_of(restarted, warehouse):
    """Return a function that copies a table from the restarted warehouse into the test's warehouse."""

    def copy_table(spec):
        warehouse.table(spec).append(restarted[0].table(spec).read())
        return warehouse.table(spec)

    return copy_table


def test_failure_stops_later_steps_and_restart_skips_completed_steps(restarted):
    _, failure_statuses, restart_statuses = restarted
    assert (
        list(failure_statuses.values())
        == ["done"] * 5 + ["failed"] + ["not started"] * 4
    )
    assert list(restart_statuses.values()) == ["already done"] * 5 + ["done"] * 5


@pytest.mark.parametrize(
    "spec", [step.table for step in STEPS], ids=lambda spec: spec.name
)
def test_tables_match_reference_sql_after_restart(restarted, odd_dir, spec):
    name = (
        "rep_clients_hist_refresh"
        if spec is tables.REP_CLIENTS_HIST
        else f"{spec.name}_incremental"
    )
    assert_matches_sql(
        restarted[0].read(spec, "run_no"), load_definition(name), odd_dir
    )


def test_full_run_after_partial_run_executes_all_steps(complete, odd_dir, warehouse):
    backfill(complete.sources, warehouse, [EARLIER_RUN], only=[tables.FACT_WAYBILLS])
    assert set(
        run_warehouse(
            complete.sources, warehouse, AS_OF, only=[tables.FACT_RIDES]
        ).values()
    ) == {"done"}
    assert_matches_sql(
        warehouse.read(tables.FACT_RIDES), load_definition("fact_rides_load"), odd_dir
    )


def test_restart_on_later_day_executes_all_steps(spark, complete, odd_dir, warehouse):
    facts = [tables.FACT_WAYBILLS, tables.FACT_PAYMENTS]
    sources_without_payments = replace(
        complete.sources, payment_drop=PaymentArchive(spark, warehouse.root)
    )
    with pytest.raises(StepFailed):
        backfill(sources_without_payments, warehouse, [EARLIER_RUN], only=facts)
    assert set(
        run_warehouse(complete.sources, warehouse, AS_OF, only=facts).values()
    ) == {"done"}
    assert_matches_sql(
        warehouse.read(facts[0], "run_no"),
        load_definition("fact_waybills_incremental"),
        odd_dir,
    )


def test_incremental_ride_load_reads_only_events_of_recent_orders(
    spark, complete, odd_dir, warehouse
):
    requests = []

    class RecordingTables(ParquetTables):
        def read(self, table, after=None):
            assert table is not MOVEMENT
            return super().read(table, after)

        def read_events(self, orders):
            requests.append(orders)
            return complete.sources.tables.read_events(orders)

    backfill(complete.sources, warehouse, [EARLIER_RUN], only=[tables.FACT_RIDES])
    cutoff = warehouse.table(tables.FACT_RIDES).largest("ride_arrival_dt")[
        0
    ] - timedelta(hours=1)
    recording_sources = replace(
        complete.sources, tables=RecordingTables(spark, odd_dir)
    )
    run_warehouse(recording_sources, warehouse, AS_OF, only=[tables.FACT_RIDES])
    ids = [order.ride_id for order in complete.orders.collect() if order.dt > cutoff]
    assert [(req.after, req.lowest_id, req.highest_id) for req in requests] == [
        (cutoff, min(ids), max(ids))
    ]


def test_ledger_loads_each_file_exactly_once_after_failed_write(
    complete, warehouse, monkeypatch
):
    enable_file_ledgers(warehouse)
    backfill(complete.sources, warehouse, [EARLIER_RUN], only=[tables.FACT_PAYMENTS])
    with monkeypatch.context() as patch, pytest.raises(StepFailed):
        patch.setattr(warehouse.table(tables.FACT_PAYMENTS), "append", None)
        run_warehouse(
            complete.sources,
            warehouse,
            AS_OF - timedelta(days=1),
            only=[tables.FACT_PAYMENTS],
        )
    for _ in range(2):
        run_warehouse(complete.sources, warehouse, AS_OF, only=[tables.FACT_PAYMENTS])
    stored = warehouse.read(tables.FACT_PAYMENTS).drop("transaction_id")
    assert collect_sorted_rows(stored) == collect_sorted_rows(
        complete.payments_without_ids
    )


def test_warehouse_repair_persists_and_replicates_through_change_feed(
    spark, complete, restarted, warehouse
):
    def dump_tables(specs):
        return {
            spec.name: repr(collect_sorted_rows(warehouse.read(spec))) for spec in specs
        }

    shutil.copytree(restarted[0].root.removeprefix("file:"), warehouse.root)
    feed, replica = Warehouse(spark), Warehouse(spark)
    export_changes(warehouse, feed)
    assert set(repair_warehouse(complete.sources, warehouse, AS_OF).values()) == {
        "done"
    }
    repaired = dump_tables(take_snapshot(warehouse))

    for _ in range(2):
        export_changes(warehouse, feed)
        apply_changes(feed, replica)
    assert {
        spec.name: repr(collect_sorted_rows(replica.read(spec)))
        for spec in REPLICA_TABLE_SPECS.values()
    }.items() <= repaired.items()

    repair_warehouse(complete.sources, warehouse, AS_OF)
    run_warehouse(
        complete.sources,
        warehouse,
        AS_OF,
        only=[tables.FACT_RIDES, tables.FACT_PAYMENTS],
    )
    assert dump_tables(take_snapshot(warehouse)) == repaired


def test_empty_sources_produce_ten_empty_tables(spark, warehouse, tmp_path):
    run_warehouse(
        Sources.from_archive(spark, write_sources(tmp_path / "empty")), warehouse, AS_OF
    )
    assert [row[2:] for row in collect_sorted_rows(summarize_tables(warehouse))] == [
        (0, None)
    ] * 10


def test_missing_source_column_fails_with_schema_mismatch(spark, warehouse, tmp_path):
    pq.write_table(
        build_arrow_table({"plate_num": "string"}, [("A1",)]),
        tmp_path / "car_pool.parquet",
    )
    with pytest.raises(StepFailed) as exc_info:
        run_warehouse(Sources.from_archive(spark, str(tmp_path)), warehouse, AS_OF)
    assert isinstance(exc_info.value.__cause__, SchemaMismatch)


def test_rerun_without_new_rows_leaves_dimensions_unchanged(
    complete, warehouse, copy_of
):
    dimensions = [tables.DIM_CARS, tables.DIM_DRIVERS, tables.DIM_CLIENTS]
    before = [collect_sorted_rows(copy_of(spec).read()) for spec in dimensions]
    run_warehouse(complete.sources, warehouse, AS_OF, only=dimensions)
    assert [
        collect_sorted_rows(warehouse.table(spec).read()) for spec in dimensions
    ] == before


def test_ride_repair_matches_full_load_preserves_ids_and_is_idempotent(
    complete, copy_of
):
    table = copy_of(tables.FACT_RIDES)
    old_ids = {row.ride_id for row in table.read().collect()}
    differences = repair_rides(table, complete.rides).collect()
    assert {row.action for row in differences} >= {"insert", "update"}

    value_columns = [name for name in tables.FACT_RIDES.columns if name != "ride_id"]
    assert_same_rows(
        collect_sorted_rows(table.read().select(value_columns)),
        collect_sorted_rows(complete.rides.select(value_columns)),
    )
    ids = [row.ride_id for row in table.read().collect()]
    deleted_ids = {row.stored_ride_id for row in differences if row.action == "delete"}
    assert len(ids) == len(set(ids))
    assert {
        ride_id for ride_id in ids if ride_id <= max(old_ids)
    } == old_ids - deleted_ids
    assert repair_rides(table, complete.rides).isEmpty()


def test_payment_repair_stores_each_bank_line_exactly_once(
    complete, warehouse, copy_of
):
    table = copy_of(tables.FACT_PAYMENTS)
    assert {
        row.action for row in repair_payments(complete.sources, warehouse).collect()
    } == {"insert", "delete"}
    assert collect_sorted_rows(
        table.read().drop("transaction_id", "run_no")
    ) == collect_sorted_rows(complete.payments_without_ids)
    assert (
        table.read().select("transaction_id").distinct().count()
        == complete.payments.count()
    )
    assert repair_payments(complete.sources, warehouse).isEmpty()


@pytest.mark.parametrize(
    "dimension",
    [CAR_HISTORY, DRIVER_HISTORY, CLIENT_HISTORY],
    ids=lambda d: d.table.name,
)
def test_merge_late_rows_matches_full_load_and_is_idempotent(
    complete, odd_dir, warehouse, copy_of, dimension
):
    copy_of(dimension.table)
    source_df = complete.sources.read(dimension.source)
    first, second = (
        merge_late_rows(dimension, warehouse, source_df, EARLIER_RUN) for _ in range(2)
    )
    assert "inserted" in {row.action for row in first.collect()}
    assert {row.action for row in second.collect()} == {"kept"}
    assert_matches_sql(
        warehouse.read(dimension.table),
        load_definition(f"{dimension.table.name}_load"),
        odd_dir,
    )


def test_corrections_are_idempotent_and_leave_payout_report_unchanged(
    complete, odd_dir, warehouse, copy_of
):
    original_payouts = collect_sorted_rows(copy_of(tables.REP_DRIVERS_PAYMENTS).read())
    for _ in range(2):
        overwrite_corrections(
            warehouse, compute_payouts(complete.rides, complete.drivers, AS_OF)
        )
    assert_matches_sql(
        warehouse.read(PAYOUT_CORRECTIONS),
        load_definition("payout_restatement"),
        odd_dir,
    )
    assert (
        collect_sorted_rows(warehouse.table(tables.REP_DRIVERS_PAYMENTS).read())
        == original_payouts
    )


def test_upsert_clients_is_idempotent(complete, warehouse):
    upsert_clients(warehouse, complete.orders, batch_no=1)
    after_first_upsert = collect_sorted_rows(warehouse.read(CURRENT_CLIENTS))
    upsert_clients(warehouse, complete.orders, batch_no=1)
    assert collect_sorted_rows(warehouse.read(CURRENT_CLIENTS)) == after_first_upsert
