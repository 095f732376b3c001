"""Tests that streaming output matches the batch result regardless of micro-batch boundaries and job restarts."""

from pathlib import Path

import pytest

from fleetmart.defaults import AS_OF
from fleetmart.definitions import load_definition
from fleetmart.plans.nightly import run_warehouse
from fleetmart.sources.inputs import Sources
from fleetmart.sources.tables import MOVEMENT, ORDERS
from fleetmart.storage.warehouse import Warehouse
from fleetmart.streaming import cars, ingestion, orders
from fleetmart.streaming.feeds import (
    PaymentFeed,
    run_available_now,
    read_parquet_stream,
)
from fleetmart.warehouse.tables import FACT_WAYBILLS
from tests.support import assert_matches_sql, run_cases_concurrently

NUM_BATCHES = 3

# Maps each live table to its job, the job's inputs and the SQL definition of the expected result.
STREAMING_JOBS = {
    ingestion.LIVE_PAYMENTS: (
        ingestion.ingest_payments,
        ["bank_lines"],
        "live_payments",
    ),
    ingestion.PAYMENT_TOTALS: (
        ingestion.total_payments,
        ["bank_lines"],
        "payment_totals",
    ),
    ingestion.LIVE_WAYBILLS: (
        ingestion.ingest_waybills,
        ["waybill_files"],
        "live_waybills",
    ),
    orders.LIVE_CLIENTS: (orders.track_clients, ["orders"], "dim_clients_load"),
    orders.LIVE_RIDES: (orders.assemble_rides, ["events", "sources"], "live_rides"),
    orders.SPEED_ALERTS: (orders.alert_speeding, ["events", "sources"], "speed_alerts"),
    orders.PICKUP_WAITS: (orders.match_pickups, ["orders", "events"], "pickup_waits"),
    cars.DISTINCT_EVENTS: (cars.drop_resent_events, ["events"], "distinct_events"),
    cars.CAR_STATUS: (cars.track_car_status, ["events"], "car_status"),
    cars.CAR_SESSIONS: (cars.track_car_sessions, ["events"], "car_sessions"),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, tmp_path_factory):
    sources = Sources.from_archive(spark, odd_dir)
    scratch_dir = tmp_path_factory.mktemp("streams")
    input_dfs = {
        "bank_lines": sources.payment_drop.contents("true"),
        "waybill_files": sources.waybill_drop.contents("true"),
        "orders": sources.read(ORDERS),
        "events": sources.read(MOVEMENT),
    }

    def check_streaming_job(spec):
        job, input_names, definition_name = STREAMING_JOBS[spec]
        job_dir = scratch_dir / spec.name
        warehouse = Warehouse(spark, str(job_dir))
        if spec is orders.LIVE_RIDES:
            run_warehouse(sources, warehouse, AS_OF, only=[FACT_WAYBILLS])

        def build_job_input(name):
            if name == "sources":
                return sources
            stream_df = read_parquet_stream(
                spark, str(job_dir / name), input_dfs[name].schema.toDDL()
            )
            return PaymentFeed(stream_df) if name == "bank_lines" else stream_df

        for batch_id in range(NUM_BATCHES):
            for name in input_dfs.keys() & input_names:
                input_dfs[name].where(
                    f"pmod(hash(*), {NUM_BATCHES}) = {batch_id}"
                ).write.parquet(str(job_dir / name), "append")
            run_available_now(job(*map(build_job_input, input_names), warehouse))
            if batch_id == 1:
                simulate_missing_checkpoint_commit(job_dir / spec.name, batch_id)

        result_df = warehouse.read(spec)
        if spec is cars.DISTINCT_EVENTS:
            result_df = result_df.drop("movement_id")
        assert_matches_sql(result_df, load_definition(definition_name), odd_dir)

    return run_cases_concurrently(request, check_streaming_job)


def simulate_missing_checkpoint_commit(table_dir: Path, batch_id: int) -> None:
    """Simulate a crash between the sink write and the checkpoint commit, so Spark replays the batch."""
    commits_dir = table_dir / "_checkpoint" / "commits"
    assert (commits_dir / str(batch_id)).exists()
    for file in commits_dir.glob(f"*{batch_id}*"):
        file.unlink()


@pytest.mark.parametrize("spec", STREAMING_JOBS, ids=lambda spec: spec.name)
def test_streaming_matches_batch_result_with_out_of_order_rows_and_replay(
    request, outcomes, spec
):
    outcomes[request.node.nodeid].result()
