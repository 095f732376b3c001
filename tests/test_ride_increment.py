"""Tests for the shuffle behaviour of incremental ride loads."""

from fleetmart.definitions import load_definition
from fleetmart.warehouse.queries import fact_rides_incremental
from tests.support import assert_matches_sql


def test_each_run_shuffles_its_events_once(large_session, odd_dir, shuffles):
    rides = fact_rides_incremental(large_session, odd_dir)
    assert sum("movement_id" in shuffle.columns for shuffle in shuffles) == 2
    assert_matches_sql(rides, load_definition("fact_rides_incremental"), odd_dir)
