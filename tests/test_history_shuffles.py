"""Tests for the shuffles performed by the client history load."""

from fleetmart.definitions import load_definition
from fleetmart.warehouse.queries import rep_clients_hist_load
from tests.support import assert_matches_sql


def test_totals_and_validity_share_one_shuffle_by_client(
    large_session, odd_dir, shuffles
):
    history_df = rep_clients_hist_load(large_session, odd_dir)
    totals_shuffle_keys = [
        shuffle.keys for shuffle in shuffles if "rides_cnt" in shuffle.columns
    ]
    assert totals_shuffle_keys == [{"start_dt", "ride_id", "transaction_id"}]
    assert_matches_sql(history_df, load_definition("rep_clients_hist_load"), odd_dir)
