"""Tests for pre-filtering join inputs with a Bloom filter."""

from fleetmart.corrections.queries import rep_drivers_violations_restatement
from fleetmart.definitions import load_definition
from fleetmart.operators import key_filter
from fleetmart.operators.key_filter import KeyBloomFilter
from tests.shuffles import find_shuffles
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


def test_filter_splits_rows_without_shuffle(large_session):
    df = large_session.range(2000).selectExpr("nullif(id, 0) AS k")
    keys_df = df.where("k IS NULL OR k % 100 = 0")
    bloom_filter = KeyBloomFilter.of(keys_df, "k")
    candidates_df = bloom_filter.possible(df, "k")
    excluded_df = bloom_filter.ruled_out(df, "k")
    assert find_shuffles(candidates_df) == find_shuffles(excluded_df) == []
    assert_same_rows(collect_sorted_rows(candidates_df), collect_sorted_rows(keys_df))
    assert_same_rows(
        collect_sorted_rows(candidates_df.union(excluded_df)), collect_sorted_rows(df)
    )


def test_saturated_filter_has_fixed_size_and_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "_WORDS", 4)
    bloom_filter = KeyBloomFilter.of(spark.range(100), "id")
    assert bloom_filter.words.count() == 4
    assert bloom_filter.ruled_out(spark.range(100), "id").isEmpty()
    assert not bloom_filter.possible(spark.range(100, 200), "id").isEmpty()


def test_saturated_filter_does_not_change_restatement(
    large_session, odd_dir, monkeypatch
):
    monkeypatch.setattr(key_filter, "_WORDS", 1)
    restated_df = rep_drivers_violations_restatement(large_session, odd_dir)
    assert_matches_sql(
        restated_df, load_definition("rep_drivers_violations_restatement"), odd_dir
    )
