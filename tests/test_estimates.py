"""Tests for approximate queries: sketches are checked against exact values, fuzzy matching against known answers."""

from collections import Counter, defaultdict
from random import Random

import pytest

from fleetmart.clients.queries import active_clients_approx
from fleetmart.definitions import load_definition
from fleetmart.demand.places import match_addresses, canonicalize_addresses
from fleetmart.demand.queries import address_rank, ride_quantiles_approx
from fleetmart.demand.routes import find_frequent_routes
from tests.builders import frame
from tests.support import connect, collect_sorted_rows

ROUTE = {"point_from": "string", "point_to": "string"}


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_active_client_estimates_are_close_to_exact_counts(spark, data_dir):
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{period}', date_trunc('{period}', dt)::DATE, count(*), count(DISTINCT client_phone)
            FROM rides WHERE client_phone IS NOT NULL GROUP BY ALL"""
        for period in ("day", "week", "month")
    )
    exact_counts = {
        row[:3]: row[3] for row in connect(data_dir).sql(counts_sql).fetchall()
    }
    estimated_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(active_clients_approx(spark, data_dir))
    }
    assert estimated_counts == pytest.approx(exact_counts, rel=0.02)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    measures_sql = f"""SELECT hour(dt), price::DOUBLE, if(isfinite(distance), distance, NULL),
                   (epoch_us(ready_dt) - epoch_us(dt)) / 1e6 FROM ({load_definition("order_milestones")})"""
    groups = defaultdict(list)
    for hour, *values in connect(data_dir).sql(measures_sql).fetchall():
        for measure, value in zip(("price", "distance", "wait"), values):
            if value is not None:
                groups[measure, hour].append(value)

    estimates = collect_sorted_rows(ride_quantiles_approx(spark, data_dir))
    assert len(estimates) == 3 * len(groups)
    for measure, hour, percentile, count, estimate in estimates:
        values = groups[measure, hour]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.005) * count
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    routes = [("hub", "a")] * 30_000 + [('"quoted"', "")] * 200 + [("a", "hub")] * 99
    routes += [("rare", str(i)) for i in range(100_000 - len(routes))]
    Random(1).shuffle(routes)
    frequent_routes = collect_sorted_rows(
        find_frequent_routes(frame(spark, ROUTE, [*routes, (None, "a")]).repartition(3))
    )

    exact_counts = Counter(routes)
    assert {row[:2] for row in frequent_routes} == {("hub", "a"), ('"quoted"', "")}
    assert all(
        total == 100_000 and 0 <= estimate - exact_counts[start, end] <= 50
        for start, end, estimate, total in frequent_routes
    )


def test_frequent_routes_is_empty_for_all_null_input(spark):
    assert (
        find_frequent_routes(
            frame(spark, ROUTE, [(None, None)]).repartition(2)
        ).collect()
        == []
    )


def test_address_scores_sum_to_one_and_counts_are_exact(cluster_like, odd_dir):
    routes = connect(odd_dir).sql("SELECT point_from, point_to FROM rides").fetchall()
    routes = [route for route in routes if None not in route]
    pickups, dropoffs = (Counter(endpoints) for endpoints in zip(*routes))
    ranked_rows = collect_sorted_rows(address_rank(cluster_like, odd_dir))
    assert {row[:3] for row in ranked_rows} == {
        (address, pickups[address], dropoffs[address]) for address in pickups | dropoffs
    }
    assert sum(row[3] for row in ranked_rows) == pytest.approx(1)


def test_merges_spelling_variants_but_not_distinct_similar_addresses(spark):
    # The addresses and their misspellings are synthetic.
    variants_by_place = {
        "Садовая ул., д. 12": [
            "САДОВАЯ УЛ., Д. 12 ",
            "Садовая улица, дом 12 (ждать у арки,\nпозвонить)",
            "Caдoвaя ул., д.12",
            "Садоавя ул., д. 12",
            "Садовя ул., д. 12",
        ],
        "Садовая ул., д. 13": [],
        "Садовая ул., д. 12а": [],
        "Медовая ул., д. 12": [],
        "Ледовая ул., д. 12": [],
        "ТЦ «Клён»": ['тц "клен"'],
        "(у входа)": [],
        "(у выхода)": [],
    }
    addresses = [
        address
        for name, variants in variants_by_place.items()
        for address in [name] * 60 + variants
    ]
    matched_df = match_addresses(
        frame(spark, ROUTE, [(address, None) for address in addresses])
    )
    assert dict(collect_sorted_rows(matched_df.select("address", "place_name"))) == {
        address: name
        for name, variants in variants_by_place.items()
        for address in [name, *variants]
    }


def test_ambiguous_matches_are_suggested_but_not_merged_regardless_of_frequency(spark):
    # The addresses are synthetic. Each rare address maps to its expected suggestion, if any.
    common_addresses = ["Медовая ул., д. 12", "Аэропорт", "Садовая ул. (у арки, д. 12"]
    expected_suggestions = {
        "Ледовая ул., д. 12": "Медовая ул., д. 12",
        "Медовая ул., д. 12 (корпус 2)": "Медовая ул., д. 12",
        "Медовя ул., д. 99": None,
        "Аэропорт (терминал A)": "Аэропорт",
        "Аэропорт (терминал D)": "Аэропорт",
        "Садовая ул. (двор, д. 90": None,
    }
    long_name = "Длинно" * 20
    expected_match_types = {
        "Медоавя ул., д. 12": "typo",
        "Медовая ул., д. 12 (ждать": "note",
        long_name[:-1]: "typo",
    }
    addresses = [
        *[*common_addresses, long_name] * 60,
        *expected_suggestions,
        *expected_match_types,
    ]
    matches = {
        row.address: row
        for row in match_addresses(
            frame(spark, ROUTE, [(address,) for address in addresses])
        ).collect()
    }
    place_names = {row.place_id: row.place_name for row in matches.values()}
    assert sorted(place_names.values()) == sorted(
        [*common_addresses, long_name, *expected_suggestions]
    )
    assert {
        address: place_names.get(matches[address].suggested_place_id)
        for address in expected_suggestions
    } == expected_suggestions
    assert {
        address: matches[address].matched_by for address in expected_match_types
    } == expected_match_types


def test_orders_can_be_counted_by_canonical_address(spark):
    routes = [("Вокзал", "Парк"), ("Вокзал", "Парк"), ("ВОКЗАЛ ", None), (None, "парк")]
    expected = [
        ("Вокзал", "Парк"),
        ("Вокзал", "Парк"),
        ("Вокзал", None),
        (None, "Парк"),
    ]
    assert Counter(
        collect_sorted_rows(canonicalize_addresses(frame(spark, ROUTE, routes)))
    ) == Counter(expected)
