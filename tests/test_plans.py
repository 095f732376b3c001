"""Tests for query plan optimisations that jobs rely on at scale and that a small change could silently disable."""

import re

import pytest

from fleetmart.demand.routes import find_top_weekly_routes
from fleetmart.plans.marts import Marts
from fleetmart.sources.payment_lines import get_accepted_lines, parse_payment_lines
from fleetmart.sources.waybill_xml import get_accepted_waybills, parse_waybill_files
from fleetmart.warehouse.rides import deduplicate_rides, build_event_sequences


@pytest.fixture
def marts(spark, odd_dir):
    return Marts.open(spark, odd_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_window_group_limit_applies_before_shuffle(marts, plan_of):
    candidates = marts.events.selectExpr(
        "*", "movement_id AS ride_id", "dt AS ride_arrival_dt", "dt AS ride_end_dt"
    )
    for df in (
        deduplicate_rides(candidates),
        find_top_weekly_routes(marts.orders, marts.events),
    ):
        assert re.search("WindowGroupLimit .* Partial", plan_of(df))


def test_files_and_lines_are_parsed_once(marts, plan_of):
    assert (
        plan_of(
            get_accepted_waybills(parse_waybill_files(marts.sources.waybill_files()))
        ).count("EvalPython")
        == 1
    )
    assert (
        plan_of(
            get_accepted_lines(parse_payment_lines(marts.sources.payment_lines()))
        ).count("split(")
        == 1
    )


def test_event_sequences_shuffle_events_once_and_read_only_order_id(marts, plan_of):
    plan = plan_of(build_event_sequences(marts.events, marts.orders))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<ride_id:bigint>" in plan
